"""A hidden Markov language model over words.

Latent states (in a mixed corpus they settle on its languages and registers)
emit symbols: the most frequent words, the end of a text, and classes of all
other words by their last letters. A word of a class then has its discounted
relative frequency in the class, and words never seen in training share what
the discount leaves. So the model covers any text, and its probabilities over
all seen words and the unseen ones of each class add up to one.

Baum-Welch counts are gathered from all training texts, task by task, and added
up by Spark, pass after pass until the likelihood hardly rises; a bounded sample
only gives the starting values. Scoring runs the scaled forward recursion over
every whole text. The frequencies of rare words are too many to send to every
task, so these words meet them in a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solelake.llm.storage import written
from solelake.llm.words import dictionary_of, slices, split_words

END = ""  # no word is empty, so it stands for the end of a text
STATES = 8
SYMBOL_WORDS = 16_384
KNOWN_WORDS = 200_000
CLASSES = 1024
STRETCH = 1000
START_TEXTS = 500
START_STEPS = 20
LEAST_GAIN = 0.002  # natural logarithm of the likelihood, per word
CHUNK_WORDS = 1 << 17


def held_out(doc_id: str = "doc_id") -> Column:
    """A seventh of all documents, told by their id, that the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def words_with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words, word numbers, bounds): every text's words, with A-Z as a-z, then one ``END``."""
    texts = texts.fill_null("") if texts.null_count else texts
    words, bounds = split_words(pc.binary_join_element_wise(pc.ascii_lower(texts), pa.scalar("\n"), pa.scalar("")))
    distinct, codes = dictionary_of(words)  # texts end in white space, so each has an empty last word
    empty = np.flatnonzero(distinct == END)
    keep = codes != (empty[0] if len(empty) else -1)
    keep[bounds[1:] - 1] = True
    return distinct, codes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def word_classes(words: np.ndarray) -> np.ndarray:
    """A class for each word, from its last three characters."""
    known: dict[str, int] = {}
    return np.fromiter((known.setdefault(e, zlib.crc32(e.encode()) % CLASSES) for e in (w[-3:] for w in words)),
                       np.int64, len(words))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, class, n) over every text of ``docs``, ``END`` included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, codes, _ = words_with_ends(batch.column("text"))
            n = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(word_classes(words), pa.int64()),
                                              pa.array(n)], ["word", "class", "n"])

    return (docs.select("text").mapInArrow(count, "word string, class long, n long").where("n > 0")
            .groupBy("word", "class").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """What every task knows: frequent words with their counts, and each class's totals."""

    words: dict[str, int]  # word -> place in counts; the first SYMBOL_WORDS are symbols of their own
    counts: np.ndarray
    n_symbols: int
    tokens: int
    types: int
    class_tokens: np.ndarray
    class_types: np.ndarray
    discount: float

    @staticmethod
    def learn(counts: DataFrame) -> Vocabulary:
        level = F.floor(F.log2("n") * 64)  # so the frequent words are found without sorting them all
        levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toPandas()
        within = levels["level"][levels["count"].cumsum() <= KNOWN_WORDS]
        least = int(within.min()) if len(within) else 1 << 20
        top = counts.where((level >= least) | (F.col("word") == END)).toPandas().sort_values(
            ["n", "word"], ascending=[False, True])
        top = top.iloc[(top["word"] != END).argsort(kind="stable")]
        n = top["n"].to_numpy(np.int64)
        n_symbols = min(len(top), SYMBOL_WORDS)
        classes = counts.groupBy("class").agg(
            F.sum("n").alias("n"), F.count("*").alias("types"), F.count_if(F.col("n") == 1).alias("once"),
            F.count_if(F.col("n") == 2).alias("twice")).toPandas()
        tokens, types = np.zeros((2, CLASSES), np.int64)
        tokens[classes["class"]], types[classes["class"]] = classes["n"], classes["types"]
        own = top["class"].to_numpy(np.int64)[:n_symbols]
        once, twice = int(classes["once"].sum()), int(classes["twice"].sum())
        return Vocabulary({w: i for i, w in enumerate(top["word"])}, n, n_symbols, int(tokens.sum()), int(types.sum()),
                          tokens - np.bincount(own, n[:n_symbols], CLASSES).astype(np.int64),
                          types - np.bincount(own, minlength=CLASSES), (once + 0.5) / (once + 2 * twice + 1))

    @property
    def size(self) -> int:
        return self.n_symbols + CLASSES

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in counts or -1, symbol, class) of each word."""
        place = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        kind = word_classes(words)
        return place, np.where((place >= 0) & (place < self.n_symbols), place, self.n_symbols + kind), kind

    def start(self) -> np.ndarray:
        """Each symbol's share of all training tokens, slightly smoothed."""
        n = np.concatenate([self.counts[:self.n_symbols], self.class_tokens]) + 0.5
        return n / n.sum()


@dataclass
class HiddenMarkov:
    first: np.ndarray  # (states,)
    step: np.ndarray  # (states, states)
    emit: np.ndarray  # (symbols, states)

    @staticmethod
    def guess(shares: np.ndarray) -> HiddenMarkov:
        random = np.random.default_rng(5)
        emit = shares[:, None] * random.uniform(0.5, 1.5, (len(shares), STATES))
        step = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return HiddenMarkov(np.full(STATES, 1 / STATES), step, emit / emit.sum(0))

    @staticmethod
    def from_counts(first: np.ndarray, step: np.ndarray, emit: np.ndarray, shares: np.ndarray) -> HiddenMarkov:
        """Maximum likelihood, mixed with a little of the overall shares so that nothing is impossible."""
        emit = emit + 1e-9
        return HiddenMarkov((first + 0.1) / (first + 0.1).sum(), (step + 0.1) / (step + 0.1).sum(1, keepdims=True),
                            0.998 * emit / emit.sum(0) + 0.002 * shares[:, None])


def _by_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order sequences from long to short and their symbols by step, so that one step of all is one slice.

    Returns (order of the sequences, place of each symbol, bounds of the steps).
    """
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = np.concatenate([[0], np.cumsum(active)])
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return order, bounds[at] + np.repeat(rank, lengths), bounds


def log_likelihoods(model: HiddenMarkov, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural logarithm of each sequence's probability, by the scaled forward recursion; no length is 0."""
    order, place, bounds = _by_step(lengths)
    emit = np.empty((len(symbols), STATES))
    emit[place] = model.emit[symbols]
    scale = np.empty(len(symbols))
    state = np.broadcast_to(model.first, (len(lengths), STATES))
    for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        state = (state[:b - a] @ model.step if k else state) * emit[a:b]
        total = scale[a:b] = state.sum(1)
        state = state / total[:, None]
    return np.add.reduceat(np.log(scale[place]), np.cumsum(lengths) - lengths)


def expected_counts(model: HiddenMarkov, symbols: np.ndarray,
                    lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts (first states, steps, emissions) of sequences, none of length 0."""
    return counts_and_likelihood(model, symbols, lengths)[:3]


def counts_and_likelihood(model: HiddenMarkov, symbols: np.ndarray,
                          lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """``expected_counts``, and the natural logarithm of all sequences' probability."""
    _, place, bounds = _by_step(lengths)
    by_step = np.empty(len(symbols), np.int64)
    by_step[place] = symbols
    emit = model.emit[by_step]
    ahead, scale, ones = np.empty_like(emit), np.empty(len(symbols)), np.ones(STATES)
    spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
    last = 0
    for k, (a, b) in enumerate(spans):
        state = (ahead[last:last + b - a] @ model.step if k else model.first) * emit[a:b]
        total = scale[a:b] = state @ ones
        np.divide(state, total[:, None], out=ahead[a:b])
        last = a
    back, later, turned = np.ones_like(emit), emit, np.ascontiguousarray(model.step.T)
    later /= scale[:, None]
    for (a, _), (c, d) in zip(spans[-2::-1], spans[:0:-1], strict=True):
        later[c:d] *= back[c:d]
        np.matmul(later[c:d], turned, out=back[a:a + d - c])
    widths = np.diff(bounds)
    before = np.arange(bounds[1], len(symbols)) - np.repeat(widths[:-1], widths[1:])
    steps = ahead[before].T @ later[bounds[1]:]
    ahead *= back
    emissions = np.stack([np.bincount(by_step, ahead[:, s], len(model.emit)) for s in range(STATES)], 1)
    return ahead[:bounds[1]].sum(0), steps * model.step, emissions, float(np.log(scale).sum())


def _stretches(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the stretches of at most ``STRETCH`` that sequences are cut into for training."""
    many = -(-lengths // STRETCH)
    out = np.full(many.sum(), STRETCH)
    out[np.cumsum(many) - 1] = lengths - (many - 1) * STRETCH
    return out


def _chunks(lengths: np.ndarray, words: int = CHUNK_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """(first and last sequence, first and last symbol) of runs of about ``words`` symbols."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = 0
    while at < len(lengths):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + words, "right")) - 1)
        yield at, to, int(ends[at]), int(ends[to])
        at = to


def train(docs: DataFrame, vocabulary: Vocabulary) -> HiddenMarkov:
    """Fit to every text of ``docs`` (doc_id, text), from a start that a sample gives.

    Passes over all texts go on until one raises the likelihood by less than
    ``LEAST_GAIN`` a word. Long texts are learned from in stretches of ``STRETCH`` words.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, codes, bounds = words_with_ends(batch.column("text"))
            own = shared.value.look_up(words)[1].astype(np.uint16)[codes]
            ends = np.concatenate([[0], np.cumsum(_stretches(np.diff(bounds)))]) * own.itemsize
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(
                pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(own)])], ["symbols"])

    def decode(stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(stretches.to_pylist()), np.uint16).astype(np.int64),
                pc.binary_length(stretches).to_numpy(zero_copy_only=False).astype(np.int64) // 2)

    shares = vocabulary.start()
    model = HiddenMarkov.guess(shares)
    sample = docs.select("text").orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(START_TEXTS)
    found = sample.mapInArrow(encode, "symbols binary").toArrow().column("symbols").combine_chunks()
    if not len(found):
        return model
    flat, lengths = decode(found)
    for _ in range(START_STEPS):
        parts = [expected_counts(model, flat[c:d], lengths[a:b]) for a, b, c, d in _chunks(lengths)]
        model = HiddenMarkov.from_counts(*(sum(p) for p in zip(*parts, strict=True)), shares)
    # Words that the sample lacks are now equally likely in every state, and would stay so: no pass could part them.
    lacking = np.bincount(flat, minlength=len(shares)) == 0
    model.emit[lacking] = HiddenMarkov.guess(shares).emit[lacking]
    model.emit /= model.emit.sum(0)

    stretches = written(docs.select("text").mapInArrow(encode, "symbols binary"), "symbols")
    columns = [f"s{s}" for s in range(STATES)]
    reached = -np.inf
    while True:
        given = spark.sparkContext.broadcast(model)

        def counts(batches: Iterator[pa.RecordBatch], given=given) -> Iterator[pa.RecordBatch]:
            total = np.zeros((shared.value.size + STATES + 2, STATES))  # the last row holds the likelihood
            for batch in slices(batches, "symbols"):
                own, lengths = decode(batch.column("symbols"))
                for a, b, c, d in _chunks(lengths, 2 * CHUNK_WORDS):
                    first, step, emit, likelihood = counts_and_likelihood(given.value, own[c:d], lengths[a:b])
                    total[:-1] += np.concatenate([emit, step, first[None]])
                    total[-1, 0] += likelihood
            row = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(row), *(pa.array(total[row, s]) for s in range(STATES))],
                                             ["row", *columns])

        sums = (stretches.mapInArrow(counts, "row long, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
        total = np.zeros((vocabulary.size + STATES + 2, STATES))
        total[sums["row"]] = sums[columns]
        model = HiddenMarkov.from_counts(total[-2], total[-2 - STATES:-2], total[:-2 - STATES], shares)
        given.unpersist()
        before, reached = reached, total[-1, 0] / vocabulary.tokens
        if reached - before < LEAST_GAIN:
            return model


SCORED = ("row_id long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, hidden double, "
          "rare array<string>, rare_classes array<int>")


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: HiddenMarkov) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): token numbers, and log10 probabilities by word frequencies alone
    (``base_score``, add-one) and by the model (``score``).

    A null text counts as empty and consists of the end only. Rows that share
    a doc_id are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hidden = shared.value
        next_row = TaskContext.get().partitionId() << 33
        with np.errstate(divide="ignore"):
            class_log = np.where(known.class_tokens > 0, np.log(known.class_tokens), 0)
            frequent = np.log(known.counts - known.discount)
        for batch in slices(batches):
            words, codes, bounds = words_with_ends(batch.column("text"))
            place, symbol, kind = known.look_up(words)
            in_class = symbol >= known.n_symbols
            base = np.where(place >= 0, np.log10(known.counts[place] + 1), 0) if len(known.counts) else place * 0.0
            own = np.where(in_class, np.where(place >= 0, frequent[place], 0) - class_log[kind], 0) \
                if len(known.counts) else place * 0.0
            lengths = np.diff(bounds)
            total = np.add.reduceat(own[codes], bounds[:-1])
            for a, b, c, d in _chunks(lengths):
                total[a:b] += log_likelihoods(hidden, symbol[codes[c:d]], lengths[a:b])
            rare = place[codes] < 0
            rare_bounds = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
            rare_codes = codes[rare]
            yield pa.RecordBatch.from_arrays([
                pa.array(next_row + np.arange(len(lengths))), batch.column("doc_id"), batch.column("held_out"),
                pa.array(lengths), pa.array(np.add.reduceat((~rare).astype(np.int64), bounds[:-1])),
                pa.array(np.add.reduceat(base[codes], bounds[:-1])), pa.array(total / np.log(10)),
                pa.ListArray.from_arrays(pa.array(rare_bounds), pa.array(words, pa.string()).take(pa.array(rare_codes))),
                pa.ListArray.from_arrays(pa.array(rare_bounds), pa.array(kind[rare_codes], pa.int32())),
            ], [c.split()[0] for c in SCORED.split(", ")])
            next_row += len(lengths)

    rows = written(docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
                   .mapInArrow(scored, SCORED), "scored")
    # A class without any training token leaves all its probability to its unseen words.
    unseen = np.log10(np.where(vocabulary.class_tokens > 0, np.maximum(vocabulary.discount * vocabulary.class_types, 1e-300), 1))
    classes = docs.sparkSession.createDataFrame(list(enumerate(unseen.tolist())), "class int, unseen double")
    rare = (rows.select("row_id", F.explode(F.arrays_zip(F.col("rare").alias("word"), F.col("rare_classes").alias("class")))
                        .alias("w")).select("row_id", "w.word", "w.class"))
    sums = (rare.join(counts.select("word", "n"), "word", "left").join(F.broadcast(classes), "class")
            .groupBy("row_id").agg(
                F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
                F.sum(F.coalesce(F.log10(F.col("n") - vocabulary.discount), "unseen")).alias("more_score")))
    each = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    return rows.drop("rare", "rare_classes").join(sums, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("hidden") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def score_all(docs: DataFrame) -> DataFrame:
    """Learn from all documents that aren't held out, and score every one."""
    learned = docs.where(~held_out()).select("doc_id", "text")
    counts = written(word_counts(learned), "words")
    vocabulary = Vocabulary.learn(counts)
    return score(docs, counts, vocabulary, train(learned, vocabulary))
