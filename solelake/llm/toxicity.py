"""Toxicity scores from a logistic model that identity terms can't sway.

The features are the words of a text and their first letters, so inflected
forms count together. While fitting, each labelled text that mentions a group
is paired with itself under another group's name, and every change of the score
between the two is penalised: neutral mentions of a group then don't count as
toxic merely because toxic texts mention it more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solelake.llm.storage import packed, unpacked, written
from solelake.llm.words import dictionary_of, slices, split_words

IDENTITY_GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives"), ("disabled", "abled"),
)
PREFIXES = (4, 5, 6)
MAX_LABELLED = 20_000
MAX_FEATURES = 1500
LEAST_TOXIC = 4


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, told by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def word_features(word: str) -> list[str]:
    return ["=" + word, *(word[:k] for k in PREFIXES if len(word) >= k)]


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct lower-case words, text number, word number): the last two hold every word of every text."""
    texts = texts.fill_null("") if texts.null_count else texts
    words, bounds = split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+", " "))
    distinct, codes = dictionary_of(words)
    return distinct, np.repeat(np.arange(len(texts)), np.diff(bounds)), codes


def features_of(texts: pa.Array, columns: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature column) of every feature in ``columns`` that a text has, once each."""
    distinct, doc, code = distinct_words(texts)
    found = [[columns[f] for f in word_features(w) if f in columns] for w in distinct]
    many = np.fromiter((len(f) for f in found), np.int64, len(found))
    flat = np.fromiter((c for f in found for c in f), np.int64, many.sum())
    hit = many[code] > 0
    doc, code = doc[hit], code[hit]
    each = many[code]
    at = np.repeat(np.cumsum(many)[code] - each - np.cumsum(each) + each, each) + np.arange(each.sum())
    pairs = np.unique(np.repeat(doc, each) * max(len(columns), 1) + flat[at])
    return pairs // max(len(columns), 1), pairs % max(len(columns), 1)


@dataclass
class ToxicityModel:
    """Weights of the features; ``bias`` is the score, as log-odds, of a text that has none."""

    columns: dict[str, int]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        doc, column = features_of(texts, self.columns)
        odds = self.bias + np.bincount(doc, self.weights[column], len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """(text, toxic) of up to ``limit`` labelled documents, drawn by a hash of the id, without held-out ones.

    A document with several labels counts as toxic if one of them says so;
    null labels don't count.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most ``limit`` rows of two numbers
             .select("text", F.col("_toxic").cast("int").alias("toxic")))
    return written(texts, "labelled")


def telling_features(texts: DataFrame, limit: int) -> list[str]:
    """The features whose frequencies in toxic and other texts differ most (log-likelihood ratio)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            toxic = batch.column("toxic").to_numpy()
            distinct, doc, code = distinct_words(batch.column("text"))
            names, found = {}, []
            for w in distinct:
                found.append([names.setdefault(f, len(names)) for f in word_features(w)] if w else [])
            width = len(PREFIXES) + 1
            table = np.array([f + [-1] * (width - len(f)) for f in found], np.int64).reshape(-1, width)
            pairs = (doc[:, None] * max(len(names), 1) + table[code])[table[code] >= 0]
            pairs = np.unique(pairs)
            of, feature = pairs // max(len(names), 1), pairs % max(len(names), 1)
            hits = np.bincount(feature, toxic[of], len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(names), pa.string()), pa.array(hits),
                 pa.array(np.bincount(feature, minlength=len(names)) - hits)], ["feature", "toxic", "other"])

    sizes = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("toxic")).first()
    n_toxic, n_other = int(sizes[0]), int(sizes[1] - sizes[0])
    if not n_toxic or not n_other:
        return []
    a, b = F.col("toxic"), F.col("other")
    share = (a + b) / F.lit(float(n_toxic + n_other))
    surprise = (a * F.log((a + 1e-9) / (share * n_toxic)) + b * F.log((b + 1e-9) / (share * n_other)))
    rows = (texts.mapInArrow(count, "feature string, toxic long, other long").groupBy("feature")
            .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(a >= LEAST_TOXIC)
            .where(a * n_other > b * n_toxic).orderBy(surprise.desc(), "feature").limit(limit))
    return [r.feature for r in rows.select("feature").collect()]


def swapped(texts: pa.Array, groups: tuple[tuple[str, ...], ...]) -> tuple[np.ndarray, pa.Array]:
    """Numbers of the texts that name one of ``groups``, and these texts with the next group's name instead."""
    texts = pc.utf8_lower(texts.fill_null(""))
    other = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    distinct, doc, code = distinct_words(texts)
    named = np.fromiter((w in other for w in distinct), bool, len(distinct))
    rows = np.unique(doc[named[code]]) if len(distinct) else np.empty(0, np.int64)
    plain = pc.replace_substring_regex(texts.take(pa.array(rows)), r"[^\p{L}\p{N}]+", " ").to_pylist()
    return rows, pa.array([" ".join(other.get(w, w) for w in t.split(" ")) for t in plain], pa.string())


def fit(texts: DataFrame, *, groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS, penalty: float = 10.0,
        max_features: int = MAX_FEATURES, decay: float = 1e-4, steps: int = 600) -> ToxicityModel:
    """Fit to ``texts`` (text, toxic), a bounded table such as ``labelled_texts`` gives.

    ``penalty`` weighs the squared change of a score when group names are
    swapped. Without both toxic and other texts every score is 0.
    """
    names = telling_features(texts, max_features)
    if not names:
        return ToxicityModel({}, np.zeros(1), -30.0)
    names += sorted({"=" + t for g in groups for t in g} - set(names))
    columns = {f: i for i, f in enumerate(names)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = batch.column("text")
            rows, other = swapped(text, groups)
            lists = []
            for array in (text, other):
                doc, column = features_of(array, columns)
                ends = np.searchsorted(doc, np.arange(len(array) + 1))
                lists.append([column[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)])
            twin = dict(zip(rows.tolist(), lists[1], strict=True))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(lists[0], kind),
                 pa.array([twin.get(i) for i in range(len(text))], kind)], ["toxic", "own", "swapped"])

    rows = texts.mapInArrow(vectors, "toxic int, own array<int>, swapped array<int>").collect()
    y = np.array([r.toxic for r in rows], float)
    doc = np.repeat(np.arange(len(rows)), [len(r.own) for r in rows])
    column = np.array([c for r in rows for c in r.own], np.int64)
    changed = [(set(r.own) - set(r.swapped), set(r.swapped) - set(r.own)) for r in rows if r.swapped is not None]
    pair = np.array([i for i, (gone, new) in enumerate(changed) for _ in (*gone, *new)], np.int64)
    pair_column = np.array([c for gone, new in changed for c in (*gone, *new)], np.int64)
    sign = np.array([s for gone, new in changed for s in (*[-1.0] * len(gone), *[1.0] * len(new))])

    n, width = len(rows), len(columns)
    w, bias = np.zeros(width), float(np.log(y.mean() / (1 - y.mean())))
    m, v = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        off = 1 / (1 + np.exp(-np.clip(bias + np.bincount(doc, w[column], n), -30, 30))) - y
        slope = np.bincount(column, off[doc], width) / n + decay * w
        if changed:
            change = np.bincount(pair, sign * w[pair_column], len(changed))
            slope += 2 * penalty / n * np.bincount(pair_column, sign * change[pair], width)
        slope = np.append(slope, off.mean())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        move = 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(columns, w, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) of the whole text; null counts as empty. A column of that name is replaced."""
    own = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column("text")))], ["row", "text", "score"])

    rows = docs.select(*packed(docs, apart=("text",)))
    return rows.mapInArrow(scored, T.StructType([*rows.schema, T.StructField("score", T.DoubleType())])).select(
        *unpacked(own, apart=("text",)), "score")
