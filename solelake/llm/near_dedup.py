"""Near-duplicates by improved consistent weighted sampling over TF-IDF word shingles.

A text is the weighted set of its five-word shingles. A shingle's weight is one
plus the logarithm of how often it occurs, times the mean inverse document
frequency of its words: neither a line that a text repeats a hundred times nor
passages of common words outweigh the rest. Samples agree for two texts with a
probability equal to their weighted Jaccard similarity; texts that agree in a
whole band of samples are candidates, and only pairs whose exact weighted
Jaccard similarity reaches the threshold are linked. Groups are the connected
components of these links.

In a band's bucket texts are compared with a few leaders, not with each other.
Texts that are in one group by then need no more comparisons. As long as a
bucket's other texts lie in several groups, they get new leaders, so that no
two texts of different groups share a bucket without having been compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solelake.llm.components import tied_to_smallest, with_smallest
from solelake.llm.storage import packed, unpacked, written
from solelake.llm.words import hashed_words, mix, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 20, 5  # misses a pair of similarity 0.8 once in about 3,000 times
COMMON_SHARE = 1000  # words in fewer than one document of so many all weigh the same
LEADERS = 8  # of a bucket in the first round; each further round takes four times as many

COMPARED_BYTES = 1 << 20  # of text on each side of the pairs compared at once
SLOT_BITS = 18
POOL_BITS = 14
LEVEL = 0.25  # logarithm of the ratio between neighbouring weights when sampling
LEVELS = 64


@dataclass
class WordWeights:
    """Inverse document frequencies, in slots that a word's hash names.

    They run from 1 for a word in every text to 2 for a rare one. The narrow
    range keeps one reworded sentence from outweighing many shared ones.
    """

    slots: np.ndarray

    @staticmethod
    def learn(docs: DataFrame) -> WordWeights:
        """From every text of ``docs``; at most ``COMMON_SHARE`` times a text's words are common enough to be kept."""
        def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 << SLOT_BITS, np.int64)
            for batch in batches:
                for _, words, bounds in hashed_words(batch.column(0)):
                    doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
                    pairs = np.unique((words >> np.uint64(64 - SLOT_BITS)) | (doc << np.uint64(SLOT_BITS)))
                    total += np.bincount((pairs & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64),
                                         minlength=1 << SLOT_BITS)
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

        n_docs = max(docs.count(), 1)
        rows = (docs.select("text").mapInArrow(frequencies, "slot long, n long").groupBy("slot")
                .agg(F.sum("n").alias("n")).where(F.col("n") * COMMON_SHARE >= n_docs).collect())
        slots = np.full(1 << SLOT_BITS, 2, np.float32)
        slots[[r.slot for r in rows]] = [1 + np.log(n_docs / r.n) / np.log(COMMON_SHARE) for r in rows if r.n]
        return WordWeights(slots)

    def shingles(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(first text, shingle hashes, their weights, bounds), distinct within each text.

        A text of fewer than five words is one shingle; one without words has none.
        """
        for first, words, bounds in hashed_words(texts):
            n = np.diff(bounds)
            size = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
            doc = np.repeat(np.arange(len(n)), size)
            begin = bounds[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(size) - size, size)
            idf = self.slots[(words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
            padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
            idf = np.append(idf, np.zeros(SHINGLE_WORDS, np.float32))
            short = np.flatnonzero(n[doc] < SHINGLE_WORDS)
            code, weight = np.zeros(len(doc), np.uint64), np.zeros(len(doc), np.float32)
            for k in range(SHINGLE_WORDS):
                word, value = padded[begin + k], idf[begin + k]
                beyond = short[n[doc[short]] <= k]
                word[beyond], value[beyond] = 0, 0
                code = code * np.uint64(0x9E3779B97F4A7C15) + word
                weight += value
            weight /= np.minimum(n[doc], SHINGLE_WORDS)
            key = (doc.astype(np.uint64) << np.uint64(44)) | (mix(code) >> np.uint64(20))
            order = np.argsort(key)
            key = key[order]
            new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
            times = np.diff(np.append(new, len(key)))
            key = key[new]
            yield (first, key << np.uint64(20), weight[order[new]] * (1 + np.log(times)),
                   np.searchsorted(key >> np.uint64(44), np.arange(len(n) + 1, dtype=np.uint64)))


def _sample_table() -> np.ndarray:
    """For each weight level and random slot: the sampling value, as an integer that sorts alike, in the high bits."""
    random = np.random.default_rng(7)
    pool = 1 << POOL_BITS
    r = -np.log(random.random(pool) * random.random(pool))
    log_c = np.log(-np.log(random.random(pool) * random.random(pool)))
    beta = random.random(pool)
    log_weight = (np.arange(LEVELS) * LEVEL - 2)[:, None]
    t = np.floor(log_weight / r + beta)
    bits = (log_c - r * (t - beta) - r).astype(np.float32).view(np.uint32)
    rising = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31))
    return (rising.astype(np.uint64) << np.uint64(32)).reshape(-1)


def band_keys(texts: pa.Array, weights: WordWeights, table: np.ndarray) -> list[list[int] | None]:
    """Each text's band keys; None for a text without words."""
    odd = np.random.default_rng(11).integers(0, 1 << 63, BANDS * BAND_SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
    out: list[list[int] | None] = []
    for _, shingles, weight, bounds in weights.shingles(texts):
        full = np.flatnonzero(np.diff(bounds))
        keys = np.zeros((len(full), BANDS), np.uint64)
        if len(full):
            level = np.clip(np.rint((np.log(weight) + 2) / LEVEL), 0, LEVELS - 1).astype(np.int64) << POOL_BITS
            spread = mix(shingles)
            for k, factor in enumerate(odd):
                h = spread * factor
                slot = (h >> np.uint64(64 - POOL_BITS)).astype(np.int64)
                slot += level
                value = table[slot]
                value |= (h >> np.uint64(18)) & np.uint64(0xFFFFFFFF)
                band = k // BAND_SAMPLES
                keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(value, bounds[full]) + np.uint64(k))
        chunk: list[list[int] | None] = [None] * (len(bounds) - 1)
        for i, row in zip(full.tolist(), keys.view(np.int64).tolist(), strict=True):
            chunk[i] = row
        out += chunk
    return out


def weighted_jaccard(a: pa.Array, b: pa.Array, weights: WordWeights) -> np.ndarray:
    """The exact similarity of each text of ``a`` with the same row's text of ``b``."""
    sides = []
    for side in (a, b):
        codes, values, rows = [], [], []
        for first, shingles, weight, bounds in weights.shingles(side):
            codes.append(shingles >> np.uint64(20))
            values.append(weight)
            rows.append(np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds)))
        sides.append([np.concatenate(x) if x else np.empty(0) for x in (rows, codes, values)])
    (row_a, code_a, value_a), (row_b, code_b, value_b) = sides
    row, value = np.concatenate([row_a, row_b]).astype(np.int64), np.concatenate([value_a, value_b])
    code = np.concatenate([code_a, code_b]).astype(np.uint64)
    order = np.lexsort((code, row))
    row, code, value = row[order], code[order], value[order]
    same = np.flatnonzero((row[1:] == row[:-1]) & (code[1:] == code[:-1]))
    shared = np.bincount(row[same], np.minimum(value[same], value[same + 1]), len(a))
    total = np.bincount(row, value, len(a))
    return np.where(total > 0, shared / np.maximum(total - shared, 1e-9), 1.0)


def text_key(text: str = "text") -> Column:
    """Sixteen bytes that stand for a whole text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def _compared(pairs: DataFrame, texts: DataFrame, weights: WordWeights, similarity: float) -> DataFrame:
    """``pairs`` (a, b) with ``near``: whether the weighted Jaccard similarity is at least ``similarity``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a", COMPARED_BYTES), "text_b", COMPARED_BYTES):
            if batch.num_rows:
                near = weighted_jaccard(batch.column("text_a"), batch.column("text_b"), weights) >= similarity
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near)],
                                                 ["a", "b", "near"])

    return (pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary, near boolean"))


def _with_group(rows: DataFrame, groups: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the group so far of the text ``key`` as ``name``; a text without links is its own group."""
    groups = groups.select(F.col("node").alias(key), F.col("component").alias(name))
    return rows.join(groups, key, "left").withColumn(name, F.coalesce(name, key))


def _leaders(members: DataFrame, many: int) -> DataFrame:
    """(bucket, leader): the ``many`` smallest keys of each bucket."""
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("key"))
    return members.withColumn("rank", rank).where(F.col("rank") <= many).select("bucket", F.col("key").alias("leader"))


def linked_groups(members: DataFrame, texts: DataFrame, weights: WordWeights, similarity: float) -> DataFrame:
    """(node, component) of the texts that are near another one of their bucket.

    ``members`` (key, band, bucket) says who shares a bucket, ``texts`` has (key, text).
    """
    # First only half the bands and one leader each; it links most texts of a group.
    half = members.where(F.col("band") < BANDS // 2)
    first = (half.join(_leaders(half, 1), "bucket").where("key > leader")
             .select(F.col("key").alias("a"), F.col("leader").alias("b")).distinct())
    tested = written(_compared(first, texts, weights, similarity), "compared")
    groups = tied_to_smallest(tested.where("near"))
    # Then all bands, and as many leaders as it takes, for texts that aren't in the leader's group yet.
    waiting, many = members.select("bucket", "key"), LEADERS
    while not waiting.isEmpty():
        leaders = written(_leaders(waiting, many), "leaders")
        pairs = (_with_group(waiting, groups, "key", "own")
                 .join(_with_group(leaders, groups, "leader", "other"), "bucket")
                 .where("key > leader AND own != other")
                 .select(F.col("key").alias("a"), F.col("leader").alias("b")).distinct()
                 .join(tested, ["a", "b"], "left_anti"))
        compared = written(_compared(pairs, texts, weights, similarity), "compared")
        tested = tested.union(compared)
        if not compared.where("near").isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = tied_to_smallest(known.union(compared.where("near").select("a", "b")))
        last = leaders.groupBy("bucket").agg(F.max("leader").alias("last"))
        rest = _with_group(waiting.join(last, "bucket").where("key > last").drop("last"), groups, "key", "own")
        mixed = rest.groupBy("bucket").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low != high")
        waiting, many = written(rest.join(mixed, "bucket").select("bucket", "key"), "waiting"), 4 * many
    return with_smallest(groups)


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, text_key, group_id, group_size) for every row of ``docs`` (doc_id, text).

    ``group_id`` is the smallest doc_id of the row's group (null only if the
    whole group has none). A null text counts as empty; texts without words
    are copies only of equal texts. Other columns aren't read.
    """
    weights, table = WordWeights.learn(docs), _sample_table()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(band_keys(batch.column("text"), weights, table), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), keys],
                                             ["doc_id", "key", "bands"])

    rows = written(docs.select(F.col("doc_id").cast("long"), text_key().alias("key"), "text")
                   .mapInArrow(sample, "doc_id long, key binary, bands array<long>"), "samples")
    different = rows.where("bands IS NOT NULL").groupBy("key").agg(F.any_value("bands").alias("bands"))
    members = written(different.select("key", F.posexplode("bands").alias("band", "bucket")), "members")
    several = written(members.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    members = written(members.join(several, "bucket"), "members")
    texts = written(docs.select(text_key().alias("key"), "text").join(members.select("key").distinct(), "key")
                    .groupBy("key").agg(F.any_value("text").alias("text")), "texts")

    groups = linked_groups(members, texts, weights, similarity).withColumnRenamed("node", "key")
    placed = rows.select("doc_id", "key").join(groups, "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    sizes = placed.groupBy("component").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return placed.join(written(sizes, "sizes"), "component").select(
        "doc_id", F.col("key").alias("text_key"), "group_id", "group_size")


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group, all columns kept as they are.

    Groups without any doc_id keep all their rows, and rows that share both
    doc_id and text stay or go together: drop exact copies first.
    """
    groups = near_copies(docs, similarity)
    gone = groups.where("group_id IS NOT NULL AND (doc_id IS NULL OR doc_id != group_id)").select(
        F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct()
    rows = docs.select(*packed(docs), F.col("doc_id").cast("long").alias("id"), text_key().alias("key"))
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key"))
    return rows.join(written(gone, "gone"), same, "left_anti").select(*unpacked(docs.columns))
