"""Importance resampling: keep the documents that look most like a target set.

Two generative models over hashed words and word pairs, one of target texts and
one of all texts, give each document a log-likelihood ratio. Gumbel noise is
added, and the largest sums stay (Gumbel top-k): a sample without replacement
in which a document's chance follows its ratio. The ratio is taken as a mean
per n-gram times a common length, so long texts are neither favoured nor shunned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solelake.llm.mixing import unit_hash
from solelake.llm.storage import written
from solelake.llm.words import hashed_words, mix

BUCKET_BITS = 16
COMMON_LENGTH = 50
REPEATED = np.uint64(0x5BD1E9955BD1E995)  # stands for any word that repeats the one before it


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, buckets, text numbers) of all words and pairs of neighbours; case and punctuation count."""
    for first, words, bounds in hashed_words(texts, fold_case=False, split_marks=True):
        doc = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
        same_text = doc[1:] == doc[:-1]
        pair = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
        pair[words[1:] == words[:-1]] = REPEATED
        both = np.concatenate([words, pair[same_text]])
        yield first, (both >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([doc, doc[1:][same_text]])


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Per bucket, log(share in target texts / share in all texts), each count plus one.

    ``target_ids`` (doc_id) is a bounded table; all texts of ``docs`` count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            chosen = batch.column("chosen").to_numpy(zero_copy_only=False).astype(bool)
            for _, bucket, doc in ngram_buckets(batch.column("text")):
                raw += np.bincount(bucket, minlength=len(raw))
                target += np.bincount(bucket[chosen[doc]], minlength=len(raw))
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])],
                                         ["bucket", "raw", "target"])

    chosen = F.broadcast(target_ids.select(F.col("doc_id").alias("_id")).distinct())
    rows = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"), "left")
            .select("text", F.col("_id").isNotNull().alias("chosen"))
            .mapInArrow(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones((2, 1 << BUCKET_BITS))
    raw[rows["bucket"]] += rows["raw"]
    target[rows["bucket"]] += rows["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def best_share(rows: DataFrame, order: str, share: float) -> DataFrame:
    """The ``share`` of ``rows`` with the largest ``order``; exact, without gathering them in one task."""
    ranked = written(rows.repartitionByRange(F.desc(order), "doc_id").sortWithinPartitions(F.desc(order), "doc_id")
                     .withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_place", 33)  # the task that wrote the row; below it, the row's place there
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranked.groupBy(part.alias("_part")).count().withColumn(
        "_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    last = int(round(share * ranked.count()))
    return (ranked.withColumn("_part", part).join(F.broadcast(sizes), "_part")  # one row for each writing task
            .where(F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) < last)
            .drop("_part", "_place", "_before", "count"))


def resample(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, sample_key) of the ``share`` of ``docs`` that is kept.

    Null and empty texts have weight 0, like a text that both models find
    equally likely. Rows that share a doc_id are drawn one by one. An empty
    table gives an empty sample; without target texts the draw is nearly even.
    """
    ratios = log_ratios(docs, target_ids)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for _, bucket, doc in ngram_buckets(batch.column("text")):
                total += np.bincount(doc, ratios[bucket], len(total))
                n += np.bincount(doc, minlength=len(total))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(COMMON_LENGTH * total / np.maximum(n, 1)), batch.column("u")],
                ["doc_id", "log_weight", "u"])

    u = unit_hash("doc_id", F.xxhash64("text"), seed=seed)
    weighed = docs.select(F.col("doc_id").cast("long"), u.alias("u"), "text").mapInArrow(
        weigh, "doc_id long, log_weight double, u double")
    noise = -F.log(-F.log(F.col("u") * (1 - 2e-16) + 1e-16))
    return best_share(weighed.select("doc_id", "log_weight", (F.col("log_weight") + noise).alias("sample_key")),
                      "sample_key", share)
