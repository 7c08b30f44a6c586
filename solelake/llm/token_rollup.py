"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch holds what changed: new documents count plus, deleted ones minus, and
revised ones by the difference. Committing a batch again, after a failure or by
mistake, writes a new attempt at it; totals take each batch's last attempt, so
nothing counts twice.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solelake.llm.encoding import encoder
from solelake.llm.words import slices

KEYS = ["source", "lang", "tokenizer_version"]
BATCH = "source string, lang string, tokenizer_version string, documents long, tokens long"


def token_counts(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer_version, n_tokens) of every row of ``docs``; a null text has no tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path)
        for batch in slices(batches):
            _, bounds = own.encode(batch.column("text"), end_id=None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(bounds), pa.int64())],
                                             ["doc_id", "source", "lang", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
    return rows.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long").select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"), "n_tokens")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add every row of ``counts``."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take every row of ``counts`` away again."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that turn the counts ``before`` into ``after``; needs no match by id, as totals only add up."""
    return deletes(before).unionByName(inserts(after))


class TokenRollup:
    """Signed totals per batch under ``folder``, which all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Write the sums of ``changes`` as batch ``batch_id``; earlier attempts at the same batch no longer count."""
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        nothing = self.spark.range(1).selectExpr(  # marks the attempt, also when nothing changed
            *[f"CAST(NULL AS string) AS {k}" for k in KEYS], "0L AS documents", "0L AS tokens")
        sums.unionByName(nothing).write.parquet(f"{self.folder}/batch_id={int(batch_id)}/attempt={time.time_ns()}")

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer_version, documents, tokens) now; null keys are groups like any other.

        Groups whose documents were all deleted again are left out.
        """
        batches = self.spark.read.schema(f"{BATCH}, batch_id long, attempt long").parquet(self.folder)
        last = batches.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        return (batches.join(last, ["batch_id", "attempt"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 OR tokens != 0"))
