"""The corpus pipeline and its stages on odd rows. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that a stage might want for columns of its own.
NAMES = ["_id", "_key", "_text", "_n", "_source", "_rate", "_steps", "_place", "row", "key", "id", "place", "number", "rate",
         "scored_text", "own_source", "score", "copy", "a.b"]


@pytest.fixture()
def tables(spark, documents, odd_rows, tmp_path):
    """Documents with odd rows, two copies, and labels by which one word is toxic."""
    rows = [*odd_rows, *[(1000 + i, f"{'vile' if i % 3 == 0 else 'kind'} words number {i} stand here") for i in range(120)]]
    documents([*rows, (2000, odd_rows[5][1]), (2001, odd_rows[5][1] + " ")]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(1000 + i, 1, int(i % 3 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_keeps_all_columns_of_the_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in NAMES])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        names = [f"`{n}`" for n in NAMES]
        rows = kept.where("doc_id IS NOT NULL").select("doc_id", *names).collect()
        assert rows and all(list(r)[1:] == [f"{n}{r[0]}" for n in NAMES] for r in rows), name


def test_the_pipeline_packs_what_its_stages_keep(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert not ids & {1000 + i for i in range(0, 120, 3)}  # toxic
    assert not ids & {2000, 2001}  # copies
    assert len(ids & {1000 + i for i in range(120)}) > 20
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
