"""Shared fixtures: one local Spark session, table folders and a DuckDB connection."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from solelake.schemas import FEED_SCHEMA

TABLES = ["order_feed", "legacy_feed", "clean_orders", "rejected_rows"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_over(sf001)


def feed_rows(spark: SparkSession, rows: list[dict]):
    """A feed DataFrame from dicts; absent cells are NULL, position defaults to list order."""
    full = []
    for i, r in enumerate(rows, start=1):
        base = {"src_file": "f1.csv", "src_row": i, "landed_at": None}
        base.update(r)
        full.append(tuple(base.get(f.name) for f in FEED_SCHEMA.fields))
    df = spark.createDataFrame(full, FEED_SCHEMA)
    from pyspark.sql import functions as F
    return df.withColumn("landed_at", F.coalesce("landed_at", F.lit("2024-01-01 00:00:00").cast("timestamp")))
