"""Layer tables: atomic replace, append-only dead letters, partitioned writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from solelake.sources.layers import append_table, read_table, replace_table, stage, write_partitioned_by


def _ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def test_replace_is_idempotent_and_switches_whole(spark, tmp_path):
    t = str(tmp_path / "t")
    replace_table(_ints(spark, [1, 2]), t)
    replace_table(_ints(spark, [3]), t)
    replace_table(_ints(spark, [3]), t)
    assert sorted(r.x for r in read_table(spark, t).collect()) == [3]


def test_failed_write_keeps_previous_rows(spark, tmp_path):
    t = str(tmp_path / "t")
    replace_table(_ints(spark, [1, 2]), t)
    bad = _ints(spark, [5, 6]).withColumn("x", F.when(F.col("x") == 6, F.raise_error(F.lit("boom"))).otherwise(F.col("x")))
    with pytest.raises(Exception):
        replace_table(bad, t)
    assert sorted(r.x for r in read_table(spark, t).collect()) == [1, 2]


def test_staged_rows_are_invisible_until_published(spark, tmp_path):
    t = str(tmp_path / "t")
    replace_table(_ints(spark, [1]), t)
    s = stage(_ints(spark, [9]), t)
    assert [r.x for r in read_table(spark, t).collect()] == [1]
    s.publish()
    assert [r.x for r in read_table(spark, t).collect()] == [9]


def test_append_keeps_rows_and_skips_empty(spark, tmp_path):
    t = str(tmp_path / "t")
    replace_table(_ints(spark, [1, 1]), t)
    assert append_table(_ints(spark, []), t) == 0
    assert append_table(_ints(spark, [2]), t) == 1
    assert append_table(_ints(spark, [2]), t, segment="batch-000000000001") == 1
    assert append_table(_ints(spark, [2]), t, segment="batch-000000000001") == -1
    assert sorted(r.x for r in read_table(spark, t).collect()) == [1, 1, 2, 2]


def test_partitioned_write_prunes_by_year(spark, tmp_path):
    t = str(tmp_path / "t")
    df = spark.createDataFrame([(2020, "a"), (2021, "b"), (None, "c")], "year int, v string")
    write_partitioned_by(df, t, ["year"])
    back = read_table(spark, t)
    assert sorted((r.year or 0, r.v) for r in back.collect()) == [(0, "c"), (2020, "a"), (2021, "b")]
    only = back.where("year = 2021")
    assert [r.v for r in only.collect()] == ["b"]
    assert "PartitionFilters: [isnotnull(year" in only._jdf.queryExecution().executedPlan().toString()


def test_small_scans_are_spread_and_large_ones_left_alone(spark):
    from solelake.sources.feed import spread_small_scan

    slots = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread_small_scan(one).rdd.getNumPartitions() == slots
    many = spark.range(100).repartition(slots + 3)
    assert spread_small_scan(many) is many
    assert spread_small_scan(one, stored_bytes=3 << 20).rdd.getNumPartitions() == min(slots, 3)
    assert spread_small_scan(one, stored_bytes=1000) is one
