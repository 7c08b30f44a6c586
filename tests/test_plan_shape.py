"""Physical plans: no Python in the hot path, pruned scans, a balanced deduplication."""

from __future__ import annotations

from solelake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_runs_without_python_or_windows(spark, data_root):
    plan = _plan(jobs.validate_feed(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan
    # Keep-first is an aggregate plus a join on row identity, not a window over order ids.
    assert "Window" not in plan


def test_kpi_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.gold_country_performance(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "ReadSchema: struct<orderId:string,revenueUsd:decimal(15,4),country:string>" in plan
    assert "Python" not in plan


def test_hot_order_id_is_not_gathered_in_one_task(spark):
    from pyspark.sql import functions as F

    from solelake.operators import quality
    from tests.conftest import feed_rows

    # Made-up feed: one placeholder id on 90% of the rows.
    rows = [{"order_id": "ORD-000000000000" if i % 10 else f"O{i}", "src_row": i} for i in range(2000)]
    feed = feed_rows(spark, rows).repartition(8)
    saved = {k: spark.conf.get(k) for k in ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        marked = quality.mark_duplicates(feed)
        sizes = [r["n"] for r in marked.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
        assert sum(sizes) == 2000
        assert max(sizes) < 0.3 * 2000
        assert marked.where(~F.col("is_duplicate")).count() == 201
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_first_rows_are_never_broadcast(spark, data_root):
    # So small a feed would be broadcast if Spark chose by its estimate, which is as wrong for a large one.
    for job in (jobs.validate_feed, jobs.transform_valid):
        df = job(spark, f"{data_root}/sf0.001")
        df.collect()
        assert "BroadcastHashJoin" not in _plan(df) and "SortMergeJoin" in _plan(df)


def test_delivered_files_are_worked_out_once(spark, data_root):
    # What the load left out is read back, not found again by another pass over the feed.
    assert "Exchange" not in _plan(jobs.set_aside_resent_files(spark, f"{data_root}/sf0.001"))


def test_first_rows_of_a_file_in_one_piece_are_not_found_by_one_task(spark):
    from solelake.operators import quality

    # Made-up rows that a single task reads; each id comes twice.
    feed = spark.range(0, 40000, 1, 1).selectExpr("CAST(id % 20000 AS string) AS order_id", "TIMESTAMP '2024-01-01' AS landed_at",
                                                  "'f.csv' AS src_file", "id AS src_row", "'f' AS _rid_file", "id AS _rid_index")
    firsts = quality.first_row_flags(feed)
    # Finding the first rows sorts them by id, so they are dealt out before.
    assert "Exchange" in _plan(firsts).rpartition("partial_min")[2]
    assert sorted(r["_rid_index"] for r in firsts.collect()) == list(range(20000))
