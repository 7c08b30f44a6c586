"""Quality rules, cleaning and KPIs on hand-written edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from solelake.operators import kpis, quality
from solelake.operators.transform import transform_valid
from tests.conftest import feed_rows

RUN_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

# Made-up order rows, one per edge case of the rules (order, cells, expected reason).
EDGE = [
    ("A1", "05/03/2021", "Nike", "100", "10", "2", "4.5", "Online", "USA", None),
    ("A1", "06/03/2021", "Puma", "80", "0", "1", "4.0", "Online", "USA", "duplicate order_id"),
    (None, "07/03/2021", "Nike", "80", "0", "1", "4.0", "Online", "USA", "missing order_id"),
    (None, "08/03/2021", "Nike", "80", "0", "1", "4.0", "Online", "USA", "duplicate order_id"),
    ("A2", "09/03/2021", None, "80", "150", "1", "4.0", "Online", "USA", "missing brand"),
    ("A2", "10/03/2021", "Nike", "80", "0", "1", "4.0", "Online", "USA", "duplicate order_id"),
    ("A3", "11/03/2021", "Nike", "80", "0", None, "4.0", "Online", "USA", "missing units_sold"),
    ("A4", "12/03/2021", "Nike", "80", "0", "two", "4.0", "Online", "USA", "non-numeric value in units_sold"),
    ("A5", "13/03/2021", "Nike", None, "0", "1", "4.0", "Online", "USA", "non-numeric value in base_price_usd"),
    ("A6", "14/03/2021", "Nike", "abc", "0", "1", "4.0", "Online", "USA", "non-numeric value in base_price_usd"),
    ("A7", "15/03/2021", "Nike", "80", "-0.01", "1", "4.0", "Online", "USA", "invalid discount_percent (outside 0-100)"),
    ("A8", "16/03/2021", "Nike", "80", "1000", "1", "4.0", "Online", "USA", "invalid discount_percent (outside 0-100)"),
    ("A9", "1/4/2021", "Nike", "50", "100", "1", "3.0", "Retail Store", "UK", None),
    ("A10", "29/02/2020", "Puma", "60", None, "3", None, "Online", "UK", None),
    ("A11", "31/12/2021", "Puma", "19.9999", "12.5", "7", "4.1", "Retail Store", "USA", None),
    ("A12", "15/01/2021", "ASICS", "40", "0", "-1", "5.0", "Online", "India", None),
]


def edge_feed(spark):
    keys = ["order_id", "order_date", "brand", "base_price_usd", "discount_percent", "units_sold",
            "customer_rating", "sales_channel", "country"]
    return feed_rows(spark, [dict(zip(keys, r[:9])) for r in EDGE])


def test_reasons_follow_rule_order(spark):
    tagged = quality.validate_feed(edge_feed(spark)).orderBy("src_row")
    assert [r["rejection_reason"] for r in tagged.collect()] == [r[9] for r in EDGE]


def test_valid_plus_rejected_equals_input(spark):
    counts = {r["outcome"]: r["rows"] for r in quality.rejection_counts(quality.validate_feed(edge_feed(spark))).collect()}
    assert len(counts) == 9
    assert counts["valid"] + counts["rejected"] == len(EDGE)
    assert sum(v for k, v in counts.items() if k not in ("valid", "rejected")) == counts["rejected"]


def test_cleaned_rows(spark):
    tagged = quality.validate_feed(edge_feed(spark))
    clean = transform_valid(tagged.where(F.col("rejection_reason").isNull()), RUN_TS)
    got = {r["orderId"]: (r["finalPriceUsd"], r["revenueUsd"], r["discountAmount"], r["year"], r["month"], r["dayOfWeek"])
           for r in clean.collect()}
    assert got == {
        "A1": (Decimal("90.0000"), Decimal("180.0000"), Decimal("10.0000"), 2021, "March", "Friday"),
        "A9": (Decimal("0.0000"), Decimal("0.0000"), Decimal("50.0000"), 2021, "April", "Thursday"),
        "A10": (Decimal("60.0000"), Decimal("180.0000"), Decimal("0.0000"), 2020, "February", "Saturday"),
        "A11": (Decimal("17.4999"), Decimal("122.4994"), Decimal("2.5000"), 2021, "December", "Friday"),
        "A12": (Decimal("40.0000"), Decimal("-40.0000"), Decimal("0.0000"), 2021, "January", "Friday"),
    }


def _gold(spark):
    tagged = quality.validate_feed(edge_feed(spark))
    return kpis.gold_tables(transform_valid(tagged.where(F.col("rejection_reason").isNull()), RUN_TS))


def test_gold_tables(spark):
    g = _gold(spark)
    brand = {tuple(r) for r in g["gold_brand_performance"].collect()}
    assert brand == {("ASICS", Decimal("-40.0000"), -1, 1, Decimal("5.00")),
                     ("Nike", Decimal("180.0000"), 3, 2, Decimal("3.75")),
                     ("Puma", Decimal("302.4994"), 10, 2, Decimal("4.10"))}
    monthly = [tuple(r)[1:] for r in kpis.sort_monthly(g["gold_monthly_sales"]).collect()]
    assert monthly == [(2020, "February", Decimal("180.0000"), 3, 1), (2021, "April", Decimal("0.0000"), 1, 1),
                       (2021, "December", Decimal("122.4994"), 7, 1), (2021, "January", Decimal("-40.0000"), -1, 1),
                       (2021, "March", Decimal("180.0000"), 2, 1)]
    channel = {tuple(r) for r in g["gold_channel_performance"].collect()}
    assert channel == {("Online", Decimal("320.0000"), 3, Decimal("1.3333")),
                       ("Retail Store", Decimal("122.4994"), 2, Decimal("4.0000"))}
    country = [tuple(r)[1:] for r in kpis.sort_country_revenue(g["gold_country_performance"]).collect()]
    assert country == [("USA", Decimal("302.4994"), 2), ("UK", Decimal("180.0000"), 2), ("India", Decimal("-40.0000"), 1)]
    assert tuple(g["gold_overall_metrics"].first()) == (1, Decimal("442.4994"), 12, 5, Decimal("4.15"))
    assert all(r["matches"] for r in kpis.reconcile_gold_totals(g).collect())


def test_empty_input_gives_one_overall_row(spark):
    empty = quality.validate_feed(feed_rows(spark, []))
    g = kpis.gold_tables(transform_valid(empty.where(F.col("rejection_reason").isNull()), RUN_TS))
    assert tuple(g["gold_overall_metrics"].first()) == (1, None, None, 0, None)
    assert g["gold_brand_performance"].count() == 0


def test_identical_copies_and_hot_key(spark):
    # Made-up rows: a placeholder id on most rows, one row loaded three times, NULL ids.
    rows = [{"order_id": "ORD-0", "brand": "b", "units_sold": "1", "base_price_usd": "1"} for _ in range(40)]
    rows += [{"order_id": None, "brand": "b", "units_sold": "1", "base_price_usd": "1"} for _ in range(5)]
    df = feed_rows(spark, rows)
    copy = df.where("src_row = 3")
    df = df.unionByName(copy).unionByName(copy).repartition(7)
    flags = quality.dedup_keep_first(df)
    firsts = flags.where(~F.col("is_duplicate")).collect()
    assert sorted((r["order_id"] or "", r["src_row"]) for r in firsts) == [("", 41), ("ORD-0", 1)]
    assert flags.count() == 47


def test_result_does_not_depend_on_partitioning(spark):
    a = {tuple(r) for r in quality.validate_feed(edge_feed(spark).repartition(1)).collect()}
    b = {tuple(r) for r in quality.validate_feed(edge_feed(spark).repartition(5, "brand")).collect()}
    assert a == b


def test_absent_columns_skip_their_rules(spark):
    df = edge_feed(spark).drop("discount_percent")
    tagged = {r["src_row"]: r["rejection_reason"] for r in quality.validate_feed(df).collect()}
    assert tagged[11] is None and tagged[12] is None
    clean = transform_valid(quality.validate_feed(df).where(F.col("rejection_reason").isNull()), RUN_TS)
    assert clean.where(F.col("discountPercent").isNotNull()).count() == 0


def test_kpis_from_partials_equal_direct_kpis(spark, data_root):
    for folder in ["sf0.01", "odd"]:
        clean = spark.read.parquet(f"{data_root}/{folder}/clean_orders.parquet")
        direct = kpis.gold_tables(clean)
        shared = kpis.gold_tables_from_partials(kpis.kpi_partials(clean))
        for name, df in direct.items():
            assert df.schema == shared[name].schema, name
            assert df.exceptAll(shared[name]).count() == 0 and shared[name].exceptAll(df).count() == 0, name


def test_without_discount_the_sent_final_price_feeds_revenue(spark):
    # Made-up rows of an export without a discount column.
    rows = [{"order_id": "L1", "brand": "b", "units_sold": "3", "base_price_usd": "10", "final_price_usd": "9.99995"},
            {"order_id": "L2", "brand": "b", "units_sold": "2", "base_price_usd": "10", "final_price_usd": "n/a"}]
    df = feed_rows(spark, rows).drop("discount_percent", "customer_rating", "customer_income_level")
    clean = {r.orderId: r for r in transform_valid(quality.accepted_rows(df), RUN_TS).collect()}
    assert clean["L1"].finalPriceUsd == Decimal("10.0000") and clean["L1"].revenueUsd == Decimal("29.9999")
    assert clean["L1"].discountAmount is None and clean["L1"].discountPercent is None
    assert clean["L2"].finalPriceUsd is None and clean["L2"].revenueUsd is None


def test_over_long_text_fails_instead_of_being_cut(spark):
    import pytest

    from solelake.sources.feed import conform_feed

    # Made-up row with a brand one character over its declared 255.
    rows = [{"order_id": "X1", "brand": "b" * 256, "units_sold": "1", "base_price_usd": "1"}]
    with pytest.raises(Exception, match="longer than 255"):
        conform_feed(feed_rows(spark, rows)).collect()
    with pytest.raises(Exception, match="longer than 255"):
        transform_valid(quality.accepted_rows(feed_rows(spark, rows)), RUN_TS).collect()
    ok = [{"order_id": "X1", "brand": "b" * 255, "units_sold": "1", "base_price_usd": "1"}]
    assert transform_valid(quality.accepted_rows(feed_rows(spark, ok)), RUN_TS).count() == 1


def test_split_rejected_partitions_the_input(spark):
    tagged = quality.validate_feed(edge_feed(spark))
    valid, rejected = quality.split_rejected(tagged, RUN_TS)
    assert valid.count() + rejected.count() == len(EDGE)
    assert "rejection_reason" not in valid.columns
    assert {r.rejected_at for r in rejected.select("rejected_at").collect()} == {RUN_TS.replace(tzinfo=None)}
    separate = quality.union_rejected([rejected.where(F.col("rejection_reason") == reason) for reason in quality.REASONS])
    assert separate.count() == rejected.count()


def test_discount_range_is_exact_at_its_edges(spark):
    inside = ["0", "-0", "100", "1e2", "100." + "0" * 40, "99." + "9" * 40, "0e50", "0.1e3", "1e-40"]
    outside = ["100." + "0" * 30 + "1", "+1.00" + "0" * 40 + "1e2", "1e50", "-1e-40", "100.01"]
    rows = spark.createDataFrame([(d,) for d in inside + outside], "discount_percent string")
    fails = quality.FEED_RULES[-1].fails()
    got = {r.discount_percent: r.fails for r in rows.select("discount_percent", fails.alias("fails")).collect()}
    assert got == {d: False for d in inside} | {d: True for d in outside}
