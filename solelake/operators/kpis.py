"""The five KPI tables (Gold) and checks over them.

Each table is one grouped aggregate over the cleaned layer, combined
map-side before its shuffle, so the shuffle carries one row per group per
task. Sums are exact decimals; averages are exact quotients rounded half away
from zero (the rating first to 6 places, then to 2). NULL keys form their own
group. The result sizes are bounded by the number of distinct keys, not by
the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solelake.operators.constraints import conform_to_schema
from solelake.schemas import AVG_UNITS, GOLD_KEYS, GOLD_SCHEMAS, GOLD_TABLES, RATING, REVENUE_TOTAL, GOLD_TEXT_LENGTHS
from solelake.functions.dates import utc_wall_time
from solelake.functions.numbers import round_half_up


# Ratings are summed as decimal(22, 2): enough for 10^19 orders.
WIDE_RATING = T.DecimalType(12, 2)
RATING_SUM = T.DecimalType(22, 2)


def _revenue() -> Column:
    return round_half_up(F.sum("revenueUsd"), REVENUE_TOTAL, "total_revenue_usd").alias("total_revenue_usd")


def _units() -> Column:
    return F.sum(F.col("unitsSold").cast("bigint")).alias("total_units_sold")


def _orders() -> Column:
    return F.count("orderId").alias("total_orders")


def _avg_rating() -> Column:
    # The average is rounded to 6 places, then to 2; its sum is wide enough for any number of orders.
    total = F.sum(F.col("customerRating").cast(WIDE_RATING))
    six = round_half_up(mean_of_sums(total, F.count("customerRating"), RATING_SUM), T.DecimalType(7, 6))
    return round_half_up(six, RATING, "avg_customer_rating").alias("avg_customer_rating")


def _avg_units() -> Column:
    exact = F.avg(F.col("unitsSold").cast(T.DecimalType(10, 0)))
    return round_half_up(exact, AVG_UNITS, "avg_units_per_order").alias("avg_units_per_order")


def _finish(df: DataFrame, table: str) -> DataFrame:
    return conform_to_schema(df, GOLD_SCHEMAS[table], GOLD_TEXT_LENGTHS[table], table)


def gold_brand_performance(clean: DataFrame) -> DataFrame:
    """Revenue, units, orders and average rating per exact brand value."""
    out = clean.groupBy("brand").agg(_revenue(), _units(), _orders(), _avg_rating())
    return _finish(out, "gold_brand_performance")


def gold_monthly_sales(clean: DataFrame) -> DataFrame:
    """Revenue, units and orders per (year, month name); undated rows form (NULL, NULL)."""
    out = clean.groupBy("year", "month").agg(_revenue(), _units(), _orders())
    return _finish(out, "gold_monthly_sales")


def gold_channel_performance(clean: DataFrame) -> DataFrame:
    """Revenue, orders and average units per order for each exact sales channel."""
    out = clean.groupBy("salesChannel").agg(_revenue(), _orders(), _avg_units())
    return _finish(out, "gold_channel_performance")


def gold_country_performance(clean: DataFrame) -> DataFrame:
    """Revenue and orders per exact country value."""
    out = clean.groupBy("country").agg(_revenue(), _orders())
    return _finish(out, "gold_country_performance")


def gold_overall_metrics(clean: DataFrame) -> DataFrame:
    """Exactly one row, ``id = 1``, even for empty input."""
    out = clean.agg(_revenue(), _units(), _orders(), _avg_rating()).withColumn("id", F.lit(1))
    return _finish(out, "gold_overall_metrics")


def monthly_sales_restated(clean: DataFrame) -> DataFrame:
    """Per (year, month) of the order date: orders and revenue when the month closed, and now.

    ``clean`` also has ``landed_at``, when each order's row arrived. A month
    closes at 00:00 UTC on the first day of the next one. As later files never
    change which copy of an order counts, both states come from one pass.
    Undated rows form (NULL, NULL), which never closes.
    """
    next_month = F.add_months(F.trunc("orderDate", "month"), 1)
    in_time = F.to_date(utc_wall_time(clean, "landed_at")) < next_month
    dated = F.col("year").isNotNull()

    def revenue(value: Column, name: str) -> Column:
        return round_half_up(F.coalesce(F.sum(value), F.lit(0).cast(REVENUE_TOTAL)), REVENUE_TOTAL, name)

    sums = clean.groupBy("year", "month").agg(
        F.count_if(in_time).alias("closed"), revenue(F.when(in_time, F.col("revenueUsd")), "revenue_at_close").alias("closed_revenue"),
        F.count(F.lit(1)).alias("orders_now"), revenue(F.col("revenueUsd"), "revenue_now").alias("revenue_now"))
    return sums.select("year", "month", F.when(dated, F.col("closed")).alias("orders_at_close"),
                       F.when(dated, F.col("closed_revenue")).alias("revenue_at_close"), "orders_now", "revenue_now")


GOLD_BUILDERS = {
    "gold_brand_performance": gold_brand_performance,
    "gold_monthly_sales": gold_monthly_sales,
    "gold_channel_performance": gold_channel_performance,
    "gold_country_performance": gold_country_performance,
    "gold_overall_metrics": gold_overall_metrics,
}


def gold_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """All five KPI tables, keyed by table name, each from its own aggregate."""
    return {name: build(clean) for name, build in GOLD_BUILDERS.items()}


PARTIAL_KEYS = ["brand", "year", "month", "salesChannel", "country"]


def kpi_partials(clean: DataFrame) -> DataFrame:
    """Sums and counts per (brand, year, month, channel, country), from one scan of the cleaned layer.

    Every KPI table is a re-aggregation of these rows, whose number is bounded
    by the key combinations present, not by the number of orders.
    """
    return clean.groupBy(*PARTIAL_KEYS).agg(
        F.sum("revenueUsd").alias("revenue"),
        F.sum(F.col("unitsSold").cast("bigint")).alias("units"),
        F.count("unitsSold").alias("units_n"),
        F.count("orderId").alias("orders"),
        F.sum(F.col("customerRating").cast(WIDE_RATING)).alias("rating_sum"),
        F.count("customerRating").alias("rating_n"),
    )


def mean_of_sums(total: Column, n: Column, sum_type: T.DecimalType) -> Column:
    return F.when(n > 0, total.cast(sum_type) / n.cast(T.DecimalType(20, 0)))


def gold_tables_from_partials(partials: DataFrame) -> dict[str, DataFrame]:
    """The five KPI tables re-aggregated from ``kpi_partials`` rows."""
    revenue = round_half_up(F.sum("revenue"), REVENUE_TOTAL, "total_revenue_usd").alias("total_revenue_usd")
    units = F.sum("units").alias("total_units_sold")
    orders = F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders")
    rating6 = round_half_up(mean_of_sums(F.sum("rating_sum"), F.sum("rating_n"), RATING_SUM),
                            T.DecimalType(7, 6), "avg_customer_rating")
    rating = round_half_up(rating6, RATING, "avg_customer_rating").alias("avg_customer_rating")
    units4 = round_half_up(mean_of_sums(F.sum("units"), F.sum("units_n"), T.DecimalType(20, 0)), T.DecimalType(14, 4),
                           "avg_units_per_order")
    avg_units = round_half_up(units4, AVG_UNITS, "avg_units_per_order").alias("avg_units_per_order")
    out = {
        "gold_brand_performance": partials.groupBy("brand").agg(revenue, units, orders, rating),
        "gold_monthly_sales": partials.groupBy("year", "month").agg(revenue, units, orders),
        "gold_channel_performance": partials.groupBy("salesChannel").agg(revenue, orders, avg_units),
        "gold_country_performance": partials.groupBy("country").agg(revenue, orders),
        "gold_overall_metrics": partials.agg(revenue, units, orders, rating).withColumn("id", F.lit(1)),
    }
    return {name: _finish(df, name) for name, df in out.items()}


def sort_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly rows with ``position``: year ascending (NULL first), then month name as text.

    Month names sort alphabetically (April, August, December, ...), as the
    table stores names, not numbers. The window has no partition key, which
    is fine here: its input has one row per month, not per order.
    """
    w = Window.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    return monthly.select(F.row_number().over(w).alias("position"), *monthly.columns).orderBy("position")


def sort_country_revenue(country: DataFrame) -> DataFrame:
    """Country rows with ``position``: revenue descending (NULL last), ties by country (NULL first)."""
    w = Window.orderBy(F.col("total_revenue_usd").desc_nulls_last(), F.col("country").asc_nulls_first())
    return country.select(F.row_number().over(w).alias("position"), *country.columns).orderBy("position")


def gold_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per KPI table: ``row_count`` and ``bad_keys`` (rows whose key has a NULL part or repeats)."""
    parts = []
    for name in GOLD_TABLES:
        keys = GOLD_KEYS[name]
        t = tables[name]
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
        per_key = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(any_null | (F.col("n") > 1), F.col("n"))), F.lit(0))
                .cast("bigint").alias("bad_keys"),
            ).select(F.lit(name).alias("table_name"), "row_count", "bad_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_gold_keys(clean: DataFrame) -> DataFrame:
    """Per KPI table: cleaned rows whose group key has a NULL part, and how many such groups.

    One pass over the cleaned layer with conditional counts.
    """
    null_keys = {
        "gold_brand_performance": F.col("brand").isNull(),
        "gold_monthly_sales": F.col("year").isNull() | F.col("month").isNull(),
        "gold_channel_performance": F.col("salesChannel").isNull(),
        "gold_country_performance": F.col("country").isNull(),
        "gold_overall_metrics": F.lit(False),
    }
    aggs = []
    for i, (name, cond) in enumerate(null_keys.items()):
        aggs.append(F.count(F.when(cond, 1)).alias(f"r{i}"))
    if "year" in clean.columns:
        # (NULL, 'x') and ('x', NULL) pairs are separate groups; count distinct NULL-key groups.
        aggs.append(F.count_distinct(F.when(null_keys["gold_monthly_sales"],
                                            F.to_json(F.struct(F.col("year"), F.col("month"))))).alias("g_month"))
    wide = clean.agg(*aggs)
    rows = []
    for i, name in enumerate(null_keys):
        rows_col = F.col(f"r{i}")
        if name == "gold_monthly_sales":
            groups = F.col("g_month")
        elif name == "gold_overall_metrics":
            groups = F.lit(0)
        else:
            groups = F.when(rows_col > 0, 1).otherwise(0)
        rows.append(F.struct(F.lit(name).alias("table_name"), rows_col.cast("bigint").alias("null_key_rows"),
                             groups.cast("bigint").alias("null_groups")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def reconcile_gold_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per grouped KPI table: totals over all groups, and whether they equal the overall row.

    The four grouped totals and the overall row are five rows; the overall
    values are spread to the others with a window over those five rows.
    """
    overall_name = "gold_overall_metrics"
    parts = []
    for name in ["gold_brand_performance", "gold_monthly_sales", "gold_channel_performance",
                 "gold_country_performance", overall_name]:
        t = tables[name]
        units = F.sum("total_units_sold") if "total_units_sold" in t.columns else F.lit(None).cast("bigint")
        parts.append(t.agg(
            F.sum(F.col("total_revenue_usd").cast(T.DecimalType(38, 4))).cast(T.DecimalType(38, 4)).alias("total_revenue_usd"),
            F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
            units.cast("bigint").alias("total_units_sold"),
        ).select(F.lit(name).alias("table_name"), "*"))
    sums = parts[0]
    for p in parts[1:]:
        sums = sums.unionByName(p)
    everything = Window.partitionBy(F.lit(0))
    is_overall = F.col("table_name") == overall_name

    def overall(c: str) -> Column:
        return F.max(F.when(is_overall, F.col(c))).over(everything)

    matches = (
        F.col("total_revenue_usd").eqNullSafe(overall("total_revenue_usd"))
        & F.col("total_orders").eqNullSafe(overall("total_orders"))
        & (F.col("total_units_sold").isNull() | F.col("total_units_sold").eqNullSafe(overall("total_units_sold")))
    )
    return (sums.select("table_name", "total_revenue_usd", "total_orders", "total_units_sold",
                        matches.alias("matches"))
            .where(~is_overall))
