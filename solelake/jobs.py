"""Runnable jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``order_feed``, ``legacy_feed``, ``clean_orders``, ``rejected_rows``) and
returns a DataFrame. Jobs that write layer tables write them to a fresh
folder under the session's warehouse root (``solelake.warehouse.dir``, else
``spark.sql.warehouse.dir``) and return what they wrote or a report of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solelake.functions.dates import parse_day_first, require_day_first
from solelake.functions.names import camel_case_names
from solelake.functions.numbers import is_finite_number
from solelake.operators import kpis, quality, reports
from solelake.operators.constraints import add_audit_timestamp, check_primary_key as primary_key_violations
from solelake.operators.transform import (WIDE_PERCENT, calendar_columns as calendar_of, coerce_numeric as coerce,
                                          fill_defaults as fill, price_columns as prices, transform_valid as clean_of)
from solelake.plans.bronze import build_bronze as bronze_job
from solelake.plans.gold import GoldKeyError, build_gold as gold_job
from solelake.plans import recovery, resends
from solelake.plans.refresh import layer_row_counts as row_counts_of, read_raw
from solelake.plans.silver import build_silver as silver_job
from solelake.plans.warehouse import Warehouse
from solelake.schemas import CLEAN_SCHEMA, NUMERIC_SOURCE_COLUMNS, RAW_SCHEMA, REJECTED_SCHEMA, WIDE
from solelake.session import new_run_root
from solelake.sources.feed import conform_feed, drop_row_identity, read_feed as feed_reader
from solelake.sources.layers import read_table, replace_table, write_partitioned_by

# Audit time stamped by jobs that take a run time, unless one is given.
DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reader(spark, _path(tables_dir, "order_feed"))


def legacy_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reader(spark, _path(tables_dir, "legacy_feed"))


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_path(tables_dir, "clean_orders"))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_path(tables_dir, "rejected_rows"))


# Sources ------------------------------------------------------------------

def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows by column name, missing-value tokens as NULL, other text untouched."""
    return drop_row_identity(order_feed(spark, tables_dir))


def read_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full scan of the cleaned, typed layer."""
    return clean_orders(spark, tables_dir).select(*CLEAN_SCHEMA.names)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older-export rows fitted to the 18-column source layout; over-long text fails."""
    return drop_row_identity(conform_feed(legacy_feed(spark, tables_dir)))


def write_silver_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned layer partitioned by year and count each written partition."""
    target = new_run_root(spark, "clean_by_year")
    write_partitioned_by(read_layer(spark, tables_dir), target, ["year"])
    back = read_table(spark, target)
    return back.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


# Column functions ------------------------------------------------------------

def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven numeric cells as exact decimal(38,8), NULL where not a number."""
    feed = order_feed(spark, tables_dir)
    return coerce(feed, NUMERIC_SOURCE_COLUMNS, WIDE).select("src_file", "src_row", *NUMERIC_SOURCE_COLUMNS)


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount and units as numbers, 0 where missing or not numeric."""
    feed = coerce(order_feed(spark, tables_dir), ["discount_percent", "units_sold"], WIDE)
    return fill(feed).select("src_file", "src_row", "discount_percent", "units_sold")


def coerce_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-first dates of the older export, NULL where unreadable; never fails."""
    feed = legacy_feed(spark, tables_dir)
    return feed.select("src_file", "src_row", "order_date", parse_day_first("order_date").alias("parsed"))


def parse_date_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates as ISO text; any malformed date fails the job, naming the value."""
    feed = order_feed(spark, tables_dir)
    iso = F.date_format(require_day_first("order_date"), "yyyy-MM-dd")
    return feed.select("src_file", "src_row", iso.alias("iso_date"))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed order date with its year, full month name and full day name."""
    feed = order_feed(spark, tables_dir)
    cal = calendar_of(feed)
    return feed.select("src_file", "src_row", "order_date", cal["parsed"].alias("parsed"),
                       cal["year"].alias("year"), cal["month"].alias("month"),
                       cal["day_of_week"].alias("day_of_week"))


def rename_camel_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column name of the older export with its camelCase form; collisions fail."""
    names = spark.read.parquet(_path(tables_dir, "legacy_feed")).columns
    camel = camel_case_names(names)
    rows = [(i + 1, n, c) for i, (n, c) in enumerate(zip(names, camel))]
    return spark.createDataFrame(rows, "position int, source_name string, camel_name string")


def price_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed final price, revenue and per-unit discount for rows with numeric price and units."""
    feed = order_feed(spark, tables_dir)
    rows = feed.where(is_finite_number("base_price_usd") & is_finite_number("units_sold"))
    p = prices(rows, WIDE_PERCENT)
    return rows.select("src_file", "src_row", "order_id", p["final_price_usd"].alias("final_price_usd"),
                       p["revenue_usd"].alias("revenue_usd"), p["discount_amount"].alias("discount_amount"))


def add_audit_timestamp_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Cleaned rows with one injected ``validationTimestamp``."""
    return add_audit_timestamp(read_layer(spark, tables_dir), "validationTimestamp", run_ts)


# Quality rules -------------------------------------------------------------

def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row flagged ``is_duplicate`` unless it is its order id's first row in file order."""
    return quality.dedup_keep_first(order_feed(spark, tables_dir))


def _single_rules(spark: SparkSession, tables_dir: str, reasons: list[str], columns: list[str]) -> DataFrame:
    feed = order_feed(spark, tables_dir)
    return feed.select("src_file", "src_row", "landed_at", *columns,
                       quality.rule_verdicts(feed, reasons).alias("reason"))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason for a missing order id, brand or units sold, tested in that order."""
    return _single_rules(spark, tables_dir, [quality.MISSING_ORDER_ID, quality.MISSING_BRAND, quality.MISSING_UNITS],
                         ["order_id", "brand", "units_sold"])


def require_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason for non-numeric units sold, then non-numeric base price."""
    return _single_rules(spark, tables_dir, [quality.NON_NUMERIC_UNITS, quality.NON_NUMERIC_PRICE],
                         ["units_sold", "base_price_usd"])


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason for a numeric discount outside 0 to 100."""
    return _single_rules(spark, tables_dir, [quality.INVALID_DISCOUNT], ["discount_percent"])


def validate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its first failing rule, or NULL when valid."""
    return quality.validate_feed(order_feed(spark, tables_dir))


def rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rejection reason, plus valid and rejected totals (nine rows)."""
    return quality.rejection_counts(quality.validate_feed(order_feed(spark, tables_dir)))


def rejection_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, valid, rejected and duplicate rows, judged over the whole feed."""
    return reports.rejection_counts_by_file(quality.validate_feed(order_feed(spark, tables_dir)))


def duplicate_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that are missing or repeat, with counts and first position."""
    return reports.duplicate_order_report(order_feed(spark, tables_dir))


def transform_valid(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Typed cleaned rows from the feed rows that pass validation."""
    return clean_of(quality.accepted_rows(order_feed(spark, tables_dir)), run_ts)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned-layer order ids that are NULL or repeated."""
    return primary_key_violations(clean_orders(spark, tables_dir), "orderId")


def silver_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order ids that differ only in letter case."""
    return reports.silver_key_collisions(clean_orders(spark, tables_dir))


# KPIs ----------------------------------------------------------------------

def gold_brand_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, orders and average rating per brand."""
    return kpis.gold_brand_performance(clean_orders(spark, tables_dir))


def gold_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and orders per year and month name."""
    return kpis.gold_monthly_sales(clean_orders(spark, tables_dir))


def gold_channel_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and average units per order per sales channel."""
    return kpis.gold_channel_performance(clean_orders(spark, tables_dir))


def gold_country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per country."""
    return kpis.gold_country_performance(clean_orders(spark, tables_dir))


def gold_overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row over all cleaned orders."""
    return kpis.gold_overall_metrics(clean_orders(spark, tables_dir))


def sort_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KPI rows with their position by year, then month name as text."""
    return kpis.sort_monthly(kpis.gold_monthly_sales(clean_orders(spark, tables_dir)))


def sort_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country KPI rows with their position by revenue, highest first."""
    return kpis.sort_country_revenue(kpis.gold_country_performance(clean_orders(spark, tables_dir)))


def reconcile_gold_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each grouped KPI table adds up to the overall row."""
    return kpis.reconcile_gold_totals(kpis.gold_tables(clean_orders(spark, tables_dir)))


def check_gold_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per KPI table: cleaned rows that would form a NULL key group."""
    return kpis.check_gold_keys(clean_orders(spark, tables_dir))


def brand_kpis_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed rows straight to brand KPIs: validate, clean and aggregate in one job."""
    return kpis.gold_brand_performance(transform_valid(spark, tables_dir))


def legacy_clean(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return clean_of(quality.accepted_rows(legacy_feed(spark, tables_dir)), run_ts)


def legacy_overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall KPI row of the older export (no discounts or ratings there)."""
    return kpis.gold_overall_metrics(legacy_clean(spark, tables_dir))


def approx_distinct_orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing month: rows and an estimate of distinct order ids."""
    return reports.approx_distinct_orders_by_month(order_feed(spark, tables_dir))


def approx_revenue_quantiles_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand: approximate median and 90th-percentile order revenue."""
    return reports.approx_revenue_quantiles_by_brand(clean_orders(spark, tables_dir))


# Dead letters ----------------------------------------------------------------

def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dead-letter counts per reason with distinct order ids."""
    return reports.dead_letter_summary(rejected_rows(spark, tables_dir))


def dead_letter_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters collapsed to one row per distinct rejected row and reason."""
    return reports.dead_letter_distinct(rejected_rows(spark, tables_dir))


# Layers ----------------------------------------------------------------------

def build_bronze(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load the feed into a fresh raw layer and return the raw layer's rows."""
    wh = Warehouse(new_run_root(spark, "bronze"))
    bronze_job(order_feed(spark, tables_dir), wh.raw, run_ts)
    return read_table(spark, wh.raw, RAW_SCHEMA)


def set_aside_resent_files(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load the feed without files that were delivered before under another name; return what each file is."""
    wh = Warehouse(new_run_root(spark, "resends"))
    replace_table(resends.delivered_files(spark.read.parquet(_path(tables_dir, "order_feed"))), wh.deliveries)
    files = read_table(spark, wh.deliveries)
    resends.load_without_resends(order_feed(spark, tables_dir), files, wh.raw, run_ts)
    return files


def build_silver(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build the cleaned layer (and dead letters) from the feed; return the cleaned rows."""
    wh = Warehouse(new_run_root(spark, "silver"))
    silver_job(order_feed(spark, tables_dir), wh.clean, wh.rejected, run_ts)
    return read_table(spark, wh.clean, CLEAN_SCHEMA)


def build_silver_legacy(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Cleaned layer of the older export; rules and columns it lacks are skipped."""
    wh = Warehouse(new_run_root(spark, "silver_legacy"))
    silver_job(legacy_feed(spark, tables_dir), wh.clean, wh.rejected, run_ts)
    return read_table(spark, wh.clean, CLEAN_SCHEMA)


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-check and publish the five KPI tables; return the key report.

    When a key check fails nothing is published and the report is returned.
    """
    wh = Warehouse(new_run_root(spark, "gold"))
    try:
        return gold_job(read_layer(spark, tables_dir), wh.gold)
    except GoldKeyError as failure:
        return failure.report


def layer_row_counts(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows read and written at each stage of one refresh into a fresh warehouse."""
    wh = Warehouse(new_run_root(spark, "row_counts"))
    return row_counts_of(order_feed(spark, tables_dir), wh, run_ts)


# Changes to a cleaned layer that has rows ----------------------------------------

def loaded_warehouse(spark: SparkSession, tables_dir: str, job: str) -> Warehouse:
    """A fresh warehouse with the folder's cleaned layer and dead letters."""
    wh = Warehouse(new_run_root(spark, job))
    replace_table(read_layer(spark, tables_dir), wh.clean)
    replace_table(rejected_rows(spark, tables_dir).select(*REJECTED_SCHEMA.names), wh.rejected)
    return wh


def reprocess_dead_letters(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Orders that the cleaned layer lacked although a rejected copy is valid, now added to it."""
    wh = loaded_warehouse(spark, tables_dir, "reprocess")
    return recovery.reprocess_dead_letters(read_table(spark, wh.rejected, REJECTED_SCHEMA), wh.clean, run_ts)


def backfill_older_export(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The cleaned layer after the older export's orders joined it."""
    return recovery.backfill_older_export(legacy_feed(spark, tables_dir), loaded_warehouse(spark, tables_dir, "backfill"), run_ts)


def largest_delivery(feed: DataFrame) -> str | None:
    """The file with the most rows; of several, the smallest name."""
    first = feed.groupBy("src_file").count().orderBy(F.desc("count"), "src_file").first()
    return first and first["src_file"]


def withdraw_delivery(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load the whole feed, then withdraw its largest file; return the orders that changed."""
    wh = Warehouse(new_run_root(spark, "withdraw"))
    feed = order_feed(spark, tables_dir)
    bronze_job(feed, wh.raw, run_ts)
    silver_job(read_raw(spark, wh.raw), wh.clean, wh.rejected, run_ts)
    return recovery.withdraw_delivery(spark, wh, largest_delivery(feed), run_ts)


def monthly_sales_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month: sales as known when the month closed, and as known now."""
    accepted = quality.accepted_rows(order_feed(spark, tables_dir))
    return kpis.monthly_sales_restated(clean_of(accepted, DEFAULT_RUN_TS, keep=("landed_at",)))


# Feed monitoring --------------------------------------------------------------

def sent_price_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: accepted rows whose sent final price or revenue differs from the recomputed value."""
    return reports.sent_price_mismatches(quality.accepted_rows(order_feed(spark, tables_dir)))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing month: rows dated 30 or more days before their file landed."""
    return reports.late_arrivals(order_feed(spark, tables_dir))
