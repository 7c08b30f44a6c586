"""Every job with reference SQL gives the same rows as DuckDB over the same tables.

Run over the sf0.01 tables and over the small 'odd' copy (nulls, repeated rows
and keys).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from solelake import jobs
from solelake import reference_sql as sql
from tests.conftest import duck_over

CASES = {
    "sort_monthly": (jobs.sort_monthly, sql.MONTHLY_SALES_SORTED),
    "sort_country_revenue": (jobs.sort_country_revenue, sql.COUNTRY_REVENUE_SORTED),
    "brand_kpis_from_feed": (jobs.brand_kpis_from_feed, sql.BRAND_FROM_FEED),
    "legacy_overall_metrics": (jobs.legacy_overall_metrics, sql.LEGACY_OVERALL),
    "rejection_counts_by_file": (jobs.rejection_counts_by_file, sql.REJECTION_COUNTS_BY_FILE),
    "dead_letter_summary": (jobs.dead_letter_summary, sql.DEAD_LETTER_DAYS),
    "dead_letter_distinct": (jobs.dead_letter_distinct, sql.DEAD_LETTERS_DISTINCT),
    "silver_key_collisions": (jobs.silver_key_collisions, sql.CASE_COLLISIONS),
    "reconcile_gold_totals": (jobs.reconcile_gold_totals, sql.GOLD_TOTALS_RECONCILED),
    "read_feed": (jobs.read_feed, sql.FEED_CELLS),
    "read_layer": (jobs.read_layer, sql.CLEAN_LAYER),
    "write_silver_by_year": (jobs.write_silver_by_year, sql.ROWS_BY_YEAR),
    "conform_schema": (jobs.conform_schema, sql.LEGACY_CONFORMED),
    "add_audit_timestamp": (jobs.add_audit_timestamp_job, sql.CLEAN_RESTAMPED),
    "build_bronze": (jobs.build_bronze, sql.RAW_LAYER),
    "validate_feed": (jobs.validate_feed, sql.VALIDATED_FEED),
    "transform_valid": (jobs.transform_valid, sql.TRANSFORMED_FEED),
    "build_silver": (jobs.build_silver, sql.TRANSFORMED_FEED),
    "build_gold": (jobs.build_gold, sql.GOLD_KEY_REPORT),
    "build_silver_legacy": (jobs.build_silver_legacy, sql.TRANSFORMED_LEGACY),
    "check_primary_key": (jobs.check_primary_key, sql.PRIMARY_KEY_VIOLATIONS),
    "duplicate_order_report": (jobs.duplicate_order_report, sql.DUPLICATE_ORDERS),
    "dedup_keep_first": (jobs.dedup_keep_first, sql.FIRST_ROW_FLAGS),
    "require_columns": (jobs.require_columns, sql.REQUIRED_COLUMNS),
    "require_numeric": (jobs.require_numeric, sql.NUMERIC_COLUMNS_CHECK),
    "check_range": (jobs.check_range, sql.DISCOUNT_RANGE),
    "rename_camel_case": (jobs.rename_camel_case, sql.CAMEL_CASE_NAMES),
    "price_columns": (jobs.price_columns, sql.PRICES),
    "calendar_columns": (jobs.calendar_columns, sql.CALENDAR),
    "parse_date_strict": (jobs.parse_date_strict, sql.ISO_DATES),
    "check_gold_keys": (jobs.check_gold_keys, sql.GOLD_NULL_KEYS),
    "coerce_date": (jobs.coerce_date, sql.LEGACY_DATES),
    "coerce_numeric": (jobs.coerce_numeric, sql.NUMBERS),
    "fill_defaults": (jobs.fill_defaults, sql.NUMBERS_FILLED),
    "gold_brand_performance": (jobs.gold_brand_performance, sql.BRAND_PERFORMANCE),
    "gold_monthly_sales": (jobs.gold_monthly_sales, sql.MONTHLY_SALES),
    "gold_channel_performance": (jobs.gold_channel_performance, sql.CHANNEL_PERFORMANCE),
    "gold_country_performance": (jobs.gold_country_performance, sql.COUNTRY_PERFORMANCE),
    "gold_overall_metrics": (jobs.gold_overall_metrics, sql.OVERALL_METRICS),
    "layer_row_counts": (jobs.layer_row_counts, sql.REFRESH_ROW_COUNTS),
    "rejection_counts": (jobs.rejection_counts, sql.REJECTION_COUNTS),
    "sent_price_mismatches": (jobs.sent_price_mismatches, sql.SENT_PRICE_MISMATCHES),
    "late_arrivals": (jobs.late_arrivals, sql.LATE_ARRIVALS),
    "reprocess_dead_letters": (jobs.reprocess_dead_letters, sql.DEAD_LETTERS_RECOVERED),
    "backfill_older_export": (jobs.backfill_older_export, sql.CLEAN_WITH_OLDER_EXPORT),
    "withdraw_delivery": (jobs.withdraw_delivery, sql.ORDERS_CHANGED_BY_WITHDRAWAL),
    "set_aside_resent_files": (jobs.set_aside_resent_files, sql.DELIVERED_FILES),
    "monthly_sales_restated": (jobs.monthly_sales_restated, sql.MONTHS_RESTATED),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


_DUCKS = {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    con = _DUCKS.setdefault(folder, duck_over(tables))
    job, query = CASES[name]
    df = job(spark, tables)
    result = con.execute(query)
    expected_cols = [c[0] for c in result.description]
    assert df.columns == expected_cols
    assert _rows(df.collect()) == _rows(result.fetchall())
