"""Declared layouts of the layer tables.

The feed, raw layer and dead-letter table keep the 18 source columns as text;
the cleaned layer and the KPI tables are typed. The declared text lengths are
the ones the original relational tables enforce, kept here so that Parquet
and JDBC targets refuse the same rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of the delivered sales CSV, in header order.
SOURCE_COLUMNS = [
    "order_id", "order_date", "brand", "model_name", "category", "gender",
    "size", "color", "base_price_usd", "discount_percent", "final_price_usd",
    "units_sold", "revenue_usd", "payment_method", "sales_channel", "country",
    "customer_income_level", "customer_rating",
]

# Where a feed row came from: file, 1-based data line, arrival time.
POSITION_COLUMNS = ["src_file", "src_row", "landed_at"]

# File order of feed rows: arrival time, then file path, then line.
FILE_ORDER = ["landed_at", "src_file", "src_row"]

# Declared maximum lengths (characters) of the source text columns.
SOURCE_TEXT_LENGTHS = {
    "order_id": 255, "brand": 255, "model_name": 255, "category": 255,
    "country": 100,
    "gender": 50, "color": 50, "units_sold": 50, "payment_method": 50,
    "sales_channel": 50, "customer_income_level": 50,
}

# Declared maximum lengths (characters) of the cleaned layer's text columns.
CLEAN_TEXT_LENGTHS = {
    "orderId": 255, "brand": 255, "modelName": 255, "category": 255,
    "gender": 50, "color": 50, "paymentMethod": 50, "salesChannel": 50,
    "country": 100, "customerIncomeLevel": 50, "month": 20, "dayOfWeek": 20,
}

# Dead-letter text columns that carry a declared length.
REJECTED_TEXT_LENGTHS = dict(SOURCE_TEXT_LENGTHS, rejection_reason=255)

NUMERIC_SOURCE_COLUMNS = [
    "size", "base_price_usd", "discount_percent", "final_price_usd",
    "units_sold", "revenue_usd", "customer_rating",
]

MONEY = T.DecimalType(15, 4)
SIZE = T.DecimalType(5, 2)
PERCENT = T.DecimalType(5, 2)
RATING = T.DecimalType(3, 2)
REVENUE_TOTAL = T.DecimalType(20, 4)
AVG_UNITS = T.DecimalType(10, 4)
# Wide decimal used to read any numeric cell before it is narrowed.
WIDE = T.DecimalType(38, 8)


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMA = _struct(
    [("src_file", T.StringType()), ("src_row", T.LongType()), ("landed_at", T.TimestampType())]
    + [(c, T.StringType()) for c in SOURCE_COLUMNS]
)

RAW_SCHEMA = _struct(
    [(f.name, f.dataType) for f in FEED_SCHEMA.fields]
    + [("ingestion_timestamp", T.TimestampType())]
)

REJECTED_SCHEMA = _struct(
    [(c, T.StringType()) for c in SOURCE_COLUMNS]
    + [("rejection_reason", T.StringType()), ("rejected_at", T.TimestampType())]
)

CLEAN_SCHEMA = _struct([
    ("orderId", T.StringType()), ("orderDate", T.DateType()),
    ("brand", T.StringType()), ("modelName", T.StringType()),
    ("category", T.StringType()), ("gender", T.StringType()),
    ("size", SIZE), ("color", T.StringType()),
    ("basePriceUsd", MONEY), ("discountPercent", PERCENT),
    ("finalPriceUsd", MONEY), ("unitsSold", T.IntegerType()),
    ("revenueUsd", MONEY), ("paymentMethod", T.StringType()),
    ("salesChannel", T.StringType()), ("country", T.StringType()),
    ("customerIncomeLevel", T.StringType()), ("customerRating", RATING),
    ("year", T.IntegerType()), ("month", T.StringType()),
    ("dayOfWeek", T.StringType()), ("discountAmount", MONEY),
    ("validationTimestamp", T.TimestampType()),
])

GOLD_SCHEMAS = {
    "gold_brand_performance": _struct([
        ("brand", T.StringType()), ("total_revenue_usd", REVENUE_TOTAL),
        ("total_units_sold", T.LongType()), ("total_orders", T.LongType()),
        ("avg_customer_rating", RATING),
    ]),
    "gold_monthly_sales": _struct([
        ("year", T.IntegerType()), ("month", T.StringType()),
        ("total_revenue_usd", REVENUE_TOTAL), ("total_units_sold", T.LongType()),
        ("total_orders", T.LongType()),
    ]),
    "gold_channel_performance": _struct([
        ("salesChannel", T.StringType()), ("total_revenue_usd", REVENUE_TOTAL),
        ("total_orders", T.LongType()), ("avg_units_per_order", AVG_UNITS),
    ]),
    "gold_country_performance": _struct([
        ("country", T.StringType()), ("total_revenue_usd", REVENUE_TOTAL),
        ("total_orders", T.LongType()),
    ]),
    "gold_overall_metrics": _struct([
        ("id", T.IntegerType()), ("total_revenue_usd", REVENUE_TOTAL),
        ("total_units_sold", T.LongType()), ("total_orders", T.LongType()),
        ("avg_customer_rating", RATING),
    ]),
}

# Primary key of each KPI table.
GOLD_KEYS = {
    "gold_brand_performance": ["brand"],
    "gold_monthly_sales": ["year", "month"],
    "gold_channel_performance": ["salesChannel"],
    "gold_country_performance": ["country"],
    "gold_overall_metrics": ["id"],
}

GOLD_TEXT_LENGTHS = {
    "gold_brand_performance": {"brand": 255},
    "gold_monthly_sales": {"month": 20},
    "gold_channel_performance": {"salesChannel": 50},
    "gold_country_performance": {"country": 100},
    "gold_overall_metrics": {},
}

GOLD_TABLES = list(GOLD_SCHEMAS)
