"""Reference SQL (DuckDB dialect) for the jobs in ``solelake.jobs``.

Each constant states, over the input tables registered as views under their
own names (``order_feed``, ``legacy_feed``, ``clean_orders``,
``rejected_rows``), what the job of the same purpose returns. The tests run
them in DuckDB and compare with the Spark jobs. They are written
independently of the Spark code: window functions instead of the
aggregate-and-join deduplication, integer arithmetic for exact averages.
"""

from __future__ import annotations

from solelake.functions.nulls import MISSING_TOKENS
from solelake.schemas import SOURCE_COLUMNS

RUN_TS = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUM = r"'[ \t\n\f\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\f\r]*'"
_DATE = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"


def _num(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, {_NUM}), false)"


def _cells(table: str, columns: list[str]) -> str:
    cells = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in columns)
    return f"SELECT src_file, src_row, landed_at, {cells} FROM {table}"


LEGACY_COLUMNS = [c for c in SOURCE_COLUMNS if c not in ("discount_percent", "customer_income_level", "customer_rating")]

# Feed cells with missing-value tokens as NULL.
FEED_CELLS = _cells("order_feed", SOURCE_COLUMNS)
LEGACY_CELLS = _cells("legacy_feed", LEGACY_COLUMNS)

_DISCOUNT_OUT = (f"({_num('discount_percent')} AND (regexp_matches(discount_percent, '^[ \\t\\n\\f\\r]*-[0.]*[1-9]') "
                 "OR TRY_CAST(discount_percent AS DECIMAL(38,30)) IS NULL "
                 "OR TRY_CAST(discount_percent AS DECIMAL(38,30)) > 100))")


def _rules(with_discount: bool) -> str:
    discount = (f"WHEN {_DISCOUNT_OUT} THEN 'invalid discount_percent (outside 0-100)' " if with_discount else "")
    return f"""WHEN order_id IS NULL THEN 'missing order_id'
  WHEN brand IS NULL THEN 'missing brand'
  WHEN units_sold IS NULL THEN 'missing units_sold'
  WHEN NOT {_num('units_sold')} THEN 'non-numeric value in units_sold'
  WHEN NOT {_num('base_price_usd')} THEN 'non-numeric value in base_price_usd'
  {discount}"""


def _validated(cells: str, with_discount: bool, order: str = "landed_at, src_file, src_row") -> str:
    return f"""SELECT *, CASE
  WHEN row_number() OVER (PARTITION BY order_id ORDER BY {order}) > 1 THEN 'duplicate order_id'
  {_rules(with_discount)}END AS rejection_reason
FROM ({cells})"""


# Every feed row with its first failing rule.
VALIDATED_FEED = _validated(FEED_CELLS, True)
VALIDATED_LEGACY = _validated(LEGACY_CELLS, False)


def _parsed_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DATE}) THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"


def _dec(c: str, t: str) -> str:
    return f"CASE WHEN {_num(c)} THEN TRY_CAST({c} AS {t}) END"


_CLEAN_TAIL = f"""CAST(year(orderDate) AS INTEGER) AS year, strftime(orderDate, '%B') AS month,
  strftime(orderDate, '%A') AS dayOfWeek"""


def _clean(validated: str, legacy: bool) -> str:
    if legacy:
        prices = f"""NULL::DECIMAL(5,2) AS discountPercent,
    CAST({_dec('final_price_usd', 'DECIMAL(27,9)')} AS DECIMAL(15,4)) AS finalPriceUsd,
    CAST({_dec('final_price_usd', 'DECIMAL(27,9)')} * u AS DECIMAL(15,4)) AS revenueUsd,
    NULL::VARCHAR AS customerIncomeLevel, NULL::DECIMAL(3,2) AS customerRating,
    NULL::DECIMAL(15,4) AS discountAmount"""
        d = ""
    else:
        prices = """d AS discountPercent,
    CAST(p * (1 - d * 0.01) AS DECIMAL(15,4)) AS finalPriceUsd,
    CAST(p * (1 - d * 0.01) * u AS DECIMAL(15,4)) AS revenueUsd,
    customer_income_level AS customerIncomeLevel, rating AS customerRating,
    CAST(p * d * 0.01 AS DECIMAL(15,4)) AS discountAmount"""
        d = (f", coalesce({_dec('discount_percent', 'DECIMAL(5,2)')}, 0::DECIMAL(5,2)) AS d,"
             f" {_dec('customer_rating', 'DECIMAL(3,2)')} AS rating")
    return f"""SELECT orderId, orderDate, brand, modelName, category, gender, size, color,
  basePriceUsd, discountPercent, finalPriceUsd, unitsSold, revenueUsd, paymentMethod, salesChannel,
  country, customerIncomeLevel, customerRating, {_CLEAN_TAIL}, discountAmount,
  {RUN_TS} AS validationTimestamp
FROM (
  SELECT order_id AS orderId, {_parsed_date('order_date')} AS orderDate, brand, model_name AS modelName,
    category, gender, {_dec('size', 'DECIMAL(5,2)')} AS size, color, p AS basePriceUsd, u AS unitsSold,
    payment_method AS paymentMethod, sales_channel AS salesChannel, country,
    {prices}
  FROM (
    SELECT *, {_dec('base_price_usd', 'DECIMAL(15,4)')} AS p,
      CAST(round({_dec('units_sold', 'DECIMAL(38,18)')}, 0) AS INTEGER) AS u{d}
    FROM ({validated}) WHERE rejection_reason IS NULL))"""


# Cleaned rows of the accepted feed rows.
TRANSFORMED_FEED = _clean(VALIDATED_FEED, legacy=False)
TRANSFORMED_LEGACY = _clean(VALIDATED_LEGACY, legacy=True)


def _avg_rating(c: str = "customerRating") -> str:
    # Exact mean rounded half away from zero to 6 places, then to 2.
    s100 = f"CAST(sum({c}) * 100 AS HUGEINT)"
    n = f"count({c})"
    six = f"(({s100} * 20000 + sign({s100}) * {n}) // (2 * {n}))"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({six} AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(3,2)) END"


def _avg_units(c: str = "unitsSold") -> str:
    s = f"CAST(sum({c}) AS HUGEINT)"
    n = f"count({c})"
    four = f"(({s} * 20000 + sign({s}) * {n}) // (2 * {n}))"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({four} AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END"


_REV = "CAST(sum(revenueUsd) AS DECIMAL(20,4)) AS total_revenue_usd"
_UNITS = "CAST(sum(unitsSold) AS BIGINT) AS total_units_sold"
_ORDERS = "count(orderId) AS total_orders"


def brand_performance(source: str) -> str:
    return (f"SELECT brand, {_REV}, {_UNITS}, {_ORDERS}, {_avg_rating()} AS avg_customer_rating "
            f"FROM ({source}) GROUP BY brand")


def monthly_sales(source: str) -> str:
    return f"SELECT year, month, {_REV}, {_UNITS}, {_ORDERS} FROM ({source}) GROUP BY year, month"


def channel_performance(source: str) -> str:
    return (f"SELECT salesChannel, {_REV}, {_ORDERS}, {_avg_units()} AS avg_units_per_order "
            f"FROM ({source}) GROUP BY salesChannel")


def country_performance(source: str) -> str:
    return f"SELECT country, {_REV}, {_ORDERS} FROM ({source}) GROUP BY country"


def overall_metrics(source: str) -> str:
    return (f"SELECT 1 AS id, {_REV}, {_UNITS}, {_ORDERS}, {_avg_rating()} AS avg_customer_rating "
            f"FROM ({source})")


CLEAN = "SELECT * FROM clean_orders"

BRAND_PERFORMANCE = brand_performance(CLEAN)
MONTHLY_SALES = monthly_sales(CLEAN)
CHANNEL_PERFORMANCE = channel_performance(CLEAN)
COUNTRY_PERFORMANCE = country_performance(CLEAN)
OVERALL_METRICS = overall_metrics(CLEAN)

MONTHLY_SALES_SORTED = (f"SELECT CAST(row_number() OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) "
                        f"AS INTEGER) AS position, * FROM ({MONTHLY_SALES})")
COUNTRY_REVENUE_SORTED = (f"SELECT CAST(row_number() OVER (ORDER BY total_revenue_usd DESC NULLS LAST, "
                          f"country ASC NULLS FIRST) AS INTEGER) AS position, * FROM ({COUNTRY_PERFORMANCE})")

GOLD_TOTALS_RECONCILED = f"""WITH o AS ({OVERALL_METRICS}),
t AS (
  SELECT 'gold_brand_performance' AS table_name, CAST(sum(total_revenue_usd) AS DECIMAL(38,4)) AS r,
         CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS n, CAST(sum(total_units_sold) AS BIGINT) AS u
  FROM ({BRAND_PERFORMANCE})
  UNION ALL SELECT 'gold_monthly_sales', CAST(sum(total_revenue_usd) AS DECIMAL(38,4)),
         CAST(coalesce(sum(total_orders), 0) AS BIGINT), CAST(sum(total_units_sold) AS BIGINT) FROM ({MONTHLY_SALES})
  UNION ALL SELECT 'gold_channel_performance', CAST(sum(total_revenue_usd) AS DECIMAL(38,4)),
         CAST(coalesce(sum(total_orders), 0) AS BIGINT), NULL FROM ({CHANNEL_PERFORMANCE})
  UNION ALL SELECT 'gold_country_performance', CAST(sum(total_revenue_usd) AS DECIMAL(38,4)),
         CAST(coalesce(sum(total_orders), 0) AS BIGINT), NULL FROM ({COUNTRY_PERFORMANCE}))
SELECT table_name, r AS total_revenue_usd, n AS total_orders, u AS total_units_sold,
  (r IS NOT DISTINCT FROM o.total_revenue_usd) AND (n IS NOT DISTINCT FROM o.total_orders)
  AND (u IS NULL OR u IS NOT DISTINCT FROM o.total_units_sold) AS matches
FROM t, o"""

GOLD_NULL_KEYS = """SELECT 'gold_brand_performance' AS table_name, count(*) FILTER (WHERE brand IS NULL) AS null_key_rows,
  CAST(count(*) FILTER (WHERE brand IS NULL) > 0 AS BIGINT) AS null_groups FROM clean_orders
UNION ALL SELECT 'gold_monthly_sales', count(*) FILTER (WHERE year IS NULL OR month IS NULL),
  count(DISTINCT CASE WHEN year IS NULL OR month IS NULL THEN coalesce(CAST(year AS VARCHAR), '~') || '|' || coalesce(month, '~') END)
  FROM clean_orders
UNION ALL SELECT 'gold_channel_performance', count(*) FILTER (WHERE salesChannel IS NULL),
  CAST(count(*) FILTER (WHERE salesChannel IS NULL) > 0 AS BIGINT) FROM clean_orders
UNION ALL SELECT 'gold_country_performance', count(*) FILTER (WHERE country IS NULL),
  CAST(count(*) FILTER (WHERE country IS NULL) > 0 AS BIGINT) FROM clean_orders
UNION ALL SELECT 'gold_overall_metrics', 0, 0"""


def _gold_report(kpi: dict[str, str]) -> str:
    keys = {"gold_brand_performance": ["brand"], "gold_monthly_sales": ["year", "month"],
            "gold_channel_performance": ["salesChannel"], "gold_country_performance": ["country"],
            "gold_overall_metrics": ["id"]}
    parts = []
    for name, sql in kpi.items():
        k = ", ".join(keys[name])
        null = " OR ".join(f"{c} IS NULL" for c in keys[name])
        parts.append(f"""SELECT '{name}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
  CAST(coalesce(sum(CASE WHEN {null} OR n > 1 THEN n END), 0) AS BIGINT) AS bad_keys
FROM (SELECT {k}, count(*) AS n FROM ({sql}) GROUP BY {k})""")
    return "\nUNION ALL\n".join(parts)


GOLD_KEY_REPORT = _gold_report({
    "gold_brand_performance": BRAND_PERFORMANCE, "gold_monthly_sales": MONTHLY_SALES,
    "gold_channel_performance": CHANNEL_PERFORMANCE, "gold_country_performance": COUNTRY_PERFORMANCE,
    "gold_overall_metrics": OVERALL_METRICS,
})

_SRC = ", ".join(SOURCE_COLUMNS)

REJECTION_COUNTS = f"""WITH v AS ({VALIDATED_FEED}),
outcomes(outcome, k) AS (VALUES ('duplicate order_id', 1), ('missing order_id', 2), ('missing brand', 3),
  ('missing units_sold', 4), ('non-numeric value in units_sold', 5), ('non-numeric value in base_price_usd', 6),
  ('invalid discount_percent (outside 0-100)', 7), ('valid', 8), ('rejected', 9))
SELECT outcome, CAST(CASE
  WHEN outcome = 'valid' THEN (SELECT count(*) FROM v WHERE rejection_reason IS NULL)
  WHEN outcome = 'rejected' THEN (SELECT count(*) FROM v WHERE rejection_reason IS NOT NULL)
  ELSE (SELECT count(*) FROM v WHERE rejection_reason = outcome) END AS BIGINT) AS rows
FROM outcomes"""

REJECTION_COUNTS_BY_FILE = f"""SELECT src_file, min(landed_at) AS landed_at, count(*) AS rows,
  count(*) FILTER (WHERE rejection_reason IS NULL) AS valid,
  count(rejection_reason) AS rejected,
  count(*) FILTER (WHERE rejection_reason = 'duplicate order_id') AS duplicates
FROM ({VALIDATED_FEED}) GROUP BY src_file"""

DUPLICATE_ORDERS = f"""SELECT order_id, count(*) AS occurrences, count(DISTINCT src_file) AS files,
  arg_min(src_file, (landed_at, src_file, src_row)) AS first_file,
  arg_min(src_row, (landed_at, src_file, src_row)) AS first_row
FROM ({FEED_CELLS}) GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1"""

FIRST_ROW_FLAGS = f"""SELECT src_file, src_row, landed_at, {_SRC},
  row_number() OVER (PARTITION BY order_id ORDER BY landed_at, src_file, src_row) > 1 AS is_duplicate
FROM ({FEED_CELLS})"""

REQUIRED_COLUMNS = f"""SELECT src_file, src_row, landed_at, order_id, brand, units_sold, CASE
  WHEN order_id IS NULL THEN 'missing order_id' WHEN brand IS NULL THEN 'missing brand'
  WHEN units_sold IS NULL THEN 'missing units_sold' END AS reason FROM ({FEED_CELLS})"""

NUMERIC_COLUMNS_CHECK = f"""SELECT src_file, src_row, landed_at, units_sold, base_price_usd, CASE
  WHEN NOT {_num('units_sold')} THEN 'non-numeric value in units_sold'
  WHEN NOT {_num('base_price_usd')} THEN 'non-numeric value in base_price_usd' END AS reason FROM ({FEED_CELLS})"""

DISCOUNT_RANGE = f"""SELECT src_file, src_row, landed_at, discount_percent,
  CASE WHEN {_DISCOUNT_OUT} THEN 'invalid discount_percent (outside 0-100)' END AS reason FROM ({FEED_CELLS})"""

_NUMERIC_SRC = ["size", "base_price_usd", "discount_percent", "final_price_usd", "units_sold", "revenue_usd",
                "customer_rating"]

NUMBERS = "SELECT src_file, src_row, " + ", ".join(
    f"{_dec(c, 'DECIMAL(38,8)')} AS {c}" for c in _NUMERIC_SRC) + f" FROM ({FEED_CELLS})"

NUMBERS_FILLED = (f"SELECT src_file, src_row, coalesce({_dec('discount_percent', 'DECIMAL(38,8)')}, 0) AS discount_percent, "
                  f"coalesce({_dec('units_sold', 'DECIMAL(38,8)')}, 0) AS units_sold FROM ({FEED_CELLS})")

LEGACY_DATES = f"SELECT src_file, src_row, order_date, {_parsed_date('order_date')} AS parsed FROM ({LEGACY_CELLS})"

ISO_DATES = f"SELECT src_file, src_row, strftime({_parsed_date('order_date')}, '%Y-%m-%d') AS iso_date FROM ({FEED_CELLS})"

CALENDAR = f"""SELECT src_file, src_row, order_date, parsed, CAST(year(parsed) AS INTEGER) AS year,
  strftime(parsed, '%B') AS month, strftime(parsed, '%A') AS day_of_week
FROM (SELECT *, {_parsed_date('order_date')} AS parsed FROM ({FEED_CELLS}))"""

PRICES = f"""SELECT src_file, src_row, order_id, CAST(p * (1 - d * 0.01) AS DECIMAL(15,4)) AS final_price_usd,
  CAST(p * (1 - d * 0.01) * u AS DECIMAL(15,4)) AS revenue_usd, CAST(p * d * 0.01 AS DECIMAL(15,4)) AS discount_amount
FROM (SELECT *, TRY_CAST(base_price_usd AS DECIMAL(15,4)) AS p,
  coalesce({_dec('discount_percent', 'DECIMAL(12,2)')}, 0) AS d,
  CAST(round(TRY_CAST(units_sold AS DECIMAL(38,18)), 0) AS INTEGER) AS u
  FROM ({FEED_CELLS}) WHERE {_num('base_price_usd')} AND {_num('units_sold')})"""

CLEAN_COLUMNS = ("orderId, orderDate, brand, modelName, category, gender, size, color, basePriceUsd, discountPercent, "
                 "finalPriceUsd, unitsSold, revenueUsd, paymentMethod, salesChannel, country, customerIncomeLevel, "
                 "customerRating, year, month, dayOfWeek, discountAmount")

CLEAN_LAYER = f"SELECT {CLEAN_COLUMNS}, validationTimestamp FROM clean_orders"
CLEAN_RESTAMPED = f"SELECT {CLEAN_COLUMNS}, {RUN_TS} AS validationTimestamp FROM clean_orders"

PRIMARY_KEY_VIOLATIONS = """SELECT orderId, count(*) AS occurrences FROM clean_orders GROUP BY orderId
HAVING orderId IS NULL OR count(*) > 1"""

CASE_COLLISIONS = """SELECT lower(orderId) AS folded_key, count(DISTINCT orderId) AS variants, count(*) AS rows
FROM clean_orders GROUP BY lower(orderId) HAVING count(DISTINCT orderId) >= 2"""

DEAD_LETTER_DAYS = """SELECT CAST(timezone('UTC', rejected_at) AS DATE) AS run_date, rejection_reason, count(*) AS rows,
  count(DISTINCT order_id) AS order_ids FROM rejected_rows GROUP BY 1, 2"""

DEAD_LETTERS_DISTINCT = f"""SELECT {_SRC}, rejection_reason, count(*) AS times, min(rejected_at) AS first_rejected_at,
  max(rejected_at) AS last_rejected_at FROM rejected_rows GROUP BY ALL"""

_RAW_COLS = ", ".join(["src_file", "src_row", "landed_at"] + SOURCE_COLUMNS)
RAW_LAYER = f"SELECT {_RAW_COLS}, {RUN_TS} AS ingestion_timestamp FROM ({FEED_CELLS})"

LEGACY_CONFORMED = "SELECT src_file, src_row, landed_at, " + ", ".join(
    c if c in LEGACY_COLUMNS else f"NULL::VARCHAR AS {c}" for c in SOURCE_COLUMNS) + f" FROM ({LEGACY_CELLS})"

BRAND_FROM_FEED = brand_performance(TRANSFORMED_FEED)
LEGACY_OVERALL = overall_metrics(TRANSFORMED_LEGACY)

ROWS_BY_YEAR = "SELECT year, count(*) AS row_count FROM clean_orders GROUP BY year"

REFRESH_ROW_COUNTS = f"""WITH v AS ({VALIDATED_FEED}), c AS ({TRANSFORMED_FEED})
SELECT 'feed_read' AS stage, (SELECT count(*) FROM v) AS rows
UNION ALL SELECT 'raw_written', (SELECT count(*) FROM v)
UNION ALL SELECT 'valid', (SELECT count(*) FROM v WHERE rejection_reason IS NULL)
UNION ALL SELECT 'rejected', (SELECT count(*) FROM v WHERE rejection_reason IS NOT NULL)
UNION ALL SELECT 'dead_letters_appended', (SELECT count(*) FROM v WHERE rejection_reason IS NOT NULL)
UNION ALL SELECT 'clean_written', (SELECT count(*) FROM v WHERE rejection_reason IS NULL)
UNION ALL SELECT 'gold_brand_performance', (SELECT count(*) FROM ({brand_performance('SELECT * FROM c')}))
UNION ALL SELECT 'gold_monthly_sales', (SELECT count(*) FROM ({monthly_sales('SELECT * FROM c')}))
UNION ALL SELECT 'gold_channel_performance', (SELECT count(*) FROM ({channel_performance('SELECT * FROM c')}))
UNION ALL SELECT 'gold_country_performance', (SELECT count(*) FROM ({country_performance('SELECT * FROM c')}))
UNION ALL SELECT 'gold_overall_metrics', 1"""

SENT_PRICE_MISMATCHES = f"""SELECT src_file, count(*) AS accepted,
  count(*) FILTER (WHERE sf IS NULL OR sf IS DISTINCT FROM fp) AS final_price_mismatches,
  count(*) FILTER (WHERE sr IS NULL OR sr IS DISTINCT FROM rv) AS revenue_mismatches,
  CAST(sum(CASE WHEN sr IS NOT NULL THEN CAST(rv AS DECIMAL(38,4)) - CAST(sr AS DECIMAL(38,4)) END) AS DECIMAL(38,4)) AS revenue_gap_usd
FROM (
  SELECT src_file, {_dec('final_price_usd', 'DECIMAL(38,18)')} AS sf, {_dec('revenue_usd', 'DECIMAL(38,18)')} AS sr,
    CAST(p * (1 - d * 0.01) AS DECIMAL(15,4)) AS fp, CAST(p * (1 - d * 0.01) * u AS DECIMAL(15,4)) AS rv
  FROM (SELECT *, TRY_CAST(base_price_usd AS DECIMAL(15,4)) AS p,
      coalesce({_dec('discount_percent', 'DECIMAL(12,2)')}, 0) AS d,
      CAST(round(TRY_CAST(units_sold AS DECIMAL(38,18)), 0) AS INTEGER) AS u
    FROM ({VALIDATED_FEED}) WHERE rejection_reason IS NULL))
GROUP BY src_file"""

LATE_ARRIVALS = f"""SELECT CAST(year(landed_at AT TIME ZONE 'UTC') AS INTEGER) AS land_year,
  CAST(month(landed_at AT TIME ZONE 'UTC') AS INTEGER) AS land_month, count(*) AS rows, count(days) AS dated_rows,
  count(*) FILTER (WHERE days >= 30) AS late_rows, CAST(max(days) AS INTEGER) AS max_days_late
FROM (SELECT landed_at, CAST(date_diff('day', {_parsed_date('order_date')}, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days
      FROM ({FEED_CELLS}))
GROUP BY 1, 2"""

# Column names of the older export with their camelCase forms.
CAMEL_CASE_NAMES = """SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
  string_split(column_name, '_')[1] || array_to_string(list_transform(string_split(column_name, '_')[2:],
    lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS camel_name
FROM information_schema.columns WHERE table_name = 'legacy_feed'"""

# Per order that the cleaned layer lacks: its first valid dead letter, cleaned.
_LETTER_ORDER = ", ".join(["rejected_at", *[f"{c} NULLS FIRST" for c in SOURCE_COLUMNS]])
_LETTERS = "SELECT rejected_at, " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in SOURCE_COLUMNS) + " FROM rejected_rows"
DEAD_LETTERS_RECOVERED = _clean(f"""SELECT *, NULL AS rejection_reason FROM (
  SELECT *, CASE {_rules(True)}END AS reason FROM ({_LETTERS}))
WHERE reason IS NULL AND order_id NOT IN (SELECT orderId FROM clean_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_LETTER_ORDER}) = 1""", legacy=False)

CLEAN_WITH_OLDER_EXPORT = f"""{CLEAN_LAYER} UNION ALL
SELECT {CLEAN_COLUMNS}, validationTimestamp FROM ({TRANSFORMED_LEGACY}) WHERE orderId NOT IN (SELECT orderId FROM clean_orders)"""

_WITHDRAWN = "(SELECT src_file FROM order_feed GROUP BY src_file ORDER BY count(*) DESC, src_file LIMIT 1)"
_REMAINING = _clean(_validated(f"{FEED_CELLS} WHERE src_file <> {_WITHDRAWN}", True), legacy=False)
_VALUES_DIFFER = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in CLEAN_COLUMNS.replace("\n", " ").split(", "))
ORDERS_CHANGED_BY_WITHDRAWAL = f"""SELECT coalesce(b.orderId, a.orderId) AS orderId,
  CASE WHEN a.orderId IS NULL THEN 'removed' WHEN b.orderId IS NULL THEN 'added' ELSE 'replaced' END AS change,
  b.revenueUsd AS revenue_before, a.revenueUsd AS revenue_after
FROM ({TRANSFORMED_FEED}) b FULL JOIN ({_REMAINING}) a ON a.orderId = b.orderId WHERE {_VALUES_DIFFER}"""

MONTHS_RESTATED = f"""SELECT year, month, CASE WHEN year IS NOT NULL THEN count(*) FILTER (WHERE in_time) END AS orders_at_close,
  CAST(CASE WHEN year IS NOT NULL THEN coalesce(sum(revenueUsd) FILTER (WHERE in_time), 0) END AS DECIMAL(20,4)) AS revenue_at_close,
  count(*) AS orders_now, CAST(sum(revenueUsd) AS DECIMAL(20,4)) AS revenue_now
FROM (SELECT c.year, c.month, c.revenueUsd,
    timezone('UTC', v.landed_at) < date_trunc('month', c.orderDate) + INTERVAL 1 MONTH AS in_time
  FROM ({TRANSFORMED_FEED}) c JOIN (SELECT order_id, landed_at FROM ({VALIDATED_FEED}) WHERE rejection_reason IS NULL) v
  ON v.order_id = c.orderId)
GROUP BY year, month"""

_LINE = " || ".join(f"coalesce(strlen({c}) || ':' || {c}, '-')" for c in SOURCE_COLUMNS)
DELIVERED_FILES = f"""WITH lines AS (SELECT DISTINCT src_file, src_row, {_LINE} AS line FROM order_feed),
files AS (SELECT src_file, count(*) AS lines, string_agg(src_row || '=' || line, chr(10) ORDER BY src_row, line) AS content
  FROM lines GROUP BY src_file),
landed AS (SELECT src_file, min(landed_at) AS landed_at FROM order_feed GROUP BY src_file)
SELECT src_file, landed_at, lines, nullif(first_value(src_file) OVER (PARTITION BY content ORDER BY landed_at, src_file), src_file) AS resend_of
FROM files JOIN landed USING (src_file)"""
