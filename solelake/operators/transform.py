"""Turn accepted feed rows into typed cleaned rows.

Numbers are read exactly from the text and rounded half away from zero to
their column's scale; prices, revenue and the per-unit discount are computed
from those rounded inputs in exact decimal arithmetic and rounded once, to
four places. Calendar columns come from the day-first order date. A step
whose input columns are absent is skipped: without a discount column the
sent final price is kept and feeds revenue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solelake.functions.dates import calendar_names, parse_day_first
from solelake.functions.names import camel_case_names
from solelake.functions.numbers import decimal_literal, is_finite_number, round_half_up, to_decimal, to_whole_number
from solelake.schemas import CLEAN_SCHEMA, CLEAN_TEXT_LENGTHS, MONEY, PERCENT, RATING, SIZE, WIDE
from solelake.operators.constraints import conform_to_schema


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def coerce_numeric(df: DataFrame, columns: list[str], dtype: T.DecimalType = WIDE) -> DataFrame:
    """Replace each text column by its exact value as ``dtype``, NULL where not a number."""
    return df.withColumns({c: to_decimal(c, dtype, c, on_overflow="null") for c in columns if c in df.columns})


def fill_defaults(df: DataFrame, columns: tuple[str, ...] = ("discount_percent", "units_sold")) -> DataFrame:
    """Replace NULL in each present column with 0, keeping its type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                           for c in columns if c in df.columns})


# Discounts read without the 0-100 check may exceed decimal(5,2).
WIDE_PERCENT = T.DecimalType(12, 2)


# A sent final price as it feeds revenue: exact to 16 places, and within Spark's 38 digits when multiplied by units.
SENT_PRICE = T.DecimalType(27, 16)


def price_terms(df: DataFrame, discount_type: T.DecimalType = PERCENT) -> dict[str, Column]:
    """Exact inputs of the price arithmetic: p (4 places), d (2 places, 0 if absent), u (int)."""
    terms: dict[str, Column] = {}
    if _has(df, "base_price_usd"):
        terms["p"] = to_decimal("base_price_usd", MONEY, "base_price_usd")
    if _has(df, "discount_percent"):
        terms["d"] = F.coalesce(to_decimal("discount_percent", discount_type, "discount_percent"),
                                F.lit(0).cast(discount_type))
    if _has(df, "units_sold"):
        terms["u"] = F.coalesce(to_whole_number("units_sold", "units_sold"), F.lit(0))
    return terms


def derived_prices(price: Column | None, discount: Column | None, units: Column | None,
                   sent_final: Column | None) -> dict[str, Column]:
    """finalPrice, revenue and per-unit discount amount, each rounded once to 4 places.

    ``final = p * (1 - d/100)``, ``revenue = final * u`` (from the unrounded
    final), ``discount_amount = p * d / 100``. Without a discount the sent
    final price is kept, read exactly, and feeds revenue.
    """
    pct = decimal_literal("0.01")
    out: dict[str, Column] = {}
    if price is not None and discount is not None:
        # The price has 4 places and (1 - d/100) 4, so the product is exact at 8 places;
        # decimal(27, 8) keeps it exact and leaves room for the units factor
        # within Spark's 38 digits (beyond them Spark would round early).
        exact_final = (price * (F.lit(1) - discount * pct)).cast(T.DecimalType(27, 8))
        out["discount_amount"] = round_half_up(price * discount * pct, MONEY, "discount_amount")
        out["final_price_usd"] = round_half_up(exact_final, MONEY, "final_price_usd")
    elif sent_final is not None:
        exact_final = sent_final
        out["final_price_usd"] = to_decimal("final_price_usd", MONEY, "final_price_usd")
    else:
        return out
    if units is not None:
        out["revenue_usd"] = round_half_up(exact_final * units, MONEY, "revenue_usd")
    return out


def price_columns(df: DataFrame, discount_type: T.DecimalType = PERCENT) -> dict[str, Column]:
    """``derived_prices`` of the source columns that ``df`` has."""
    t = price_terms(df, discount_type)
    sent = to_decimal("final_price_usd", SENT_PRICE, "final_price_usd") if _has(df, "final_price_usd") else None
    return derived_prices(t.get("p"), t.get("d"), t.get("u"), sent)


def calendar_columns(df: DataFrame, date_col: str = "order_date") -> dict[str, Column]:
    """Parsed order date and its year, month name and day name, NULL when the date is invalid."""
    parsed = parse_day_first(date_col)
    names = calendar_names(parsed)
    return {"parsed": parsed, **names}


def typed_inputs(valid: DataFrame) -> DataFrame:
    """Every numeric and date input read once, in its own projection.

    The later arithmetic and overflow checks refer to these columns several
    times; computing them once keeps the regular expressions and casts from
    being evaluated again inside each branch.
    """
    out = {}
    for c in ["size", "base_price_usd", "discount_percent", "units_sold", "customer_rating", "final_price_usd"]:
        if c in valid.columns:
            out[f"_num_{c}"] = is_finite_number(c)
    if _has(valid, "order_date"):
        out["_date"] = parse_day_first("order_date")
    return valid.withColumns(out)


def transform_valid(valid: DataFrame, run_ts: dt.datetime | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed cleaned rows, in the cleaned layer's layout, from accepted feed rows.

    Text keeps its cells exactly. Columns absent from the input come out NULL.
    A value that overflows its type, or text longer than its declared length,
    fails the job. The columns in ``keep`` follow unchanged.
    """
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    staged = typed_inputs(valid)
    numbers = {c: F.when(F.col(f"_num_{c}"), F.col(c).try_cast(t)) for c, t in
               [("size", SIZE), ("base_price_usd", MONEY), ("discount_percent", PERCENT),
                ("units_sold", T.DecimalType(10, 0)), ("customer_rating", RATING),
                ("final_price_usd", SENT_PRICE)] if c in staged.columns}
    staged = staged.withColumns({f"_v_{c}": v for c, v in numbers.items()})

    def checked(c: str, dtype: T.DataType) -> Column:
        v = F.col(f"_v_{c}")
        return F.when(F.col(f"_num_{c}") & v.isNull(),
                      F.raise_error(F.concat(F.lit(f"{c} does not fit {dtype.simpleString()}: "), F.col(c)))
                      ).otherwise(v)

    terms = {}
    if "base_price_usd" in numbers:
        terms["p"] = checked("base_price_usd", MONEY)
    if "discount_percent" in numbers:
        terms["d"] = F.coalesce(checked("discount_percent", PERCENT), F.lit(0).cast(PERCENT))
    if "units_sold" in numbers:
        terms["u"] = F.coalesce(checked("units_sold", T.DecimalType(10, 0)), F.lit(0).cast(T.DecimalType(10, 0)))
    if "size" in numbers:
        terms["size"] = checked("size", SIZE)
    if "customer_rating" in numbers:
        terms["rating"] = checked("customer_rating", RATING)
    staged = staged.withColumns({f"_t_{k}": v for k, v in terms.items()})

    p, d, u = (F.col(f"_t_{k}") if k in terms else None for k in ("p", "d", "u"))
    prices = derived_prices(p, d, u, checked("final_price_usd", SENT_PRICE) if "final_price_usd" in numbers else None)
    date = F.col("_date") if "_date" in staged.columns else F.lit(None).cast("date")
    cal = calendar_names(date)

    def src(name: str) -> Column:
        return F.col(name) if name in valid.columns else F.lit(None).cast("string")

    def term(k: str) -> Column:
        return F.col(f"_t_{k}") if k in terms else F.lit(None)

    derived = {
        "order_id": src("order_id"),
        "order_date": date,
        "brand": src("brand"),
        "model_name": src("model_name"),
        "category": src("category"),
        "gender": src("gender"),
        "size": term("size"),
        "color": src("color"),
        "base_price_usd": term("p"),
        "discount_percent": term("d"),
        "final_price_usd": prices.get("final_price_usd", F.lit(None)),
        "units_sold": term("u"),
        "revenue_usd": prices.get("revenue_usd", F.lit(None)),
        "payment_method": src("payment_method"),
        "sales_channel": src("sales_channel"),
        "country": src("country"),
        "customer_income_level": src("customer_income_level"),
        "customer_rating": term("rating"),
        "year": cal["year"],
        "month": cal["month"],
        "day_of_week": cal["day_of_week"],
        "discount_amount": prices.get("discount_amount", F.lit(None)),
        "validation_timestamp": ts,
    }
    names = camel_case_names(list(derived))
    out = staged.select(*[c.alias(n) for c, n in zip(derived.values(), names)], *keep)
    layout = T.StructType(CLEAN_SCHEMA.fields + [out.schema[c] for c in keep])
    return conform_to_schema(out, layout, CLEAN_TEXT_LENGTHS)
