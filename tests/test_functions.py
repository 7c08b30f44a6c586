"""Column functions on small rows built here, including odd cells."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from solelake.functions import (camel_case, camel_case_names, is_finite_number, null_if_missing, parse_day_first,
                                to_decimal, to_whole_number)
from solelake.functions.dates import calendar_names, require_day_first


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_missing_tokens_exact_match(spark):
    values = ["NA", "N/A", "n/a", "null", "", None, " NA", "na", "x", "-"]
    got = [r[0] for r in _one_col(spark, values).select(null_if_missing("s")).collect()]
    assert got == [None, None, None, None, None, None, " NA", "na", "x", "-"]


@pytest.mark.parametrize("text,numeric,value", [
    ("2.0", True, Decimal("2")), ("-1", True, Decimal("-1")), (" 3 ", True, Decimal("3")),
    ("1e2", True, Decimal("100")), (".5", True, Decimal("0.5")), ("5.", True, Decimal("5")),
    ("4.567", True, Decimal("4.567")), ("two", False, None), ("$120", False, None),
    ("1,219", False, None), ("10%", False, None), ("EU 42", False, None), ("inf", False, None),
    ("TBD", False, None), (None, False, None),
])
def test_numbers(spark, text, numeric, value):
    df = _one_col(spark, [text])
    row = df.select(is_finite_number("s").alias("n"), to_decimal("s", T.DecimalType(38, 8)).alias("v")).first()
    assert row["n"] is numeric
    assert (row["v"] is None and value is None) or row["v"] == value


def test_rounding_is_half_away_from_zero(spark):
    df = _one_col(spark, ["2.5", "-2.5", "0.00005", "-0.00005", "1.23445"])
    rows = df.select(to_whole_number("s").alias("u"), to_decimal("s", T.DecimalType(15, 4)).alias("p")).collect()
    assert [r["u"] for r in rows] == [3, -3, 0, 0, 1]
    assert [r["p"] for r in rows] == [Decimal("2.5"), Decimal("-2.5"), Decimal("0.0001"), Decimal("-0.0001"),
                                      Decimal("1.2345")]


def test_overflow_fails_instead_of_null(spark):
    df = _one_col(spark, ["1000"])
    with pytest.raises(Exception, match="does not fit"):
        df.select(to_decimal("s", T.DecimalType(5, 2), "discount_percent")).collect()


def test_day_first_dates(spark):
    values = ["05/03/2021", "5/3/2021", "29/02/2020", "29/02/2019", "31/04/2019", "2019-07-14", " 5/3/2021",
              "5/3/21", "05/03/2021x", None]
    df = _one_col(spark, values).select(parse_day_first("s").alias("d"))
    got = [r["d"] for r in df.collect()]
    assert got == [dt.date(2021, 3, 5), dt.date(2021, 3, 5), dt.date(2020, 2, 29)] + [None] * 7


def test_calendar_names_are_english(spark):
    df = _one_col(spark, ["05/03/2021", "1/4/2021"]).select(
        *[c.alias(n) for n, c in calendar_names(parse_day_first("s")).items()])
    assert [tuple(r) for r in df.collect()] == [(2021, "March", "Friday"), (2021, "April", "Thursday")]


def test_strict_date_fails_the_job(spark):
    df = _one_col(spark, ["05/03/2021", "31/02/2021"])
    with pytest.raises(Exception, match="31/02/2021"):
        df.select(require_day_first("s")).collect()


def test_camel_case():
    assert [camel_case(n) for n in ["base_price_usd", "a__b", "price_USD", "_x", "Brand", "order_id"]] == [
        "basePriceUsd", "aB", "priceUsd", "X", "Brand", "orderId"]
    with pytest.raises(ValueError):
        camel_case_names(["a_b", "a_B"])
