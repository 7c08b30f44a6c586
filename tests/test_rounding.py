"""Values read from text are rounded once, and those that don't fit fail the job."""

from __future__ import annotations

import datetime as dt

import pytest

from solelake.functions.numbers import to_whole_number
from solelake.operators.transform import transform_valid
from tests.conftest import feed_rows

RUN_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _clean(spark, **cells):
    rows = feed_rows(spark, [{"order_id": "O1", "brand": "b", **cells}]).drop("base_price_usd", "discount_percent")
    return transform_valid(rows, RUN_TS).first()


def test_units_are_rounded_once(spark):
    assert _clean(spark, units_sold="2.4999999999999999999").unitsSold == 2
    assert spark.range(1).selectExpr("'2.4999999999999999999' AS u").select(to_whole_number("u")).first()[0] == 2


def test_sent_prices_are_rounded_once_and_feed_revenue_unrounded(spark):
    row = _clean(spark, units_sold="2", final_price_usd="0.00004999999999996")
    assert str(row.finalPriceUsd) in ("0.0000", "0E-4") and str(row.revenueUsd) == "0.0001"


def test_a_sent_price_that_does_not_fit_fails(spark):
    with pytest.raises(Exception, match="does not fit"):
        _clean(spark, units_sold="1", final_price_usd="1e20")
