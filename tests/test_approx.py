"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math

from solelake import jobs


def test_distinct_orders_within_five_percent(spark, sf001, duck001):
    got = {(r.land_year, r.land_month): (r.rows, r.distinct_order_ids)
           for r in jobs.approx_distinct_orders_by_month(spark, sf001).collect()}
    exact = {(y, m): (n, d) for y, m, n, d in duck001.execute(
        "SELECT year(landed_at AT TIME ZONE 'UTC'), month(landed_at AT TIME ZONE 'UTC'), count(*), count(DISTINCT order_id) "
        "FROM order_feed GROUP BY 1, 2").fetchall()}
    assert got.keys() == exact.keys()
    for k, (rows, est) in got.items():
        assert rows == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1]


def test_revenue_quantiles_within_rank_error(spark, sf001, duck001):
    got = {r.brand: r for r in jobs.approx_revenue_quantiles_by_brand(spark, sf001).collect()}
    values = {}
    for brand, rev in duck001.execute("SELECT brand, revenueUsd FROM clean_orders WHERE revenueUsd IS NOT NULL").fetchall():
        values.setdefault(brand, []).append(rev)
    for brand, row in got.items():
        vals = sorted(values.get(brand, []))
        assert row.orders == len(vals)
        if not vals:
            assert row.median_revenue is None and row.p90_revenue is None
            continue
        n = len(vals)
        for q, est in [(0.5, row.median_revenue), (0.9, row.p90_revenue)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, f"{brand}: {est} is not one of the group's values"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_month_and_day_buckets_are_utc_in_any_session_zone(spark, sf001):
    utc = {tuple(r) for r in jobs.late_arrivals(spark, sf001).collect()}
    days = {tuple(r) for r in jobs.dead_letter_summary(spark, sf001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert {tuple(r) for r in jobs.late_arrivals(spark, sf001).collect()} == utc
        assert {tuple(r) for r in jobs.dead_letter_summary(spark, sf001).collect()} == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
