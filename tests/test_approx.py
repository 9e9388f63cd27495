"""Approximate reports checked against exact counts and ranks."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from starmart.functions import month_start
from starmart.operators import summaries
from starmart.plans.build import FullBuild


def test_approx_distinct_customers_within_five_percent(spark, small):
    b = FullBuild(spark, small)
    approx = {r.date_key: r.approx_customers for r in summaries.approx_unique_customers_daily(b.fct_flights, b.calendar).collect()}
    exact = {r.date_key: r.unique_customers for r in b.flights_summary().collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n == 0:
            assert approx[key] == 0
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_quantiles_are_prices_of_the_month_within_rank_error(spark, small):
    b = FullBuild(spark, small)
    got = {r.period: r for r in summaries.approx_ticket_price_quantiles_monthly(b.fct_flights, b.calendar).collect()}
    days = b.calendar.table.select(F.col("date_key"), month_start("full_date").alias("period"))
    prices = defaultdict(list)
    for r in b.fct_flights.join(days, "date_key").select("period", "ticket_price").collect():
        prices[r.period].append(r.ticket_price)
    assert got.keys() == prices.keys()
    for period, values in prices.items():
        values.sort()
        n = len(values)
        assert got[period].bookings == n
        for q, value in ((0.5, got[period].p50), (0.95, got[period].p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a price of {period}"
            target = q * n
            low, high = ranks[0], ranks[-1]
            distance = 0 if low <= target <= high else min(abs(low - target), abs(high - target))
            # One rank of slack covers 0- versus 1-based rank conventions.
            assert distance <= 0.01 * n + 1
