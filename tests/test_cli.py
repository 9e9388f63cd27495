"""The command line runs reports and the full build."""

from __future__ import annotations

import os

from starmart.__main__ import main


def test_report_writes_parquet(spark, small, scratch):
    out = os.path.join(scratch, "stays")
    assert main(["report", "stay_length_distribution", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_build_exits_zero_when_every_model_builds(spark, small, scratch):
    assert main(["build", small, os.path.join(scratch, "warehouse")]) == 0


def test_reports_from_a_built_warehouse_equal_reports_from_sources(spark, small, scratch):
    from compare import diff
    from starmart.plans import analytics, models

    root = os.path.join(scratch, "built")
    assert main(["build", small, root]) == 0
    stored = analytics.from_warehouse(spark, root)
    for name in ("revenue_by_airline_month", "top_routes_by_bookings", "hotel_revenue_by_city_month", "avg_ticket_price_monthly"):
        fresh = getattr(analytics, name, None) or getattr(models, name)
        got = [tuple(r) for r in stored[name].collect()]
        expected = [tuple(r) for r in fresh(spark, small).collect()]
        assert diff(got, expected) == "", name
