"""The incremental fact replay against a plain-Python statement of its rules."""

from __future__ import annotations

import pytest

from replay_model import replay
from starmart.plans.history import replay_facts
from compare import diff


@pytest.mark.parametrize("fact", ["fct_flight_bookings", "fct_hotel_bookings"])
def test_incremental_replay_matches_model(spark, small, scratch, fact):
    flights = fact == "fct_flight_bookings"
    expected_rows, expected_stats = replay(small, flights)
    wh, stats = replay_facts(spark, small, scratch, fact, track_late_rows=True)
    got = [tuple(r) for r in wh.read(fact).collect()]
    assert diff(got, expected_rows) == ""
    got_stats = [
        (s.run_date, s.watermarks[fact], *[s.late_rows[fact][k] for k in ("delivered", "loaded", "skipped", "skipped_on_watermark_day")])
        for s in stats[1:]
    ]
    assert got_stats == expected_stats
