"""The daily refresh: restarts change nothing and the facts equal the replay."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import diff
from replay_model import replay
from starmart import schemas
from starmart.plans.history import replay_facts
from starmart.plans.loads import refresh_with_stops
from starmart.plans.jobs import warehouse_build, warehouse_refresh
from starmart.plans.warehouse import Warehouse
from starmart.sources import landing


def rows(wh: Warehouse, name: str):
    return [tuple(r) for r in wh.read(name).collect()]


def test_restarted_refresh_equals_uninterrupted_refresh(spark, small, scratch):
    plain, restarted = os.path.join(scratch, "plain"), os.path.join(scratch, "restarted")
    stats = warehouse_refresh(spark, small, plain)
    refresh_with_stops(spark, small, restarted)
    a, b = Warehouse(spark, plain), Warehouse(spark, restarted)
    assert all(status == "built" for s in stats for status, _ in s.statuses.values())
    for name in schemas.FINAL_TABLES:
        assert diff(rows(b, name), rows(a, name)) == "", name
    audit = landing.read_audit(b.staging)
    assert audit.count() == audit.select("table_name", "run_date").distinct().count() == 7 * len(stats)
    results = b.final.read("quality_results")
    assert results.count() == 57
    replayed, _ = replay_facts(spark, small, os.path.join(scratch, "replay"), "fct_flight_bookings")
    assert diff(rows(a, "fct_flight_bookings"), rows(replayed, "fct_flight_bookings")) == ""


def test_build_reports_every_model(spark, small, scratch):
    out = {r.table_name: (r.status, r.row_count) for r in warehouse_build(spark, small, scratch).collect()}
    assert len(out) == 17 and all(status == "built" for status, _ in out.values())
    wh = Warehouse(spark, scratch)
    assert out["fct_flight_bookings"][1] == wh.read("fct_flight_bookings").count()
    assert out["stg_flight_bookings"][1] == out["fct_flight_bookings"][1]


@pytest.fixture()
def off_schedule(small, tmp_path):
    """A made-up source of three runs: half of the second extract came three days early, with departures after all others."""
    for file in os.listdir(small):
        source, target = os.path.join(small, file), tmp_path / file
        query = f"SELECT * FROM read_parquet('{source}')"
        if file == "customer_snapshots.parquet":
            query += f" WHERE snapshot_date IN (SELECT DISTINCT snapshot_date FROM read_parquet('{source}') ORDER BY 1 LIMIT 3)"
        if file in ("flight_bookings.parquet", "hotel_bookings.parquet"):
            moved = "departure_date" if file.startswith("flight") else "check_in_date"
            later = ", check_out_date + 900 AS check_out_date" if file.startswith("hotel") else ""
            second = f"(SELECT DISTINCT extract_date FROM read_parquet('{source}') ORDER BY 1 LIMIT 1 OFFSET 1)"
            early = f"extract_date = {second} AND trip_id % 2 = 0"
            query = f"{query} WHERE NOT ({early}) UNION ALL BY NAME SELECT * REPLACE (extract_date - 3 AS extract_date, {moved} + 900 AS {moved}{later}) FROM read_parquet('{source}') WHERE {early}"
        if file.split(".")[0] in ("aircrafts", "airlines", "airports", "hotel", "customer_snapshots", "flight_bookings", "hotel_bookings", "load_markers"):
            duckdb.sql(f"COPY ({query}) TO '{target}' (FORMAT parquet)")
    return str(tmp_path)


def test_refresh_can_be_called_again_and_takes_rows_between_runs(spark, off_schedule, scratch):
    whole, stopped = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    assert len(warehouse_refresh(spark, off_schedule, whole, run_tests=False)) == 3
    wh = Warehouse(spark, whole)
    before = {name: rows(wh, name) for name in schemas.FINAL_TABLES}
    for name, flights in (("fct_flight_bookings", True), ("fct_hotel_bookings", False)):
        expected, _ = replay(off_schedule, flights)
        assert diff(before[name], expected) == "", name
    assert warehouse_refresh(spark, off_schedule, whole) == []
    assert {name: rows(wh, name) for name in schemas.FINAL_TABLES} == before
    refresh_with_stops(spark, off_schedule, stopped, run_tests=False)
    for name in schemas.FINAL_TABLES:
        assert diff(rows(Warehouse(spark, stopped), name), before[name]) == "", name
