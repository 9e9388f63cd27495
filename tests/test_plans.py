"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from starmart import schemas
from starmart.operators import staging
from starmart.operators.upsert import upsert_delete_insert
from starmart.plans.build import FullBuild
from starmart.sources.merge import merge_source
from starmart.sources.scan import SourceFolder


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_merge_limits_each_key_before_the_shuffle(spark, small):
    text = plan(merge_source(SourceFolder(spark, small).table("flight_bookings"), schemas.FLIGHT_KEY, dt.date(2024, 2, 26)))
    before_shuffle = text.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle
    assert "PushedFilters: [IsNotNull(extract_date), LessThanOrEqual(extract_date,2024-02-26)]" in text


def test_snapshot_filter_reaches_the_scan(spark, small):
    snaps = SourceFolder(spark, small).table("customer_snapshots")
    text = plan(staging.stg_customers(snaps, dt.date(2024, 4, 8)))
    assert "EqualTo(snapshot_date,2024-04-08)" in text


def test_small_delta_upsert_does_not_shuffle_the_table(spark):
    target = spark.range(1000).selectExpr("id AS k", "id AS v")
    delta = spark.range(5).selectExpr("id AS k", "id * 2 AS v")
    text = plan(upsert_delete_insert(target, delta, ["k"], delta_keys_bound=5))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "SortMergeJoin" not in text


def test_flagship_summary_has_no_cartesian_product_and_prunes_columns(spark, small):
    text = plan(FullBuild(spark, small).flights_summary())
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BroadcastHashJoin" in text
    booking_scans = [line for line in text.splitlines() if "FileScan parquet [trip_id" in line]
    assert booking_scans
    for line in booking_scans:
        read = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert "flight_duration" not in read and "travel_class" not in read
