"""Streaming jobs: results equal the batch merge, also across stops and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff
from starmart import schemas
from starmart.sources.merge import merge_source
from starmart.sources.scan import SourceFolder
from starmart.streaming.bookings import (
    daily_totals,
    read_landed_stays,
    stream_daily_departures,
    stream_land_stays,
    stream_merge_flights,
)


def split_by_extract(spark, small, table, folder):
    """Write the table as one file per extract date, so it arrives in several batches."""
    rows = SourceFolder(spark, small).table(table)
    for i, r in enumerate(rows.select("extract_date").distinct().orderBy("extract_date").collect()):
        part = rows.filter(F.col("extract_date") == F.lit(r[0])).coalesce(1)
        part.write.parquet(f"{folder}/{i:02d}/{table}.parquet")
    return rows


def test_flight_merge_survives_restarts(spark, small, scratch):
    landing = f"{scratch}/landing"
    rows = SourceFolder(spark, small).table("flight_bookings")
    expected = [tuple(r) for r in merge_source(rows, schemas.FLIGHT_KEY).collect()]
    dates = [r[0] for r in rows.select("extract_date").distinct().orderBy("extract_date").collect()]
    root = f"{scratch}/state"
    # Extracts arrive one at a time; the stream is started, drains what is there and stops,
    # then resumes from its checkpoint once more files have arrived.
    for i, d in enumerate(dates):
        rows.filter(F.col("extract_date") == F.lit(d)).coalesce(1).write.parquet(f"{landing}/{i:02d}/flight_bookings.parquet")
        if i % 3 == 1:
            stream_merge_flights(spark, f"{landing}/*/flight_bookings.parquet", root, by_name=False)
    got = stream_merge_flights(spark, f"{landing}/*/flight_bookings.parquet", root, by_name=False)
    assert diff([tuple(r) for r in got.collect()], expected) == ""


def test_daily_departures_follow_reschedules(spark, small, scratch):
    landing = f"{scratch}/landing"
    rows = split_by_extract(spark, small, "flight_bookings", landing)
    expected = [tuple(r) for r in daily_totals(merge_source(rows, schemas.FLIGHT_KEY)).collect()]
    got = stream_daily_departures(spark, f"{landing}/*/flight_bookings.parquet", f"{scratch}/state", max_files_per_trigger=2, by_name=False)
    assert diff([tuple(r) for r in got.collect()], expected) == ""


def test_stay_landing_keeps_every_row_once_across_restarts(spark, small, scratch):
    landing = f"{scratch}/landing"
    rows = split_by_extract(spark, small, "hotel_bookings", landing)
    root = f"{scratch}/state"
    # A second start after everything was consumed must not land anything twice.
    stream_land_stays(spark, f"{landing}/*/hotel_bookings.parquet", root, max_files_per_trigger=2, by_name=False)
    stream_land_stays(spark, f"{landing}/*/hotel_bookings.parquet", root, max_files_per_trigger=2, by_name=False)
    got = read_landed_stays(spark, root)
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in rows.collect()]) == ""
