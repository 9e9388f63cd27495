"""Streaming versions of the landing and merge jobs, with query entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import fresh_folder
from starmart.streaming.bookings import stream_daily_departures, stream_land_stays, stream_merge_flights


def flight_bookings_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered flight rows into the current booking source."""
    return stream_merge_flights(spark, source_dir, fresh_folder(spark, "flight-stream"))


def daily_departures_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered flight rows into per-departure-day totals."""
    return stream_daily_departures(spark, source_dir, fresh_folder(spark, "departures-stream"))


def hotel_bookings_stream_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered hotel rows into a staging folder split by extract date."""
    return stream_land_stays(spark, source_dir, fresh_folder(spark, "stay-landing"))
