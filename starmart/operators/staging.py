"""Staging views: project, type and filter the landed sources.

Staging is lazy: each function returns a DataFrame that Catalyst inlines
into whatever reads it, so filters and column pruning reach the Parquet scan.
Values are copied unchanged (no trimming or case folding); only the declared
casts are applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import money, round_score
from starmart.sources.merge import merge_source


def stg_aircrafts(aircrafts: DataFrame) -> DataFrame:
    """Aircraft reference rows with the key first."""
    return aircrafts.select(*schemas.DIM_AIRCRAFTS.fieldNames())


def stg_airlines(airlines: DataFrame) -> DataFrame:
    """Airline reference rows (``alias`` is a column here, not ``DataFrame.alias``)."""
    return airlines.select(*[F.col(c) for c in schemas.DIM_AIRLINES.fieldNames()])


def stg_airports(airports: DataFrame) -> DataFrame:
    """Airport reference rows."""
    return airports.select(*schemas.DIM_AIRPORTS.fieldNames())


def stg_hotel(hotel: DataFrame) -> DataFrame:
    """Hotels with the score rounded half away from zero to one decimal."""
    return hotel.select(
        "hotel_id",
        "hotel_name",
        "hotel_address",
        "city",
        "country",
        round_score("hotel_score").alias("hotel_score"),
    )


def snapshot_of(snapshots: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """The customer rows of one snapshot, typed, without the snapshot date.

    The date is a literal, so the filter reaches the Parquet scan (row-group
    statistics, or partition pruning when snapshots are partitioned by date).
    """
    return snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date)).select(
        "customer_id",
        "customer_first_name",
        "customer_family_name",
        "customer_gender",
        F.col("customer_birth_date").cast("date").alias("customer_birth_date"),
        "customer_country",
        "customer_phone_number",
    )


def stg_customers(snapshots: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """The current customer source: the rows of the given (latest) snapshot."""
    return snapshot_of(snapshots, snapshot_date)


def _typed_flights(current: DataFrame) -> DataFrame:
    return current.filter(F.col("price").isNotNull()).select(
        "trip_id",
        "flight_number",
        "seat_number",
        "customer_id",
        "airline_id",
        "aircraft_id",
        "airport_src",
        "airport_dst",
        "departure_time",
        F.col("departure_date").cast("date").alias("departure_date"),
        "flight_duration",
        "travel_class",
        money("price").alias("price"),
    )


def _typed_stays(current: DataFrame) -> DataFrame:
    return current.filter(F.col("price").isNotNull()).select(
        "trip_id",
        "customer_id",
        "hotel_id",
        F.col("check_in_date").cast("date").alias("check_in_date"),
        F.col("check_out_date").cast("date").alias("check_out_date"),
        money("price").alias("price"),
        "breakfast_included",
    )


def stg_flight_bookings(
    flight_bookings: DataFrame, run_date: dt.date | None = None, merged: bool = False
) -> DataFrame:
    """Current priced flight bookings, typed, with the key columns first.

    ``flight_bookings`` holds the delivered extracts; per key the latest one
    (not after ``run_date``) is current. Pass ``merged=True`` when the input
    already is the merged current source. Zero and negative prices stay; only
    NULL prices are dropped, after the merge, so a booking whose latest
    delivery lost its price is not staged.
    """
    current = flight_bookings if merged else merge_source(
        flight_bookings, schemas.FLIGHT_KEY, run_date
    )
    return _typed_flights(current)


def stg_hotel_bookings(
    hotel_bookings: DataFrame, run_date: dt.date | None = None, merged: bool = False
) -> DataFrame:
    """Current priced hotel stays, typed (latest extract per ``trip_id``)."""
    current = hotel_bookings if merged else merge_source(
        hotel_bookings, schemas.HOTEL_KEY, run_date
    )
    return _typed_stays(current)
