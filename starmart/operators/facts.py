"""Booking facts: full loads, the load watermark and incremental deltas.

A fact row keeps the customer version that was current when it was loaded;
only a full refresh re-keys old rows. Incremental loads take staged rows
strictly after the watermark (the latest business date already loaded, read
through the calendar) and upsert them on the fact's key, so late or corrected
rows dated on or before the watermark are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import booking_sk
from starmart.operators.dimensions import Calendar
from starmart.operators.joins import lookup

# Watermark when nothing is loaded yet.
EMPTY_WATERMARK = dt.date(1900, 1, 1)


def current_versions(dim_customers: DataFrame) -> DataFrame:
    """``(customer_id, customer_sk)`` of each customer's current version."""
    return dim_customers.filter(F.col("is_current")).select("customer_id", "customer_sk")


def fct_flight_bookings(
    stg: DataFrame, customers: DataFrame | None, calendar: Calendar, customer_rows: int | None = None
) -> DataFrame:
    """Flight booking fact in contract column order.

    ``customers`` holds ``(customer_id, customer_sk)`` of the current versions.
    Unknown or NULL customers keep the booking with a NULL ``customer_sk``;
    airline, aircraft and airport ids pass through without lookup. Without
    ``customers`` the fact has ``customer_id`` in place of ``customer_sk``.
    """
    with_customer = stg if customers is None else lookup(stg, customers, "customer_id", customer_rows)
    return with_customer.select(
        booking_sk().alias("booking_sk"),
        "trip_id",
        "flight_number",
        "seat_number",
        calendar.key_of("departure_date").alias("date_key"),
        "customer_id" if customers is None else "customer_sk",
        F.col("airport_src").alias("origin_airport_id"),
        F.col("airport_dst").alias("dest_airport_id"),
        "airline_id",
        "aircraft_id",
        "travel_class",
        "flight_duration",
        F.col("price").alias("ticket_price"),
    )


def fct_hotel_bookings(
    stg: DataFrame, customers: DataFrame | None, calendar: Calendar, customer_rows: int | None = None
) -> DataFrame:
    """Hotel stay fact in contract column order, with both stay date keys; ``customers`` as for flights."""
    with_customer = stg if customers is None else lookup(stg, customers, "customer_id", customer_rows)
    return with_customer.select(
        "trip_id",
        "customer_id" if customers is None else "customer_sk",
        calendar.key_of("check_in_date").alias("check_in_date_key"),
        calendar.key_of("check_out_date").alias("check_out_date_key"),
        "hotel_id",
        F.col("price").alias("total_price"),
        "breakfast_included",
    )


def high_watermark(fact: DataFrame, calendar: Calendar, key_column: str) -> DataFrame:
    """One row: the latest calendar day whose key a stored fact row carries.

    The calendar is broadcast to the fact scan, each partition keeps only its
    maximum and one row per partition is combined, so the fact is never
    shuffled. Keys that are NULL or outside the calendar do not count; with no
    match the watermark is 1900-01-01.
    """
    cal = calendar.for_join().select(F.col("date_key").alias(key_column), "full_date")
    matched = fact.select(key_column).join(cal, key_column, "inner")
    return matched.agg(F.coalesce(F.max("full_date"), F.lit(EMPTY_WATERMARK)).alias("watermark"))


def watermark_value(fact: DataFrame, calendar: Calendar, key_column: str) -> dt.date:
    """The watermark as a date literal, so later filters push into any source."""
    return high_watermark(fact, calendar, key_column).first()["watermark"]


def after_watermark(stg: DataFrame, date_column: str, watermark: dt.date) -> DataFrame:
    """Staged rows strictly after the watermark (NULL dates are excluded)."""
    return stg.filter(F.col(date_column) > F.lit(watermark))
