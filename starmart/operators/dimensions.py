"""Type 1 reference dimensions and the generated calendar.

The calendar covers every day from 365 days before the earliest business
date to 365 days after the latest one. Its size depends on the span of dates,
not on the number of bookings, and is known on the driver before any join, so
it can be broadcast behind an explicit size check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import date_key, day_name, is_weekend, month_name

# Bounds used when there is no business date at all.
DEFAULT_MIN_DATE = dt.date(2020, 1, 1)
DEFAULT_MAX_DATE = dt.date(2030, 12, 31)
# The calendar extends this many days (not one calendar year) past the bounds.
PAD_DAYS = 365
# Calendars up to this many days are broadcast to joins (about 100 years).
BROADCAST_CALENDAR_DAYS = 40_000


def dim_aircrafts(stg: DataFrame) -> DataFrame:
    """Type 1 aircraft dimension in contract column order."""
    return stg.select(*schemas.DIM_AIRCRAFTS.fieldNames())


def dim_airlines(stg: DataFrame) -> DataFrame:
    """Type 1 airline dimension in contract column order."""
    return stg.select(*[F.col(c) for c in schemas.DIM_AIRLINES.fieldNames()])


def dim_airports(stg: DataFrame) -> DataFrame:
    """Type 1 airport dimension; it serves both as origin and destination."""
    return stg.select(*schemas.DIM_AIRPORTS.fieldNames())


def dim_hotel(stg: DataFrame) -> DataFrame:
    """Type 1 hotel dimension with the rounded score."""
    return stg.select(*schemas.DIM_HOTEL.fieldNames())


def date_bounds(stg_flights: DataFrame, stg_stays: DataFrame) -> DataFrame:
    """Earliest and latest business date of staged flights and stays.

    Considers departure dates and both stay dates, ignoring NULLs; falls back
    to 2020-01-01 and 2030-12-31 when there is none. Each input is scanned
    once: the two stay dates are folded with ``least`` and ``greatest``
    (which skip NULLs) before the global aggregate, and both partial
    aggregates are computed before anything is shuffled.
    """
    flights = stg_flights.agg(
        F.min("departure_date").alias("lo"), F.max("departure_date").alias("hi")
    )
    stays = stg_stays.agg(
        F.min(F.least("check_in_date", "check_out_date")).alias("lo"),
        F.max(F.greatest("check_in_date", "check_out_date")).alias("hi"),
    )
    both = flights.unionByName(stays)
    return both.agg(
        F.coalesce(F.min("lo"), F.lit(DEFAULT_MIN_DATE)).alias("min_date"),
        F.coalesce(F.max("hi"), F.lit(DEFAULT_MAX_DATE)).alias("max_date"),
    )


def bounds_of(bounds: DataFrame) -> tuple[dt.date, dt.date]:
    """The one-row bounds as Python dates (a single row reaches the driver)."""
    row = bounds.first()
    return row["min_date"], row["max_date"]


def date_spine(
    spark: SparkSession, min_date: dt.date, max_date: dt.date, pad_days: int = PAD_DAYS
) -> DataFrame:
    """Every day from ``min_date - pad_days`` to ``max_date + pad_days``, inclusive.

    Generated with ``spark.range`` so the rows are produced in parallel rather
    than as one array in one task.
    """
    start = min_date - dt.timedelta(days=pad_days)
    days = (max_date - min_date).days + 2 * pad_days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar dimension: key, calendar parts, padded names and weekend flag."""
    d = F.col("full_date")
    return spine.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


@dataclass(frozen=True)
class Calendar:
    """A built date dimension together with its (inclusive) first and last day."""

    first_day: dt.date
    last_day: dt.date
    table: DataFrame

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def key_of(self, d: Column | str) -> Column:
        """The calendar's ``date_key`` for a date, NULL when the date is not in it.

        The calendar is one unbroken run of days, so looking a date up is the
        same as computing its key and checking the range: no join is needed.
        """
        d = F.col(d) if isinstance(d, str) else d
        return F.when(
            d.between(F.lit(self.first_day), F.lit(self.last_day)), date_key(d)
        ).cast("int")

    @classmethod
    def from_table(cls, dim_date: DataFrame) -> "Calendar":
        """A calendar over a stored date dimension (its first and last day in one small job)."""
        row = dim_date.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).first()
        return cls(row["lo"], row["hi"], dim_date)

    def for_join(self) -> DataFrame:
        """The table, hinted for broadcast when its size is within the limit."""
        if self.days <= BROADCAST_CALENDAR_DAYS:
            return F.broadcast(self.table)
        return self.table


def build_calendar(spark: SparkSession, stg_flights: DataFrame, stg_stays: DataFrame) -> Calendar:
    """Compute the bounds (one small job) and the calendar over them."""
    lo, hi = bounds_of(date_bounds(stg_flights, stg_stays))
    spine = date_spine(spark, lo, hi)
    first = lo - dt.timedelta(days=PAD_DAYS)
    last = hi + dt.timedelta(days=PAD_DAYS)
    return Calendar(first, last, dim_date(spine))
