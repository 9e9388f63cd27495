"""The warehouse models, each as a job over a source folder.

Every function here takes a Spark session and the folder holding the source
tables (one Parquet file per table) and returns the model's rows as a
DataFrame. They build on ``FullBuild``: a full, first-load build as of the
latest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions, scd2, staging, summaries
from starmart.plans.build import FullBuild, snapshot_dates
from starmart.plans.warehouse import Warehouse
from starmart.session import fresh_folder
from starmart.sources.scan import SourceFolder


# -- staging -------------------------------------------------------------------------


def stg_aircrafts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft reference rows with the key first, values unchanged."""
    return FullBuild(spark, source_dir).stg_aircrafts()


def stg_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline reference rows, values unchanged."""
    return FullBuild(spark, source_dir).stg_airlines()


def stg_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport reference rows, values unchanged."""
    return FullBuild(spark, source_dir).stg_airports()


def stg_hotel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotels with the score rounded half away from zero to one decimal."""
    return FullBuild(spark, source_dir).stg_hotel()


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current customer source: the latest snapshot, typed."""
    return FullBuild(spark, source_dir).stg_customers


def stg_flight_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current priced flight bookings (latest extract per key), typed."""
    src = SourceFolder(spark, source_dir)
    return staging.stg_flight_bookings(src.table("flight_bookings"))


def stg_hotel_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current priced hotel stays (latest extract per trip), typed."""
    src = SourceFolder(spark, source_dir)
    return staging.stg_hotel_bookings(src.table("hotel_bookings"))


# -- calendar ------------------------------------------------------------------------


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest business date among staged flights and stays."""
    src = SourceFolder(spark, source_dir)
    return dimensions.date_bounds(
        staging.stg_flight_bookings(src.table("flight_bookings")),
        staging.stg_hotel_bookings(src.table("hotel_bookings")),
    )


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from 365 days before to 365 days after the booking date bounds."""
    cal = FullBuild(spark, source_dir).calendar
    return cal.table.select("full_date")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension over the staged bookings."""
    return FullBuild(spark, source_dir).published("dim_date")


# -- customers -----------------------------------------------------------------------


def customer_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest snapshot's customers with their version hash."""
    return scd2.with_customer_sk(FullBuild(spark, source_dir).stg_customers)


def _first_two_snapshots(spark: SparkSession, source_dir: str):
    src = SourceFolder(spark, source_dir)
    snaps = src.table("customer_snapshots")
    dates = snapshot_dates(snaps)
    first, second = dates[0], dates[1] if len(dates) > 1 else dates[0]
    previous = scd2.scd2_initial_load(staging.snapshot_of(snaps, first), scd2.as_of_midnight(first))
    return previous, staging.snapshot_of(snaps, second), scd2.as_of_midnight(second)


def scd2_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the customer dimension from the earliest snapshot."""
    src = SourceFolder(spark, source_dir)
    snaps = src.table("customer_snapshots")
    first = snaps.agg(F.min("snapshot_date").alias("d")).first()["d"]
    return scd2.scd2_initial_load(staging.snapshot_of(snaps, first), scd2.as_of_midnight(first))


def scd2_detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the second snapshot that are new or changed."""
    previous, snapshot, _ = _first_two_snapshots(spark, source_dir)
    return scd2.scd2_detect_changes(snapshot, previous)


def scd2_expire_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions of changed customers, closed at the second run."""
    previous, snapshot, as_of = _first_two_snapshots(spark, source_dir)
    return scd2.scd2_expire_rows(previous, scd2.scd2_detect_changes(snapshot, previous), as_of)


def scd2_new_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """New current versions opened at the second run."""
    previous, snapshot, as_of = _first_two_snapshots(spark, source_dir)
    return scd2.scd2_new_versions(scd2.scd2_detect_changes(snapshot, previous), as_of)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One incremental run: the second snapshot applied to the stored first load.

    The first load is published, the second snapshot is refused if it repeats
    an id, its closed and opened rows are staged, and the upserted dimension
    is published in place of the first load.
    """
    first_load, snapshot, as_of = _first_two_snapshots(spark, source_dir)
    wh = Warehouse(spark, fresh_folder(spark, "dim-customers"))
    scd2.require_unique_ids(first_load)
    wh.publish("dim_customers", first_load)
    scd2.require_unique_ids(snapshot)
    previous = wh.read("dim_customers")
    delta, delta_rows = wh.stage("dim_customers_delta", scd2.scd2_delta(snapshot, previous, as_of))
    wh.publish("dim_customers", scd2.apply_delta(previous, delta, delta_rows), delta=delta)
    return wh.read("dim_customers")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension rebuilt from the latest snapshot, history dropped."""
    return FullBuild(spark, source_dir).published("dim_customers")


def snapshot_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot: whether its customer ids are unique."""
    return scd2.snapshot_key_check(SourceFolder(spark, source_dir).table("customer_snapshots"))


# -- facts and summaries -------------------------------------------------------------


def fct_flight_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight booking fact from a full load."""
    return FullBuild(spark, source_dir).published("fct_flight_bookings")


def fct_hotel_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel stay fact from a full load."""
    return FullBuild(spark, source_dir).published("fct_hotel_bookings")


def fct_daily_flights_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per departure day: bookings, revenue, average ticket price, distinct customer versions."""
    return FullBuild(spark, source_dir).published("fct_daily_flights_summary")


def fct_daily_hotels_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per check-in day: stays, revenue, average stay price, distinct customer versions."""
    return FullBuild(spark, source_dir).published("fct_daily_hotels_summary")


def daily_booking_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily flight bookings and hotel stays side by side."""
    b = FullBuild(spark, source_dir)
    return summaries.daily_booking_volume(b.flights_summary(), b.hotels_summary())


def avg_ticket_price_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly average ticket price weighted by bookings."""
    return summaries.avg_ticket_price_monthly(FullBuild(spark, source_dir).flights_summary())


def summary_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each daily summary's totals equal those of its dated facts."""
    b = FullBuild(spark, source_dir)
    return summaries.summary_reconciliation(
        b.fct_flights, b.fct_stays, b.flights_summary(), b.hotels_summary(), b.calendar
    )


# -- type 1 dimensions ---------------------------------------------------------------


def dim_aircrafts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 aircraft dimension, published in full."""
    return FullBuild(spark, source_dir).published("dim_aircrafts")


def dim_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 airline dimension, published in full."""
    return FullBuild(spark, source_dir).published("dim_airlines")


def dim_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 airport dimension, published in full."""
    return FullBuild(spark, source_dir).published("dim_airports")


def dim_hotel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 hotel dimension with rounded scores, published in full."""
    return FullBuild(spark, source_dir).published("dim_hotel")


