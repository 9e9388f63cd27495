"""Inputs and models of one full warehouse build over a source folder.

``FullBuild`` holds the sources of one build and computes each model once,
on first use. Staged bookings that several steps read are written to the
build's work folder the first time they are needed: the date bounds, the
facts and the reports all read that one copy, so the extracts are shuffled
once per build rather than once per consumer, and lineage is cut there.
Staged stays that only feed the date bounds (flight reports) are not
written: one aggregate reads them once.

The build follows the first-load branch of every model: stored history is
ignored and the customer dimension is the latest snapshot, current from its
date.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions, facts, scd2, staging, summaries
from starmart.operators.dimensions import Calendar
from starmart.plans.warehouse import FOREIGN_KEYS, Warehouse
from starmart.session import fresh_folder
from starmart.sources.scan import SourceFolder


def snapshot_dates(snapshots: DataFrame) -> list[dt.date]:
    """Distinct snapshot (run) dates, ascending: one small row per run date."""
    return [r["snapshot_date"] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def latest_snapshot_date(snapshots: DataFrame) -> dt.date | None:
    """The greatest snapshot date (a single aggregate row)."""
    return snapshots.agg(F.max("snapshot_date").alias("d")).first()["d"]


class FullBuild:
    """A full (first-load) build of the warehouse from one source folder.

    ``run_date`` limits the bookings to extracts delivered on or before it and
    picks the customer snapshot of that date; by default the latest snapshot
    and every extract are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        run_date: dt.date | None = None,
        work_dir: str | None = None,
    ):
        self.spark = spark
        self.sources = SourceFolder(spark, source_dir)
        self._run_date = run_date
        self._work_dir = work_dir

    # -- sources -------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return self.sources.table(name)

    @cached_property
    def work_dir(self) -> str:
        return self._work_dir or fresh_folder(self.spark, "build")

    @cached_property
    def run_date(self) -> dt.date:
        return self._run_date or latest_snapshot_date(self.table("customer_snapshots"))

    @cached_property
    def as_of(self) -> dt.datetime:
        return scd2.as_of_midnight(self.run_date)

    def _materialize(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.work_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # -- staging -------------------------------------------------------------------

    @cached_property
    def stg_flights(self) -> DataFrame:
        return self._materialize(
            "stg_flight_bookings",
            staging.stg_flight_bookings(self.table("flight_bookings"), self._run_date),
        )

    @cached_property
    def stg_stays(self) -> DataFrame:
        return self._materialize(
            "stg_hotel_bookings",
            staging.stg_hotel_bookings(self.table("hotel_bookings"), self._run_date),
        )

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.table("customer_snapshots"), self.run_date)

    def stg_aircrafts(self) -> DataFrame:
        return staging.stg_aircrafts(self.table("aircrafts"))

    def stg_airlines(self) -> DataFrame:
        return staging.stg_airlines(self.table("airlines"))

    def stg_airports(self) -> DataFrame:
        return staging.stg_airports(self.table("airports"))

    def stg_hotel(self) -> DataFrame:
        return staging.stg_hotel(self.table("hotel"))

    # -- dimensions ----------------------------------------------------------------

    @cached_property
    def calendar(self) -> Calendar:
        stays = self.__dict__.get("stg_stays")
        if stays is None:
            stays = staging.stg_hotel_bookings(self.table("hotel_bookings"), self._run_date)
        return dimensions.build_calendar(self.spark, self.stg_flights, stays)

    @cached_property
    def dim_customers(self) -> DataFrame:
        """Full refresh of the customer dimension from the run's snapshot."""
        return scd2.scd2_initial_load(self.stg_customers, self.as_of)

    @cached_property
    def current_customers(self) -> DataFrame:
        """``(customer_id, customer_sk)`` of the run's snapshot.

        The snapshot is refused if it repeats an id: a repeated id would fan
        out every booking of that customer in the lookup.
        """
        scd2.require_unique_ids(self.stg_customers)
        return scd2.with_customer_sk(self.stg_customers).select("customer_id", "customer_sk")

    def dim_aircrafts(self) -> DataFrame:
        return dimensions.dim_aircrafts(self.stg_aircrafts())

    def dim_airlines(self) -> DataFrame:
        return dimensions.dim_airlines(self.stg_airlines())

    def dim_airports(self) -> DataFrame:
        return dimensions.dim_airports(self.stg_airports())

    def dim_hotel(self) -> DataFrame:
        return dimensions.dim_hotel(self.stg_hotel())

    # -- facts and summaries -------------------------------------------------------

    @cached_property
    def fct_flights(self) -> DataFrame:
        return facts.fct_flight_bookings(self.stg_flights, self.current_customers, self.calendar)

    @cached_property
    def fct_stays(self) -> DataFrame:
        return facts.fct_hotel_bookings(self.stg_stays, self.current_customers, self.calendar)

    def flights_summary(self) -> DataFrame:
        return summaries.fct_daily_flights_summary(self.fct_flights, self.calendar)

    def hotels_summary(self) -> DataFrame:
        return summaries.fct_daily_hotels_summary(self.fct_stays, self.calendar)

    # -- publishing ----------------------------------------------------------------

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.work_dir}/warehouse", by_month=False)

    def model(self, name: str) -> DataFrame:
        """A final model of this build, as a lazy DataFrame."""
        return {
            "dim_aircrafts": self.dim_aircrafts,
            "dim_airlines": self.dim_airlines,
            "dim_airports": self.dim_airports,
            "dim_hotel": self.dim_hotel,
            "dim_date": lambda: self.calendar.table,
            "dim_customers": lambda: self.dim_customers,
            "fct_flight_bookings": lambda: self.fct_flights,
            "fct_hotel_bookings": lambda: self.fct_stays,
            "fct_daily_flights_summary": self.flights_summary,
            "fct_daily_hotels_summary": self.hotels_summary,
        }[name]()

    def published(self, name: str) -> DataFrame:
        """Publish a final model (contract, primary key and foreign keys checked) and read it back.

        Foreign keys are checked against this build's dimensions.
        """
        parents = [(col, self.model(parent), field) for col, parent, field in FOREIGN_KEYS.get(name, [])]
        order = "full_date" if name.startswith("fct_daily") else None
        self.warehouse.publish(name, self.model(name), parents, order)
        return self.warehouse.read(name)

