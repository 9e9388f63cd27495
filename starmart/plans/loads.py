"""Extract-and-load jobs and table materialisation over a source folder.

Each job lands or stores into a fresh warehouse folder under the session's
shared checkpoint root and returns what it stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import staging
from starmart.operators import upsert as upserts
from starmart.plans.build import FullBuild, snapshot_dates
from starmart.plans.jobs import WarehouseRun, final_row_counts, last_finished
from starmart.plans.jobs import warehouse_build as build_job
from starmart.plans.jobs import warehouse_refresh as refresh_job
from starmart.plans.jobs import warehouse_rollback as rollback_job
from starmart.plans.jobs import warehouse_test as test_job
from starmart.plans.changes import CHANGES, table_changes, versions
from starmart.plans.warehouse import Warehouse
from starmart.session import fresh_folder
from starmart.sources import landing
from starmart.sources.merge import merge_source
from starmart.sources.scan import SourceFolder
from starmart.sources.store import TableStore

# Run dates used by the single-run jobs below.
EXTRACT_LOAD_RUN_DATE = dt.date(2024, 2, 26)
LOAD_AUDIT_RUN_DATE = dt.date(2024, 3, 25)
STAGING_REPLACE_RUN_DATE = dt.date(2024, 2, 12)
SOURCE_MERGE_RUN_DATE = dt.date(2024, 2, 26)
ROLLBACK_RUN_DATE = dt.date(2024, 2, 26)


def extract_load_run(spark: SparkSession, source_dir: str, run_date: dt.date = EXTRACT_LOAD_RUN_DATE) -> DataFrame:
    """Daily extract-and-load for one run date, skipping tables already marked as loaded."""
    src = SourceFolder(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "extract-load"))
    return landing.land_run(src, store, run_date, markers=src.table("load_markers"))


def load_audit(spark: SparkSession, source_dir: str, run_date: dt.date = LOAD_AUDIT_RUN_DATE) -> DataFrame:
    """Land all seven source tables for one run date and return their audit rows."""
    src = SourceFolder(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "load-audit"))
    landing.land_run(src, store, run_date)
    return landing.read_audit(store)


def load_skip_completed(spark: SparkSession, source_dir: str) -> DataFrame:
    """(table, run date) loads still pending given the markers of earlier loads."""
    src = SourceFolder(spark, source_dir)
    requested = landing.requested_loads(spark, snapshot_dates(src.table("customer_snapshots")))
    return landing.pending_loads(requested, src.table("load_markers"))


def empty_source_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every table extract of every run, flagging empty ones."""
    src = SourceFolder(spark, source_dir)
    counts = landing.extract_counts(src, snapshot_dates(src.table("customer_snapshots")))
    for r in counts.filter("is_empty").collect():
        landing.log.warning("extract of %s for %s is empty", r["table_name"], r["run_date"])
    return counts


def staging_replace_load(spark: SparkSession, source_dir: str, run_date: dt.date = STAGING_REPLACE_RUN_DATE) -> DataFrame:
    """Replace the landed hotel booking table with one run's extract and read it back."""
    src = SourceFolder(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "staging-replace"))
    rows = landing.extract(src, "hotel_bookings", run_date)
    landing.staging_replace_load(store, "hotel_bookings", rows)
    return store.read("hotel_bookings", schemas.HOTEL_BOOKINGS)


def _merged_source(spark: SparkSession, source_dir: str, table: str, keys: list[str], run_date: dt.date) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, f"{table}-merge"))
    store.write(table, merge_source(src.table(table), keys, run_date))
    return store.read(table, schemas.SOURCES[table])


def flight_source_merge(spark: SparkSession, source_dir: str, run_date: dt.date = SOURCE_MERGE_RUN_DATE) -> DataFrame:
    """Stored current state of the flight booking source as of a run date."""
    return _merged_source(spark, source_dir, "flight_bookings", schemas.FLIGHT_KEY, run_date)


def hotel_source_merge(spark: SparkSession, source_dir: str, run_date: dt.date = SOURCE_MERGE_RUN_DATE) -> DataFrame:
    """Stored current state of the hotel booking source as of a run date."""
    return _merged_source(spark, source_dir, "hotel_bookings", schemas.HOTEL_KEY, run_date)


def materialize_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register ``stg_flight_bookings`` as a view over the landed data and read it.

    The view stores nothing, and its text names the landed folder rather than
    the files in it. So reading it again after files were added or replaced
    computes it from the new data.
    """
    src = SourceFolder(spark, source_dir)
    src.table("flight_bookings")  # refuses files that don't have the declared columns
    landed = src.path("flight_bookings").replace("`", "``")
    columns = ", ".join(c for c in schemas.STG_FLIGHT_BOOKINGS.fieldNames() if c != "price")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW stg_flight_bookings AS
        SELECT {columns}, CAST(price AS DECIMAL(12,2)) AS price
        FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(schemas.FLIGHT_KEY)} ORDER BY extract_date DESC) AS place
              FROM parquet.`{landed}`)
        WHERE place = 1 AND price IS NOT NULL
    """)
    return spark.table("stg_flight_bookings")


def materialize_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the daily flights summary in full, publish it when complete, read it back."""
    wh = Warehouse(spark, fresh_folder(spark, "materialize"))
    build = FullBuild(spark, source_dir, work_dir=f"{wh.root}/work")
    wh.publish("fct_daily_flights_summary", build.flights_summary(), order_by="full_date")
    return wh.read("fct_daily_flights_summary")


def upsert_delete_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays of the first extract, upserted with the second extract's priced rows (repeats kept)."""
    src = SourceFolder(spark, source_dir)
    stays = src.table("hotel_bookings")
    dates = [r[0] for r in stays.select("extract_date").distinct().orderBy("extract_date").limit(2).collect()]
    first, second = (dates[0], dates[-1]) if dates else (None, None)
    target = staging.stg_hotel_bookings(stays.filter(F.col("extract_date") == F.lit(first)))
    delta = (
        stays.filter((F.col("extract_date") == F.lit(second)) & F.col("price").isNotNull())
        .drop("extract_date")
        .withColumn("price", F.col("price").cast("decimal(12,2)"))
    )
    store = TableStore(spark, fresh_folder(spark, "upsert"))
    store.write("stg_hotel_bookings", upserts.upsert_delete_insert(target, delta, ["trip_id"]))
    return store.read("stg_hotel_bookings", schemas.STG_HOTEL_BOOKINGS)


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of all seventeen models into a fresh warehouse, with test results stored."""
    return build_job(spark, source_dir, fresh_folder(spark, "warehouse"))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the daily refresh over every run date; row counts of the final tables."""
    wh_root = fresh_folder(spark, "refresh")
    refresh_job(spark, source_dir, wh_root)
    return final_row_counts(spark, Warehouse(spark, wh_root))


def warehouse_refresh_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """One refresh call for each run date, with the rows each changed in every final table."""
    wh, out = Warehouse(spark, fresh_folder(spark, "refresh-day")), []
    for date in snapshot_dates(SourceFolder(spark, source_dir).table("customer_snapshots")):
        before = versions(wh)
        refresh_job(spark, source_dir, wh.root, run_date=date)
        out += [(date, *row) for row in table_changes(wh, before)]
    return spark.createDataFrame(out, f"run_date date, {CHANGES}")


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild a refreshed warehouse in place, without its history; the rows changed in every final table."""
    wh = Warehouse(spark, fresh_folder(spark, "full-refresh"))
    refresh_job(spark, source_dir, wh.root, run_tests=False)
    before = versions(wh)
    build_job(spark, source_dir, wh.root)
    return spark.createDataFrame(table_changes(wh, before), CHANGES)


def warehouse_rollback(spark: SparkSession, source_dir: str, run_date: dt.date = ROLLBACK_RUN_DATE) -> DataFrame:
    """Take a refreshed warehouse back to an earlier run date; the rows changed in every final table."""
    wh = Warehouse(spark, fresh_folder(spark, "rollback"))
    refresh_job(spark, source_dir, wh.root, run_tests=False)
    before = versions(wh)
    rollback_job(spark, wh.root, run_date)
    return spark.createDataFrame(table_changes(wh, before), CHANGES)


def warehouse_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared data tests over a refreshed warehouse as it is stored."""
    wh_root = fresh_folder(spark, "test")
    refresh_job(spark, source_dir, wh_root, run_tests=False)
    return test_job(spark, wh_root)


def warehouse_refresh_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily refresh, each run stopped after the customer dimension and started again by a new call."""
    wh_root = fresh_folder(spark, "refresh-restart")
    refresh_with_stops(spark, source_dir, wh_root)
    return final_row_counts(spark, Warehouse(spark, wh_root))


def refresh_with_stops(spark: SparkSession, source_dir: str, root: str, run_tests: bool = True) -> None:
    """Do the first steps of every run, then call the refresh for its date as a restart would."""
    src, wh = SourceFolder(spark, source_dir), Warehouse(spark, root)
    for date in snapshot_dates(src.table("customer_snapshots")):
        last = last_finished(wh)
        stopped = WarehouseRun(wh, src, date, first=last is None, run_tests=False, since=last)
        stopped.land()
        stopped.merge_sources()
        stopped.customers(stopped.staged())
        refresh_job(spark, source_dir, root, run_tests=run_tests, run_date=date)
