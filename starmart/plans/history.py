"""Jobs that replay the daily runs: customer history and incremental facts.

Run dates are the distinct snapshot dates, ascending. Each replay stores its
tables in a fresh folder under the session's shared checkpoint root and
returns the stored result, so every run reads the previous run's published
tables exactly as the scheduled refresh would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import facts, scd2, staging
from starmart.plans import repair
from starmart.plans.build import FullBuild, snapshot_dates
from starmart.plans.jobs import RunStats, WarehouseRun, record_finished
from starmart.plans.warehouse import Warehouse
from starmart.session import fresh_folder
from starmart.sources.scan import SourceFolder


def replay_customers(spark: SparkSession, source_dir: str, root: str) -> Warehouse:
    """Apply every snapshot in date order to the stored customer dimension.

    The first snapshot is the initial load; each later one is checked for
    repeated ids (refused before anything is written), then its closed and
    opened versions are upserted and the dimension is published. Re-applying
    a snapshot changes nothing.
    """
    wh = Warehouse(spark, root)
    snaps = SourceFolder(spark, source_dir).table("customer_snapshots")
    for d in snapshot_dates(snaps):
        snapshot = staging.snapshot_of(snaps, d)
        scd2.require_unique_ids(snapshot)
        previous = wh.read("dim_customers") if wh.exists("dim_customers") else None
        wh.publish("dim_customers", scd2.dim_customers(snapshot, previous, scd2.as_of_midnight(d)))
    return wh


def dim_customers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versioned customer dimension after replaying every snapshot."""
    return replay_customers(spark, source_dir, fresh_folder(spark, "customer-history")).read("dim_customers")


def dim_customers_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versioned customer dimension rebuilt from every snapshot in one pass.

    Gives the same rows as replaying the snapshots run by run, with one
    shuffle instead of one job per snapshot: the way to rebuild or repair the
    dimension from stored snapshots. Refuses snapshots that repeat an id.
    """
    snaps = SourceFolder(spark, source_dir).table("customer_snapshots")
    bad = scd2.snapshot_key_check(snaps).filter("NOT passed").orderBy("snapshot_date").limit(1).collect()
    if bad:
        raise scd2.SnapshotKeyError(f"snapshot {bad[0]['snapshot_date']} repeats a customer_id")
    return scd2.scd2_history(snaps)


def customer_history_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer of the replayed history: versions, current rows, starts, overlaps."""
    return scd2.history_integrity(dim_customers_history(spark, source_dir))


def replay_facts(
    spark: SparkSession, source_dir: str, root: str, *models: str, track_late_rows: bool = False
) -> tuple[Warehouse, list[RunStats]]:
    """Replay the runs that load the named facts (or other models): calendar, customer versions and the models.

    Run 1 loads a fact in full; later runs upsert the staged rows after the
    watermark. Returns the warehouse and each run's statistics.
    """
    src = SourceFolder(spark, source_dir)
    wh = Warehouse(spark, root)
    stats = []
    last = None
    dates = snapshot_dates(src.table("customer_snapshots"))
    for d in dates:
        run = WarehouseRun(
            wh, src, d, first=last is None, run_tests=False, track_late_rows=track_late_rows, since=last,
            through=dates[-1] if len(dates) > 1 else None,
        )
        last = d
        stats.append(run.run(models={"dim_customers", *models}, land=False))
    return wh, stats


def fct_flight_bookings_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flight fact after replaying every run with watermark delete-and-insert."""
    wh, _ = replay_facts(spark, source_dir, fresh_folder(spark, "flight-replay"), "fct_flight_bookings")
    return wh.read("fct_flight_bookings")


def fct_hotel_bookings_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hotel fact after replaying every run with check-in watermark delete-and-insert."""
    wh, _ = replay_facts(spark, source_dir, fresh_folder(spark, "hotel-replay"), "fct_hotel_bookings")
    return wh.read("fct_hotel_bookings")


LATE_ROWS = "run_date date, watermark date, delivered bigint, loaded bigint, skipped bigint, skipped_on_watermark_day bigint"


def _late_rows(spark: SparkSession, source_dir: str, fact: str) -> DataFrame:
    _, stats = replay_facts(spark, source_dir, fresh_folder(spark, "late-rows"), fact, track_late_rows=True)
    rows = []
    for s in stats[1:]:
        late = s.late_rows.get(fact)
        if late is None:
            continue
        rows.append(
            (
                s.run_date,
                s.watermarks[fact],
                late["delivered"],
                late["loaded"],
                late["skipped"],
                late["skipped_on_watermark_day"],
            )
        )
    return spark.createDataFrame(rows, LATE_ROWS)


def late_flight_rows_skipped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per incremental run: delivered flight rows the watermark let in or skipped."""
    return _late_rows(spark, source_dir, "fct_flight_bookings")


def late_hotel_rows_skipped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per incremental run: delivered hotel stays the watermark let in or skipped."""
    return _late_rows(spark, source_dir, "fct_hotel_bookings")


def fact_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both facts run by run, then mend what the daily cut-off left missing or outdated; the keys repaired."""
    models = ["dim_date", *repair.SUMMARY_OF, *repair.SUMMARY_OF.values()]
    wh, runs = replay_facts(spark, source_dir, fresh_folder(spark, "repair"), *models)
    record_finished(wh, runs[-1].run_date)
    return repair.warehouse_repair(spark, wh.root)


def _extract_dates(spark: SparkSession, source_dir: str, table: str) -> list[dt.date]:
    df = SourceFolder(spark, source_dir).table(table)
    return [r[0] for r in df.select("extract_date").distinct().orderBy("extract_date").limit(2).collect()]


def _first_run_watermark(spark: SparkSession, source_dir: str, table: str, fact: str, key: str) -> DataFrame:
    first, second = (_extract_dates(spark, source_dir, table) + [None, None])[:2]
    stored = getattr(FullBuild(spark, source_dir, run_date=first), fact)
    calendar = FullBuild(spark, source_dir, run_date=second or first).calendar
    return facts.high_watermark(stored, calendar, key)


def flight_high_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest departure date loaded by the first run, read through the second run's calendar."""
    return _first_run_watermark(spark, source_dir, "flight_bookings", "fct_flights", "date_key")


def hotel_high_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest check-in date loaded by the first run, read through the second run's calendar."""
    return _first_run_watermark(spark, source_dir, "hotel_bookings", "fct_stays", "check_in_date_key")


def rescheduled_flight_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight bookings whose departure date changed between first and latest delivery.

    One hash aggregate per key with map-side combine: ``min_by`` and
    ``max_by`` on the extract date pick the first and latest delivery in a
    single pass (copies are identical, so either copy serves; a NULL date is
    kept as the value). A NULL date differs from any date; two NULLs are equal.
    """
    rows = SourceFolder(spark, source_dir).table("flight_bookings")
    per_key = rows.groupBy(*schemas.FLIGHT_KEY).agg(
        F.min("extract_date").alias("first_extract_date"),
        F.max("extract_date").alias("latest_extract_date"),
        F.min_by("departure_date", "extract_date").alias("_first"),
        F.max_by("departure_date", "extract_date").alias("_latest"),
    )
    first = F.col("_first")
    latest = F.col("_latest")
    return per_key.filter(~first.eqNullSafe(latest)).select(
        *schemas.FLIGHT_KEY,
        "first_extract_date",
        "latest_extract_date",
        first.alias("first_departure_date"),
        latest.alias("latest_departure_date"),
        F.datediff(latest, first).cast("int").alias("shift_days"),
    )
