"""Daily extract and load: land each source table for a run date and audit it.

For a run date the extracts are: the four reference tables in full, the
customer snapshot of that date (landed as ``customers``) and the booking rows
delivered by that date's extract, exact copies kept. Each landed table is
replaced as a whole, even by an empty extract. After a successful landing an
audit row records the table, run date, status, row count and finish time;
the row count is observed during the write itself, so the data is read once.
A failed load records nothing and the job fails after the other tables are
done. Audit rows double as markers: a (table, run date) that has one is not
landed again.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.sources.scan import SourceFolder
from starmart.sources.store import TableStore

log = logging.getLogger(__name__)

# Source tables in load order; "customers" is landed from the snapshot of the run date.
SOURCE_TABLES = [
    "aircrafts",
    "airlines",
    "airports",
    "customers",
    "hotel",
    "flight_bookings",
    "hotel_bookings",
]
REFERENCE_TABLES = ["aircrafts", "airlines", "airports", "hotel"]
AUDIT_TABLE = "load_audit"


class LoadFailed(RuntimeError):
    """At least one table of a run failed to land."""


def extract(src: SourceFolder, table: str, run_date: dt.date) -> DataFrame:
    """The rows a run date's extract of ``table`` delivers."""
    if table in REFERENCE_TABLES:
        return src.table(table)
    if table == "customers":
        snaps = src.table("customer_snapshots")
        return snaps.filter(F.col("snapshot_date") == F.lit(run_date))
    if table in ("flight_bookings", "hotel_bookings"):
        return src.table(table).filter(F.col("extract_date") == F.lit(run_date))
    raise KeyError(f"unknown source table {table}")


def staging_replace_load(store: TableStore, table: str, rows: DataFrame) -> int:
    """Replace the landed ``table`` with ``rows`` (even zero rows); returns the row count.

    The count is an ``Observation`` on the write, not a second scan. So is a
    digest of a reference table's rows, in any order, which tells later steps
    whether the table has changed since an earlier load.
    """
    obs = Observation(f"land_{table}")
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")) if table in REFERENCE_TABLES else F.lit(None)
    observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"), digest.cast("string").alias("digest"))
    version = store.write(table, observed, publish=False)
    found = obs.get
    store.publish(table, version, digest=f"{found['rows']}:{found['digest']}")
    return int(found["rows"])


def audit_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.LOAD_AUDIT)


def read_audit(store: TableStore) -> DataFrame:
    """The latest successful load of every (table, run date), unless it was withdrawn since."""
    latest = F.max_by(F.struct("status", "row_count", "loaded_at"), "loaded_at").alias("latest")
    rows = store.read_appended(AUDIT_TABLE, schemas.LOAD_AUDIT).groupBy("table_name", "run_date").agg(latest)
    return rows.where("latest.status = 'SUCCESS'").select("table_name", "run_date", "latest.*")


def append_audit(store: TableStore, new_rows: DataFrame) -> None:
    """Add audit rows; nothing stored before is read or written again."""
    store.append(AUDIT_TABLE, new_rows)


def withdraw_loads(store: TableStore, after: dt.date) -> None:
    """Take back the markers of all loads for run dates after ``after``, so that these load again."""
    later = read_audit(store).where(F.col("run_date") > F.lit(after)).collect()  # one row for each table and run date
    if later:
        now = dt.datetime.now()
        append_audit(store, audit_rows(store.spark, [(r.table_name, r.run_date, "WITHDRAWN", r.row_count, now) for r in later]))


def requested_loads(spark: SparkSession, run_dates: list[dt.date], tables: list[str] = SOURCE_TABLES) -> DataFrame:
    """Every (table_name, run_date) pair a schedule asks for."""
    return spark.createDataFrame([(t, d) for d in run_dates for t in tables], "table_name string, run_date date")


def pending_loads(requested: DataFrame, markers: DataFrame) -> DataFrame:
    """Requested (table_name, run_date) pairs with no marker of an earlier successful load.

    Markers recorded twice count once (an anti join ignores repeats) and
    markers for pairs never requested are ignored.
    """
    done = markers.select("table_name", "run_date")
    return requested.join(done, ["table_name", "run_date"], "left_anti")


def extract_counts(src: SourceFolder, run_dates: list[dt.date]) -> DataFrame:
    """Rows each table's extract would land at each run date, with an emptiness flag.

    Dated tables are counted per date in one grouped pass each; the reference
    tables are counted once and repeated for every run.
    """
    spark = src.spark
    dates = spark.createDataFrame([(d,) for d in run_dates], "run_date date")
    parts = []
    for table in REFERENCE_TABLES:
        n = src.table(table).count()
        parts.append(
            dates.select(F.lit(table).alias("table_name"), "run_date", F.lit(n).alias("row_count"))
        )
    dated = {
        "customers": (src.table("customer_snapshots"), "snapshot_date"),
        "flight_bookings": (src.table("flight_bookings"), "extract_date"),
        "hotel_bookings": (src.table("hotel_bookings"), "extract_date"),
    }
    for table, (df, column) in dated.items():
        per_date = df.groupBy(F.col(column).alias("run_date")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            dates.join(per_date, "run_date", "left").select(
                F.lit(table).alias("table_name"), "run_date", F.coalesce("row_count", F.lit(0)).alias("row_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "run_date", F.col("row_count").cast("bigint"), (F.col("row_count") == 0).alias("is_empty")
    )


def land_run(
    src: SourceFolder,
    store: TableStore,
    run_date: dt.date,
    markers: DataFrame | None = None,
    tables: list[str] = SOURCE_TABLES,
    again: bool = False,
) -> DataFrame:
    """Land each pending table of one run date and append its audit row.

    Tables with a marker for the run date in ``markers`` are skipped, and so
    are those that the store last landed for this very date; with ``again``
    none is skipped. Empty extracts are landed with a warning.
    Returns the audit rows of this call; raises ``LoadFailed`` after the other
    tables are done if any table failed.
    """
    spark = src.spark
    # A table landed since for another date no longer holds this run's rows.
    done = read_audit(store).groupBy("table_name").agg(F.max_by("run_date", "loaded_at").alias("run_date"))
    if markers is not None:
        done = done.unionByName(markers.select("table_name", "run_date"))
    todo = {
        r["table_name"]
        for r in pending_loads(requested_loads(spark, [run_date], tables), done.limit(0) if again else done).collect()
    }
    recorded, failed = [], []

    def load(table: str):
        try:
            n = staging_replace_load(store, table, extract(src, table, run_date))
        except Exception as exc:
            log.error("loading %s for %s failed: %s", table, run_date, exc)
            return table, None
        return table, (table, run_date, "SUCCESS", n, dt.datetime.now())

    # The tables are independent loads; their Spark jobs run side by side.
    pending = [t for t in tables if t in todo]
    with ThreadPoolExecutor(max_workers=max(1, min(len(pending), 7))) as pool:
        for table, row in pool.map(load, pending):
            if row is None:
                failed.append(table)
                continue
            if row[3] == 0:
                log.warning("extract of %s for %s is empty; landed zero rows", table, run_date)
            recorded.append(row)
    rows = audit_rows(spark, recorded)
    if recorded:
        append_audit(store, rows)
    if failed:
        raise LoadFailed(f"tables failed to land for {run_date}: {', '.join(failed)}")
    return rows
