"""Structured Streaming jobs over delivered booking rows.

Rows arrive as Parquet files in a landing folder, in any grouping, with
extracts in ascending ``extract_date``. Three jobs consume them:

* ``stream_merge_flights``: keep the current flight booking source, the row
  from the latest extract per key;
* ``stream_daily_departures``: keep per-departure-day booking totals that
  follow reschedules and re-pricing, recomputing only the days a batch
  touches;
* ``stream_land_stays``: append every hotel booking row to a staging folder
  split by extract date.

Progress lives in a checkpoint folder, so a stopped stream resumes where it
left off. The two upserting jobs publish table version ``batch id + 1`` from
the version before it: if a batch is run again after a failure its version
is either already published (nothing is written) or rebuilt from the same
inputs, so no row is lost or applied twice. The landing job uses Spark's
file sink, whose commit log makes each batch's files visible exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions import date_key, money, ratio_6, total_2
from starmart.sources.merge import latest_per_key, upsert_latest_apart
from starmart.sources.months import month_of, upsert_months
from starmart.sources.store import TableStore

CURRENT_FLIGHTS = "flight_source"
DAILY_DEPARTURES = "daily_departures"

DAILY_DEPARTURES_SCHEMA = T.StructType(
    [
        T.StructField("departure_date", T.DateType()),
        T.StructField("bookings", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("avg_price", T.DecimalType(38, 6)),
        T.StructField("customers", T.LongType()),
    ]
)


def delivered_rows(
    spark: SparkSession,
    path: str,
    table: str,
    max_files_per_trigger: int | None = None,
    by_name: bool = True,
) -> DataFrame:
    """A stream of a source table's rows, read with its declared schema.

    With ``by_name`` the path is a folder of source tables and the table is
    ``<table>.parquet`` in it, a single file or a folder of part files;
    otherwise every Parquet file under the path (which may be a glob such as
    ``landing/*/flight_bookings``) belongs to the table.
    """
    reader = spark.readStream.schema(schemas.SOURCES[table])
    if by_name:
        table_path = f"{path.rstrip('/')}/{table}.parquet"
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
            path = table_path
        else:
            reader = reader.option("pathGlobFilter", f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def merge_batch(store: TableStore, batch: DataFrame, batch_id: int) -> set[int] | None:
    """Upsert one batch of delivered flight rows into the current source table.

    The table is stored by departure month, and only the months that the batch
    touches are written. The batch is counted first, so a small batch has its
    keys broadcast to the stored table instead of shuffling the whole table.
    Returns the departure days touched (``yyyymmdd``), or None for a first
    batch.
    """
    version, day, keys = batch_id + 1, date_key("departure_date"), schemas.FLIGHT_KEY
    if not store.exists(CURRENT_FLIGHTS, before=version):
        store.write_parts(CURRENT_FLIGHTS, latest_per_key(batch, keys), month_of(day), version=version)
        return None
    rows = batch.count()
    _, days = upsert_months(
        store, CURRENT_FLIGHTS, schemas.FLIGHT_BOOKINGS, batch, keys, day,
        lambda old, new: upsert_latest_apart(old, new, keys, delta_rows=rows), rows, version=version,
    )
    return set(days)


def daily_totals(current: DataFrame) -> DataFrame:
    """Per departure day of current priced, dated flights: bookings, revenue, average, customers."""
    priced = current.filter(F.col("price").isNotNull() & F.col("departure_date").isNotNull())
    per_day = priced.groupBy("departure_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        total_2(money("price")).alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )
    return per_day.select(
        "departure_date", "bookings", "revenue", ratio_6("revenue", "bookings").alias("avg_price"), "customers"
    )


def departures_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch, then recompute the totals of every day it touched.

    A touched day is the departure day of a batch key before or after the
    batch; days left without bookings lose their row. Only those days' months
    are read again, so a batch costs in proportion to the days it moves
    bookings between.
    """
    version, day = batch_id + 1, date_key("departure_date")
    days = merge_batch(store, batch, batch_id)
    read = lambda **limits: store.read(CURRENT_FLIGHTS, schemas.FLIGHT_BOOKINGS, before=version + 1, **limits)
    if days is None:
        totals = daily_totals(read())
    else:
        fresh = daily_totals(read(parts={d // 100 for d in days}).where(day.isin(days)))
        totals = store.read(DAILY_DEPARTURES, DAILY_DEPARTURES_SCHEMA, before=version).where(~day.isin(days)).unionByName(fresh)
    store.write(DAILY_DEPARTURES, totals, version=version)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_merge_flights(
    spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None, by_name: bool = True
) -> DataFrame:
    """Consume delivered flight rows into the current source table; returns it when caught up."""
    store = TableStore(spark, root)
    query = _run(
        delivered_rows(spark, landing, "flight_bookings", max_files_per_trigger, by_name),
        lambda b, i: merge_batch(store, b, i),
        f"{root}/_checkpoints/{CURRENT_FLIGHTS}",
    )
    query.awaitTermination()
    return store.read(CURRENT_FLIGHTS, schemas.FLIGHT_BOOKINGS)


def stream_daily_departures(
    spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None, by_name: bool = True
) -> DataFrame:
    """Consume delivered flight rows into per-departure-day totals; returns them when caught up."""
    store = TableStore(spark, root)
    query = _run(
        delivered_rows(spark, landing, "flight_bookings", max_files_per_trigger, by_name),
        lambda b, i: departures_batch(store, b, i),
        f"{root}/_checkpoints/{DAILY_DEPARTURES}",
    )
    query.awaitTermination()
    return store.read(DAILY_DEPARTURES, DAILY_DEPARTURES_SCHEMA)


def stream_land_stays(
    spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None, by_name: bool = True
) -> DataFrame:
    """Append delivered hotel rows, unchanged, to a staging folder split by extract date."""
    target = f"{root}/hotel_bookings"
    query = (
        delivered_rows(spark, landing, "hotel_bookings", max_files_per_trigger, by_name)
        .writeStream.format("parquet")
        .partitionBy("extract_date")
        .option("checkpointLocation", f"{root}/_checkpoints/hotel_bookings")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return read_landed_stays(spark, root)


def read_landed_stays(spark: SparkSession, root: str) -> DataFrame:
    """The landed stays, read through the sink's commit log (only committed files)."""
    df = spark.read.schema(schemas.HOTEL_BOOKINGS).parquet(f"{root}/hotel_bookings")
    return df.select(*schemas.HOTEL_BOOKINGS.fieldNames())
