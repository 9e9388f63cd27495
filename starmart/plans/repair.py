"""Mend facts that the daily loads left behind the source.

A daily load takes bookings that travel after the latest loaded day. Bookings
that arrive late, or are corrected after their day was loaded, are passed over
by it. The repair compares each stored fact with the one a full load of the
merged source gives, and replaces only the rows that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions import long_key, short_key
from starmart.operators import facts
from starmart.operators.dimensions import Calendar
from starmart.operators.joins import lookup
from starmart.plans.jobs import WarehouseRun, last_finished
from starmart.plans.warehouse import MONTH_OF, Warehouse

PRICE_OF = {"fct_flight_bookings": "ticket_price", "fct_hotel_bookings": "total_price"}
SUMMARY_OF = {"fct_flight_bookings": "fct_daily_flights_summary", "fct_hotel_bookings": "fct_daily_hotels_summary"}


def fact_differences(stored: DataFrame, right: DataFrame, name: str) -> DataFrame:
    """Keys whose stored row is ``missing``, ``extra`` or ``outdated``.

    ``right`` is the full fact with ``customer_id`` in place of
    ``customer_sk``. A row is outdated if any column but the customer differs;
    two NULLs are equal. Returns the key as ``short_key`` gives it, day and price
    of the stored row as ``stored``, and the other columns of the right row as
    ``right``. Both sides are shuffled once on the key. Of a stored row's other
    columns only a hash of 64 bits takes part, so an outdated row passes for
    right once in 10^19.
    """
    contract, (key,) = schemas.CONTRACTS[name]
    rest = [c for c in contract.fieldNames() if c not in (key, "customer_sk")]
    short = short_key(F.col(key)) if isinstance(contract[key].dataType, T.StringType) else F.col(key)

    def digest(side: str = "") -> Column:
        # A hash passes over NULLs, so it also takes which columns are NULL.
        columns = [F.col(side + c) for c in rest]
        return F.xxhash64(*[c.isNull() for c in columns], *columns)

    old = stored.select(short.alias(key), F.struct(MONTH_OF[name], PRICE_OF[name]).alias("stored"), digest().alias("digest"))
    new = right.select(short.alias(key), F.struct("customer_id", *[F.col(c).cast(contract[c].dataType).alias(c) for c in rest]).alias("right"))
    status = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("right").isNull(), "extra")
        .when(F.col("digest") != digest("right."), "outdated")
    )
    return old.join(new, key, "full_outer").select(key, status.alias("status"), "stored", "right").where("status is not null")


def repair_fact(wh: Warehouse, name: str, calendar: Calendar) -> DataFrame:
    """Repair one stored fact and its summary; one row for each key that needed it.

    Right rows refer to the customer's current version, as those of a daily
    load do. All other rows stay as stored, with the version they were loaded
    with, so customers are looked up for repaired rows alone. Only months that
    hold a repaired row are written, and only their days are summed up again.
    """
    contract, (key,) = schemas.CONTRACTS[name]
    whole = long_key(F.col(key)) if isinstance(contract[key].dataType, T.StringType) else F.col(key)
    run = WarehouseRun(wh, None, last_finished(wh), first=False, run_tests=False)
    found, rows = wh.stage(f"{name}_repair", fact_differences(wh.read(name), run.full_fact(name, calendar, versions=False), name))
    found = found.withColumn(key, whole)
    if rows:
        current = facts.current_versions(wh.read("dim_customers"))
        right = lookup(found.where("right is not null").select(key, "right.*"), current, "customer_id")
        delta, new = wh.stage(f"{name}_repair_delta", right.select(*contract.fieldNames()))
        leaving = found.where("stored is not null").select(key)
        wh.upsert(name, delta, new, run.parents(name), leaving, leaving.count(), only_gone=True)
    run.summary(SUMMARY_OF[name], calendar)
    date, price = MONTH_OF[name], PRICE_OF[name]
    return found.select(
        F.lit(name).alias("fact"), F.col(key).cast("string").alias("fact_key"), "status",
        F.col(f"stored.{date}").alias("stored_date_key"), F.col(f"right.{date}").alias("right_date_key"),
        F.col(f"stored.{price}").alias("stored_price"), F.col(f"right.{price}").alias("right_price"),
    )


def warehouse_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair both facts of a stored warehouse from its merged sources, and bring both summaries up to date.

    Returns what was repaired. If it is stopped midway the tables stay
    readable, and another call repairs what is left; a second call finds
    nothing.
    """
    wh = Warehouse(spark, root)
    calendar = Calendar.from_table(wh.read("dim_date"))
    flights, stays = (repair_fact(wh, name, calendar) for name in MONTH_OF)
    return flights.union(stays)
