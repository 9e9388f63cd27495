"""Data-quality and contract jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import contracts, quality, staging
from starmart.plans.build import FullBuild
from starmart.plans.warehouse import FOREIGN_KEYS, Warehouse, quality_suite as run_suite
from starmart.session import fresh_folder
from starmart.sources.merge import merge_source
from starmart.sources.scan import SourceFolder

# Gender codes the customer source may hold.
ACCEPTED_GENDERS = ["M", "F"]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the columns the staged booking views declare not-null."""
    src = SourceFolder(spark, source_dir)
    flights = staging.stg_flight_bookings(src.table("flight_bookings"))
    stays = staging.stg_hotel_bookings(src.table("hotel_bookings"))
    f = quality.null_counts(flights, ["trip_id", "flight_number", "seat_number", "departure_date", "price"])
    h = quality.null_counts(stays, ["check_in_date", "check_out_date", "price"])
    return f.select(F.lit("stg_flight_bookings").alias("model"), "column_name", "failures").unionByName(
        h.select(F.lit("stg_hotel_bookings").alias("model"), "column_name", "failures")
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip ids the raw hotel booking data holds more than once."""
    return quality.check_unique(SourceFolder(spark, source_dir).table("hotel_bookings"), "trip_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer gender values outside M and F in the current customer source."""
    return quality.check_accepted_values(FullBuild(spark, source_dir).stg_customers, "customer_gender", ACCEPTED_GENDERS)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts of every reference of the current bookings (priced or not)."""
    b = FullBuild(spark, source_dir)
    flights = merge_source(b.table("flight_bookings"), schemas.FLIGHT_KEY)
    stays = merge_source(b.table("hotel_bookings"), schemas.HOTEL_KEY)
    customers = b.stg_customers
    checks = [
        ("flight_bookings", flights, "customer_id", customers, "customer_id"),
        ("flight_bookings", flights, "airline_id", b.table("airlines"), "airline_id"),
        ("flight_bookings", flights, "airport_src", b.table("airports"), "airport_id"),
        ("flight_bookings", flights, "airport_dst", b.table("airports"), "airport_id"),
        ("flight_bookings", flights, "aircraft_id", b.table("aircrafts"), "aircraft_id"),
        ("hotel_bookings", stays, "customer_id", customers, "customer_id"),
        ("hotel_bookings", stays, "hotel_id", b.table("hotel"), "hotel_id"),
    ]
    parts = [
        quality.check_relationships(child, column, parent, field).select(
            F.lit(name).alias("child"), F.lit(column).alias("column_name"), "orphans"
        )
        for name, child, column, parent, field in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite flight booking keys that are NULL or repeated in the raw landed data."""
    rows = SourceFolder(spark, source_dir).table("flight_bookings")
    return contracts.primary_key_violations(rows, schemas.FLIGHT_KEY)


def enforce_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key violations of both full-load facts against the build's dimensions."""
    b = FullBuild(spark, source_dir)
    dims = {
        "dim_date": b.calendar.table,
        "dim_customers": b.dim_customers,
        "dim_airports": b.dim_airports(),
        "dim_airlines": b.dim_airlines(),
        "dim_aircrafts": b.dim_aircrafts(),
        "dim_hotel": b.dim_hotel(),
    }
    parts = []
    for fact_name, fact in (("fct_flight_bookings", b.fct_flights), ("fct_hotel_bookings", b.fct_stays)):
        keys = [(col, dims[parent], field) for col, parent, field in FOREIGN_KEYS[fact_name]]
        parts.append(
            contracts.foreign_key_violations(fact, keys).select(F.lit(fact_name).alias("fact"), "column_name", "violations")
        )
    return parts[0].unionByName(parts[1])


def enforce_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the hotel fact from a model with another column order; the stored schema as rows."""
    b = FullBuild(spark, source_dir)
    produced = b.fct_stays.select(
        "trip_id", "customer_sk", "hotel_id", "check_in_date_key", "check_out_date_key", "total_price", "breakfast_included"
    )
    wh = Warehouse(spark, fresh_folder(spark, "contract"))
    wh.publish("fct_hotel_bookings", produced)
    return contracts.schema_rows(spark, wh.stored_schema("fct_hotel_bookings"))


def check_schema_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the stored flight fact's columns and a reshaped delta's."""
    wh = Warehouse(spark, fresh_folder(spark, "schema-change"))
    wh.publish("fct_flight_bookings", FullBuild(spark, source_dir).fct_flights)
    delta = (
        wh.read("fct_flight_bookings").drop("flight_duration")
        .withColumn("booking_channel", F.lit(None).cast("string"))
        .withColumn("ticket_price", F.col("ticket_price").cast("double"))
    )
    changes = contracts.schema_changes(wh.stored_schema("fct_flight_bookings"), delta.schema)
    return spark.createDataFrame(changes, "column_name string, change string, stored_type string, delta_type string")


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 57 declared data tests over a full warehouse build, one row per test."""
    b = FullBuild(spark, source_dir)
    tables = {
        "stg_aircrafts": b.stg_aircrafts(),
        "stg_airlines": b.stg_airlines(),
        "stg_airports": b.stg_airports(),
        "stg_customers": b.stg_customers,
        "stg_hotel": b.stg_hotel(),
        "stg_flight_bookings": b.stg_flights,
        "stg_hotel_bookings": b.stg_stays,
        "dim_aircrafts": b.dim_aircrafts(),
        "dim_airlines": b.dim_airlines(),
        "dim_airports": b.dim_airports(),
        "dim_hotel": b.dim_hotel(),
        "dim_date": b.calendar.table,
        "dim_customers": b.dim_customers,
        "fct_flight_bookings": b.fct_flights,
        "fct_hotel_bookings": b.fct_stays,
        "fct_daily_flights_summary": b.flights_summary(),
        "fct_daily_hotels_summary": b.hotels_summary(),
    }
    wh = Warehouse(spark, fresh_folder(spark, "quality"))
    wh.store_results("quality_results", run_suite(tables))
    return wh.final.read("quality_results")

