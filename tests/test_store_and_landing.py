"""Versioned publishing, contracts, landing with audit rows and load markers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import contracts, quality
from starmart.plans.warehouse import Warehouse
from starmart.sources import landing
from starmart.sources.scan import SchemaMismatch, SourceFolder, read_parquet
from starmart.sources.store import TableStore


def test_refused_write_leaves_previous_version_readable(spark, scratch):
    wh = Warehouse(spark, scratch)
    good = spark.createDataFrame([("A1", "n", "i", "c")], schemas.DIM_AIRCRAFTS)
    assert wh.publish("dim_aircrafts", good) == 1
    repeated = spark.createDataFrame([("A1", "n", "i", "c"), ("A1", "m", "i", "c")], schemas.DIM_AIRCRAFTS)
    with pytest.raises(contracts.ContractViolation):
        wh.publish("dim_aircrafts", repeated)
    null_key = spark.createDataFrame([(None, "n", "i", "c")], schemas.DIM_AIRCRAFTS)
    with pytest.raises(contracts.ContractViolation):
        wh.publish("dim_aircrafts", null_key)
    assert [tuple(r) for r in wh.read("dim_aircrafts").collect()] == [("A1", "n", "i", "c")]


def test_contract_aligns_by_name_and_rejects_mismatches(spark):
    df = spark.createDataFrame([("i", "c", "n", "A1")], "aircraft_iata string, aircraft_icao string, aircraft_name string, aircraft_id string")
    assert contracts.enforce_contract(df, schemas.DIM_AIRCRAFTS).columns == schemas.DIM_AIRCRAFTS.fieldNames()
    with pytest.raises(contracts.ContractViolation, match="missing column aircraft_icao"):
        contracts.enforce_contract(df.drop("aircraft_icao"), schemas.DIM_AIRCRAFTS)
    with pytest.raises(contracts.ContractViolation, match="extra column x"):
        contracts.enforce_contract(df.withColumn("x", F.lit(1)), schemas.DIM_AIRCRAFTS)
    with pytest.raises(contracts.ContractViolation, match="aircraft_id is int"):
        contracts.enforce_contract(df.withColumn("aircraft_id", F.lit(1)), schemas.DIM_AIRCRAFTS)


def test_schema_changes_ignore_order():
    stored = schemas.FCT_HOTEL_BOOKINGS
    assert contracts.schema_changes(stored, stored) == []
    import pyspark.sql.types as T

    reordered = T.StructType(list(reversed(stored.fields)))
    assert contracts.schema_changes(stored, reordered) == []


def test_explicit_versions_are_written_once(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.range(3)
    assert store.write("t", df, version=5) == 5
    assert store.write("t", spark.range(10), version=5) == 5
    assert store.read("t").count() == 3
    assert store.write("t", spark.range(4)) == 6
    assert store.read("t").count() == 4 and store.read("t", before=6).count() == 3


def test_declared_schema_mismatch_fails_the_read(spark, scratch):
    path = f"{scratch}/bad.parquet"
    spark.createDataFrame([(1, "x")], "trip_id string, other string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, path, schemas.HOTEL_BOOKINGS)


def test_pending_loads_ignore_repeated_and_unrequested_markers(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 15)
    requested = landing.requested_loads(spark, [d1, d2], ["hotel", "customers"])
    markers = spark.createDataFrame(
        [("hotel", d1), ("hotel", d1), ("flight_bookings", d2), ("Hotel", d2)], "table_name string, run_date date"
    )
    got = sorted(map(tuple, landing.pending_loads(requested, markers).collect()))
    assert got == [("customers", d1), ("customers", d2), ("hotel", d2)]


def test_land_run_audits_skips_marked_tables_and_lands_empty_extracts(spark, small, scratch):
    src = SourceFolder(spark, small)
    store = TableStore(spark, scratch)
    quiet_day = dt.date(2023, 6, 1)
    rows = landing.land_run(src, store, quiet_day)
    counts = {r.table_name: r.row_count for r in rows.collect()}
    assert counts["flight_bookings"] == 0 and counts["customers"] == 0
    assert counts["aircrafts"] == src.table("aircrafts").count()
    assert store.read("flight_bookings", schemas.FLIGHT_BOOKINGS).count() == 0
    again = landing.land_run(src, store, quiet_day)
    assert again.count() == 0
    assert landing.read_audit(store).count() == 7


def test_quality_checks_find_planted_faults(spark):
    df = spark.createDataFrame(
        [(1, "F"), (1, "M"), (2, None), (None, "Male"), (3, "")], "id bigint, gender string"
    )
    assert quality.check_not_null(df, "id").count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "id").collect()] == [(1, 2)]
    bad = sorted(map(tuple, quality.check_accepted_values(df, "gender", ["F"]).collect()))
    assert bad == [("", 1), ("M", 1), ("Male", 1)]
    parents = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert quality.check_relationships(df, "id", parents, "id").first()["orphans"] == 1
    pk = contracts.primary_key_violations(df, ["id"])
    assert sorted(map(tuple, pk.collect()), key=str) == sorted([(1, 2), (None, 1)], key=str)


def test_upsert_publish_checks_the_delta(spark, scratch):
    from starmart.operators.upsert import upsert_delete_insert

    wh = Warehouse(spark, scratch)
    wh.publish("dim_aircrafts", spark.createDataFrame([("A1", "n", "i", "c"), ("A2", "n", "i", "c")], schemas.DIM_AIRCRAFTS))
    stored = wh.read("dim_aircrafts")
    good = spark.createDataFrame([("A2", "m", "i", "c"), ("A3", "m", "i", "c")], schemas.DIM_AIRCRAFTS)
    assert wh.publish("dim_aircrafts", upsert_delete_insert(stored, good, ["aircraft_id"], 2), delta=good) == 3
    stored = wh.read("dim_aircrafts")
    repeated = spark.createDataFrame([("A3", "x", "i", "c"), ("A3", "y", "i", "c")], schemas.DIM_AIRCRAFTS)
    with pytest.raises(contracts.ContractViolation):
        wh.publish("dim_aircrafts", upsert_delete_insert(stored, repeated, ["aircraft_id"], 2), delta=repeated)
    assert sorted(r.aircraft_id for r in wh.read("dim_aircrafts").collect()) == ["A1", "A2", "A3"]


def test_foreign_key_check_counts_rows_of_removed_parents(spark, small):
    from starmart.plans.build import FullBuild

    b = FullBuild(spark, small)
    fact = b.fct_flights
    airlines = b.dim_airlines()
    kept = airlines.filter(F.col("airline_id") % 5 != 0)
    got = contracts.foreign_key_violations(fact, [("airline_id", kept, "airline_id")]).first()["violations"]
    expected = fact.filter(F.col("airline_id").isNotNull() & (F.col("airline_id") % 5 == 0)).count()
    assert got == expected > 0
    assert contracts.foreign_key_violations(fact, [("airline_id", airlines, "airline_id")]).first()["violations"] == 0
