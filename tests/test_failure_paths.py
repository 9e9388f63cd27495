"""What happens when stored files, parents or tables are not as they should be. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import contracts, joins
from starmart.plans import jobs, loads
from starmart.plans.warehouse import Warehouse, quality_suite
from starmart.sources.scan import SchemaMismatch, read_parquet


def hotel_fact(spark, rows):
    return spark.createDataFrame([(trip, None, None, None, hotel, None, None) for trip, hotel in rows], schemas.FCT_HOTEL_BOOKINGS)


def hotels(spark, ids):
    return spark.createDataFrame([(i, None, None, None, None, None) for i in ids], schemas.DIM_HOTEL)


def test_one_part_file_without_a_column_fails_the_read(spark, scratch):
    whole = spark.createDataFrame([(1, "Norway"), (2, None)], schemas.AIRPORT_COUNTRIES)
    path = f"{scratch}/parts of a table"
    whole.write.parquet(path)
    assert read_parquet(spark, path, schemas.AIRPORT_COUNTRIES).count() == 2
    whole.drop("country").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column country"):
        read_parquet(spark, path, schemas.AIRPORT_COUNTRIES)


def test_view_follows_rows_added_to_the_landed_data(spark, scratch):
    def deliver(trip):
        row = (trip, None, "F1", None, None, None, None, None, None, None, None, "1A", 10, dt.date(2024, 1, 1))
        spark.createDataFrame([row], schemas.FLIGHT_BOOKINGS).write.mode("append").parquet(f"{scratch}/flight_bookings.parquet")

    deliver(1)
    assert loads.materialize_view(spark, scratch).count() == 1
    deliver(2)
    assert spark.table("stg_flight_bookings").count() == 2


def test_stored_files_that_left_the_contract_show(spark, scratch):
    wh = Warehouse(spark, scratch)
    fact = hotel_fact(spark, [(1, None)])
    wh.final.write("fct_hotel_bookings", fact.drop("total_price").withColumn("hotel_id", F.lit("x")))
    changes = contracts.schema_changes(wh.stored_schema("fct_hotel_bookings"), fact.schema)
    assert {c[:2] for c in changes} == {("total_price", "added"), ("hotel_id", "retyped")}
    with pytest.raises(contracts.ContractViolation):
        contracts.require_same_schema(wh.stored_schema("fct_hotel_bookings"), fact.schema, "fct_hotel_bookings")


def test_fact_is_refused_when_a_parent_of_stored_rows_is_gone(spark, scratch):
    wh, key = Warehouse(spark, scratch), [("hotel_id", "dim_hotel", "hotel_id")]
    wh.publish("dim_hotel", hotels(spark, [1, 2]))
    wh.publish("fct_hotel_bookings", hotel_fact(spark, [(10, 1), (11, 2)]), key)
    wh.publish("dim_hotel", hotels(spark, [2, 3]))
    delta = hotel_fact(spark, [(12, 3)])
    with pytest.raises(contracts.ContractViolation, match="hotel_id: 1"):
        wh.publish("fct_hotel_bookings", wh.read("fct_hotel_bookings").union(delta), key, delta=delta)
    assert {r.trip_id for r in wh.read("fct_hotel_bookings").collect()} == {10, 11}


def test_shuffled_lookup_keeps_rows_without_a_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    facts = spark.createDataFrame([(i, None if i % 2 else i % 6) for i in range(60)], "n int, k int")
    dim = spark.createDataFrame([(0, "a"), (2, "b"), (3, "c")], "k int, name string")
    expected = {(i, None if i % 2 else i % 6, None if i % 2 else {0: "a", 2: "b"}.get(i % 6)) for i in range(60)}
    for hot in (5, 1000):
        got = joins.lookup(facts, dim, "k", hot_key_rows=hot).select("n", "k", "name").collect()
        assert len(got) == 60 and set(map(tuple, got)) == expected


def test_data_tests_that_cannot_run_are_reported(spark):
    out = {(r.model, r.column_name, r.check): r.failures for r in quality_suite({"dim_hotel": hotels(spark, [1, 1, None])}).collect()}
    assert len(out) == 57
    assert out["dim_hotel", "hotel_id", "unique"] == out["dim_hotel", "hotel_id", "not_null"] == 1
    assert sum(failures is None for failures in out.values()) == 55


def test_refused_models_stop_their_dependants_only(spark, small, scratch):
    source, root = os.path.join(scratch, "source"), os.path.join(scratch, "warehouse")
    os.mkdir(source)
    for name in os.listdir(small):
        if name != "hotel.parquet":
            os.symlink(os.path.join(small, name), os.path.join(source, name))
    # A made-up hotel table that holds a key twice.
    spark.createDataFrame([(1, None, None, None, None, 5.0)] * 2, schemas.HOTEL).write.parquet(f"{source}/hotel.parquet")
    status = {r.table_name: r.status for r in jobs.warehouse_build(spark, source, root, run_tests=False).collect()}
    assert status.pop("dim_hotel") == "failed"
    assert {name for name, s in status.items() if s != "built"} == {"fct_hotel_bookings", "fct_daily_hotels_summary"}
    assert status["fct_hotel_bookings"] == status["fct_daily_hotels_summary"] == "skipped"


def flight(trip, delivered, departs, price=10):
    """A made-up delivered flight row."""
    return (trip, None, "F1", None, None, None, None, None, departs, None, None, "1A", price, delivered)


def test_tests_of_a_missing_table_are_errors(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.publish("dim_hotel", hotels(spark, [1, 2]))
    jobs.record_finished(wh, dt.date(2024, 1, 1))
    out = {(r.model, r.column_name, r.check): r.status for r in jobs.warehouse_test(spark, scratch).collect()}
    assert len(out) == 57 and out.pop(("dim_hotel", "hotel_id", "unique")) == out.pop(("dim_hotel", "hotel_id", "not_null")) == "pass"
    assert set(out.values()) == {"error"}


def test_late_rows_count_the_runs_own_extract(spark, scratch):
    day = dt.date(2024, 1, 15)
    wh, run_days = Warehouse(spark, scratch), [day - dt.timedelta(3), day]
    rows = [flight(i, run_days[i % 2], dt.date(2024, 1, 10 + i)) for i in range(6)] + [flight(9, day, None), flight(10, day, day, None)]
    wh.staging.write("flight_source", spark.createDataFrame(rows, schemas.FLIGHT_BOOKINGS))
    run = jobs.WarehouseRun(wh, None, day, first=False, since=dt.date(2024, 1, 1))
    late = run._late_rows(True, "departure_date", dt.date(2024, 1, 13))
    assert late == {"delivered": 4, "loaded": 2, "skipped": 3, "skipped_on_watermark_day": 1}


def test_full_build_takes_extracts_after_the_last_snapshot(spark, small, scratch):
    source = os.path.join(scratch, "source")
    os.mkdir(source)
    for name in os.listdir(small):
        if name != "flight_bookings.parquet":
            os.symlink(os.path.join(small, name), os.path.join(source, name))
    rows = [flight(trip, dt.date(2024, extracted, 1), dt.date(2024, 6, 1)) for trip, extracted in ((1, 1), (2, 5), (1, 6))]
    spark.createDataFrame(rows, schemas.FLIGHT_BOOKINGS).write.parquet(f"{source}/flight_bookings.parquet")
    built = {r.table_name: r.row_count for r in jobs.warehouse_build(spark, source, os.path.join(scratch, "warehouse"), run_tests=False).collect()}
    assert built["stg_flight_bookings"] == built["fct_flight_bookings"] == 2
