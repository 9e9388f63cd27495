"""Facts stored by month: what an upsert writes, stopped and refused runs, summaries, rollback and repair."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from starmart import schemas
from starmart.operators import summaries
from starmart.operators.contracts import ContractViolation, require_primary_key
from starmart.operators.dimensions import Calendar
from starmart.plans import history, jobs, repair
from starmart.plans.build import FullBuild, snapshot_dates
from starmart.plans.loads import ROLLBACK_RUN_DATE
from starmart.plans.warehouse import Warehouse
from starmart.sources import landing, merge
from starmart.sources.scan import SourceFolder


def stays(spark, *rows):
    """A made-up hotel fact of (trip, check-in day, price)."""
    return spark.createDataFrame([(trip, None, day, None, None, decimal.Decimal(price), None) for trip, day, price in rows], schemas.FCT_HOTEL_BOOKINGS)


def held(wh):
    return sorted((r.trip_id, r.check_in_date_key, int(r.total_price)) for r in wh.read("fct_hotel_bookings").collect())


def folders(wh):
    return wh.final.record("fct_hotel_bookings")["folders"]


def test_an_upsert_writes_only_the_months_it_touches(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.publish("fct_hotel_bookings", stays(spark, (1, 20240105, 10), (2, 20240220, 20), (3, 20240301, 30), (4, None, 40), (5, 20240430, 50)))
    before = folders(wh)
    assert set(before) == {"0", "202401", "202402", "202403", "202404"}
    # Trip 2 moves from February to May, and trip 6 is new in March.
    assert wh.upsert("fct_hotel_bookings", stays(spark, (2, 20240501, 21), (6, 20240302, 60)), 2) == 6
    after = folders(wh)
    assert held(wh) == [(1, 20240105, 10), (2, 20240501, 21), (3, 20240301, 30), (4, None, 40), (5, 20240430, 50), (6, 20240302, 60)]
    assert {month for month in after if after[month] != before.get(month)} == {"202403", "202405"} and "202402" not in after
    written = [f for f in os.listdir(f"{scratch}/final/fct_hotel_bookings/v000002") if f.startswith("_part=")]
    assert len(written) == 2
    assert wh.days_touched("fct_hotel_bookings", 1) == {20240220, 20240501, 20240302}
    assert wh.upsert("fct_hotel_bookings", stays(spark), 0) == 6 and wh.version("fct_hotel_bookings") == 2


def test_rows_without_a_date_can_be_dated_and_keys_removed(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.publish("fct_hotel_bookings", stays(spark, (1, None, 10), (2, 20240220, 20)))
    gone = spark.createDataFrame([(2,), (9,)], "trip_id long")
    assert wh.upsert("fct_hotel_bookings", stays(spark, (1, 20240110, 10)), 1, gone=gone, gone_rows=2) == 1
    assert held(wh) == [(1, 20240110, 10)] and set(folders(wh)) == {"202401"}
    assert wh.upsert("fct_hotel_bookings", stays(spark), 0, gone=gone.selectExpr("1L AS trip_id").limit(1), gone_rows=1) == 0
    assert held(wh) == [] and wh.read("fct_hotel_bookings").schema == schemas.FCT_HOTEL_BOOKINGS


def test_refused_and_stopped_upserts_leave_the_old_version(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    wh.publish("fct_hotel_bookings", stays(spark, (1, 20240105, 10), (2, 20240220, 20)))
    with pytest.raises(ContractViolation):
        wh.upsert("fct_hotel_bookings", stays(spark, (1, 20240106, 11), (1, 20240107, 12)), 2)
    monkeypatch.setattr(wh, "_check", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        wh.upsert("fct_hotel_bookings", stays(spark, (1, 20240106, 11)), 1)
    assert held(wh) == [(1, 20240105, 10), (2, 20240220, 20)]
    assert Warehouse(spark, scratch).upsert("fct_hotel_bookings", stays(spark, (1, 20240106, 11)), 1) == 2
    assert held(wh) == [(1, 20240106, 11), (2, 20240220, 20)]


@pytest.fixture(scope="module")
def replayed(spark, small, tmp_path_factory):
    """A warehouse whose facts and summaries were loaded run by run, and its summaries after every run."""
    src, wh, last, shown = SourceFolder(spark, small), Warehouse(spark, str(tmp_path_factory.mktemp("replayed"))), None, []
    models = {"dim_date", "dim_customers", *repair.SUMMARY_OF, *repair.SUMMARY_OF.values()}
    for date in snapshot_dates(src.table("customer_snapshots")):
        jobs.WarehouseRun(wh, src, date, first=last is None, run_tests=False, since=last).run(models=models, land=False)
        shown.append(whole_summaries(wh))
        last = date
    jobs.record_finished(wh, last)
    return wh, shown


def whole_summaries(wh):
    """Both summaries as stored, and computed from the whole facts."""
    calendar, out = Calendar.from_table(wh.read("dim_date")), []
    for fact, summary in repair.SUMMARY_OF.items():
        build = getattr(summaries, summary)
        out.append(([tuple(r) for r in wh.read(summary).collect()], [tuple(r) for r in build(wh.read(fact), calendar).collect()]))
    return out


def test_summaries_kept_by_day_equal_whole_ones_after_every_run(replayed):
    wh, shown = replayed
    assert len(shown) == 8
    for run in shown:
        for stored, whole in run:
            assert diff(stored, whole) == "" and stored == sorted(stored)
    assert 1 < wh.version("fct_daily_flights_summary") < 8  # not written where no day was touched


def test_differences_of_a_fact_carry_few_stored_columns_and_no_versions(spark):
    columns = "check_in_date_key int, check_out_date_key int, hotel_id bigint, total_price decimal(12,2), breakfast_included boolean"
    rows = lambda customer, *found: spark.createDataFrame([(r[0], None, *r[1:]) for r in found], f"trip_id bigint, {customer}, {columns}")
    # Made-up stays: 2 has a NULL in another column, 3 another price, 4 and 5 are on one side alone.
    stay = lambda i, first=20240101, last=20240102, price=10: (i, first, last, 7, decimal.Decimal(price), True)
    stored = rows("customer_sk string", stay(1), stay(2, None), stay(3), stay(4), stay(6, None, None))
    right = rows("customer_id bigint", stay(1), stay(2, 20240102, None), stay(3, price=11), stay(5), stay(6, None, None))
    found = repair.fact_differences(stored, right, "fct_hotel_bookings")
    assert {r.trip_id: r.status for r in found.collect()} == {2: "outdated", 3: "outdated", 4: "extra", 5: "missing"}
    assert found.schema["stored"].dataType.fieldNames() == ["check_in_date_key", "total_price"]
    assert "customer_id" in found.schema["right"].dataType.fieldNames()


def test_repair_mends_what_the_loads_passed_over(spark, replayed):
    wh, _ = replayed
    before = {r.booking_sk: r for r in wh.read("fct_flight_bookings").collect()}
    right = {r.booking_sk: r for r in jobs.WarehouseRun(wh, None, dt.date(2024, 4, 8), first=False).full_fact(
        "fct_flight_bookings", Calendar.from_table(wh.read("dim_date"))).collect()}
    plain = lambda row: tuple(v for k, v in row.asDict().items() if k != "customer_sk")
    expected = {k: "missing" if k not in before else "extra" if k not in right else "outdated"
                for k in before | right if k not in before or k not in right or plain(before[k]) != plain(right[k])}
    found = {r.fact_key: r.status for r in repair.warehouse_repair(spark, wh.root).collect() if r.fact == "fct_flight_bookings"}
    assert found == expected and {"missing", "outdated"} <= set(found.values())
    after = {r.booking_sk: r for r in wh.read("fct_flight_bookings").collect()}
    assert after == {k: right[k] if k in expected else before[k] for k in right}
    assert repair.warehouse_repair(spark, wh.root).count() == 0
    for stored, whole in whole_summaries(wh):
        assert diff(stored, whole) == ""


def test_rollback_restores_a_run_and_later_dates_load_again(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    rows = lambda: {name: [tuple(r) for r in wh.read(name).collect()] for name in schemas.FINAL_TABLES}
    jobs.warehouse_refresh(spark, small, scratch, run_tests=False, run_date=dt.date(2024, 1, 1))
    jobs.warehouse_refresh(spark, small, scratch, run_tests=False, run_date=ROLLBACK_RUN_DATE)
    then = rows()
    later = dt.date(2024, 4, 8)
    jobs.warehouse_refresh(spark, small, scratch, run_tests=False, run_date=later)
    end = rows()
    assert diff(end["dim_customers"], then["dim_customers"])
    # Stopped midway: only one table is back. The next call finishes.
    wh.staging.write("rollback", spark.createDataFrame([(ROLLBACK_RUN_DATE,)], schemas.LAST_RUN))
    wh.final.restore("dim_customers", 2)
    jobs.finish_rollback(wh)
    assert jobs.last_finished(wh) == ROLLBACK_RUN_DATE
    assert landing.read_audit(wh.staging).where(F.col("run_date") == later).count() == 0
    versions = {name: wh.version(name) for name in schemas.FINAL_TABLES}
    assert all(diff(rows()[name], then[name]) == "" for name in then)
    jobs.warehouse_rollback(spark, scratch, ROLLBACK_RUN_DATE)
    assert versions == {name: wh.version(name) for name in schemas.FINAL_TABLES}
    jobs.warehouse_refresh(spark, small, scratch, run_tests=False, run_date=later)
    assert all(diff(rows()[name], end[name]) == "" for name in end)
    with pytest.raises(jobs.StepFailed):
        jobs.warehouse_rollback(spark, scratch, dt.date(2023, 1, 1))


def test_stored_rows_of_a_touched_month_are_not_shuffled(spark, scratch, monkeypatch):
    wh, dealt = Warehouse(spark, scratch), []
    wh.publish("fct_hotel_bookings", stays(spark, (1, 20240105, 10), (2, 20240106, 20), (3, 20240220, 30)))
    write = wh.final.write_parts
    monkeypatch.setattr(wh.final, "write_parts", lambda name, df, *rest, **more: dealt.extend(r.trip_id for r in df.collect()) or write(name, df, *rest, **more))
    wh.upsert("fct_hotel_bookings", stays(spark, (2, 20240107, 21)), 1)
    assert dealt == [2]
    assert held(wh) == [(1, 20240105, 10), (2, 20240107, 21), (3, 20240220, 30)]


def test_a_month_of_many_files_is_put_together_again(spark, scratch, monkeypatch):
    monkeypatch.setattr("starmart.sources.months.FILES_OF_A_MONTH", 1)
    wh = Warehouse(spark, scratch)
    wh.publish("fct_hotel_bookings", stays(spark, (1, 20240105, 10)))
    for trip in (2, 3):
        wh.upsert("fct_hotel_bookings", stays(spark, (trip, 20240106, 10)), 1)
    assert held(wh) == [(1, 20240105, 10), (2, 20240106, 10), (3, 20240106, 10)]
    assert len(wh.read("fct_hotel_bookings").inputFiles()) == 1


def test_a_restarted_run_does_not_merge_its_sources_again(spark, small, scratch):
    wh, src = Warehouse(spark, scratch), SourceFolder(spark, small)
    first, second = snapshot_dates(src.table("customer_snapshots"))[:2]
    versions = []
    for date, since in ((first, None), (first, None), (second, first), (second, first)):
        jobs.WarehouseRun(wh, src, date, first=since is None, since=since).merge_sources()
        versions.append(max(wh.staging.versions("flight_source")))
    assert versions == [1, 1, 2, 2]


def test_delivery_spans_give_the_current_rows_of_every_date(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, "a", day(1)), (1, "b", day(5)), (1, "b", day(5)), (1, "c", day(9)), (2, "d", day(5)), (2, "d", day(5)), (3, "e", day(9))]
    delivered = spark.createDataFrame(rows, "trip_id long, seat string, extract_date date")
    spans = merge.delivery_spans(delivered, ["trip_id"], day(9)).cache()
    assert spans.count() == 5
    for date in map(day, range(1, 11)):
        assert sorted(merge.current_on(spans, date).collect()) == sorted(merge.merge_source(delivered, ["trip_id"], date).collect())


def test_a_new_warehouse_merges_its_sources_once_for_all_run_dates(spark, small, scratch):
    src = SourceFolder(spark, small)
    dates = snapshot_dates(src.table("customer_snapshots"))
    wh, _ = history.replay_facts(spark, small, scratch, "fct_hotel_bookings")
    assert wh.staging.versions("flight_source") == wh.staging.versions("hotel_source") == [1]
    # After a step back the later dates are merged again, whatever was merged ahead of them.
    for since, date in zip(dates[2:4], dates[3:5]):
        run = jobs.WarehouseRun(wh, src, date, first=False, since=since)
        run.merge_sources()
        for name, keys in (("flight", schemas.FLIGHT_KEY), ("hotel", schemas.HOTEL_KEY)):
            right = merge.merge_source(src.table(f"{name}_bookings"), keys, date)
            assert diff([tuple(r) for r in run.source(f"{name}_source").collect()], [tuple(r) for r in right.collect()]) == ""


def test_a_key_is_refused_if_it_repeats_or_is_empty(spark):
    for keys in ([("a",), ("b",), ("a",)], [("a",), (None,)]):
        with pytest.raises(ContractViolation):
            require_primary_key(spark.createDataFrame(keys, "k string"), ["k"], "made_up")
    require_primary_key(spark.createDataFrame([("a",), ("b",)], "k string"), ["k"], "made_up")


def test_a_full_build_keeps_its_facts_in_one_piece(spark, small):
    build = FullBuild(spark, small)
    assert build.published("fct_hotel_bookings").count() == build.stg_stays.count()
    assert set(build.warehouse.final.record("fct_hotel_bookings")["folders"]) == {""}
