"""The versioned customer dimension: hand-written histories and the replay laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import scd2
from starmart.plans.history import replay_customers
from starmart.sources.scan import SourceFolder

SNAP = "snapshot_date date, customer_id bigint, customer_first_name string, customer_family_name string, customer_gender string, customer_birth_date date, customer_country string, customer_phone_number bigint"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
BIRTH = dt.date(1990, 1, 2)


def apply_all(spark, rows):
    """Apply made-up snapshots run by run, as the daily job does."""
    snaps = spark.createDataFrame(rows, SNAP)
    dim = None
    for d in sorted({r[0] for r in rows}):
        snapshot = snaps.filter(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
        dim = scd2.dim_customers(snapshot, dim, scd2.as_of_midnight(d))
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    return dim


def versions(dim):
    return sorted(
        (r.customer_id, r.customer_country, r.effective_start, r.effective_end, r.is_current) for r in dim.collect()
    )


def test_a_b_a_ends_with_two_rows(spark):
    # Made-up customer moving from ID to SG and back.
    rows = [
        (D1, 1, "Ana", "Lim", "F", BIRTH, "ID", 628111),
        (D2, 1, "Ana", "Lim", "F", BIRTH, "SG", 628111),
        (D3, 1, "Ana", "Lim", "F", BIRTH, "ID", 628111),
    ]
    got = versions(apply_all(spark, rows))
    t2, t3 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    assert got == [(1, "ID", t3, scd2.OPEN_END, True), (1, "SG", t2, t3, False)]


def test_missing_customer_stays_current_and_null_to_empty_is_no_change(spark):
    rows = [
        (D1, 1, "Ana", "Lim", "F", BIRTH, "ID", 628111),
        (D1, 2, "Bo", None, None, None, None, None),
        (D2, 1, "Ana", "Lim", "F", BIRTH, "ID", 628111),
        (D3, 2, "Bo", "", "", None, "", None),
    ]
    got = versions(apply_all(spark, rows))
    t1 = dt.datetime(2024, 1, 1)
    assert got == [(1, "ID", t1, scd2.OPEN_END, True), (2, None, t1, scd2.OPEN_END, True)]


def test_changed_customers_alone_give_the_same_delta(spark):
    # Made-up customers: 1 moves, 2 stays, 3 is new, 4 is missing from the snapshot, one has no id.
    person = lambda i, country: (i, "Ana", "Lim", "F", BIRTH, country, 628111)
    frame = lambda *rows: spark.createDataFrame(rows, SNAP.split(", ", 1)[1])
    dim = scd2.scd2_initial_load(frame(person(1, "ID"), person(2, None), person(4, "ID"), person(None, "ID")), scd2.as_of_midnight(D1))
    snapshot = frame(person(1, "SG"), person(2, ""), person(3, "ID"), person(None, "SG"))
    ids = scd2.changed_ids(snapshot, dim)
    assert {r.customer_id for r in ids.collect()} == {1, 3, None}
    changed, old = (scd2.only_customers(rows, ids) for rows in (snapshot, dim))
    assert (changed.count(), old.count()) == (3, 2)
    whole, small = (versions(scd2.scd2_delta(*pair, scd2.as_of_midnight(D2)).where("customer_id is not null")) for pair in ((snapshot, dim), (changed, old)))
    assert small == whole and len(small) == 3
    unnamed = scd2.scd2_delta(changed, old, scd2.as_of_midnight(D2)).where("customer_id is null").collect()
    assert [(r.customer_country, r.is_current) for r in unnamed] == [("SG", True)]


def test_reapplying_a_snapshot_changes_nothing(spark):
    rows = [
        (D1, 1, "Ana", "Lim", "F", BIRTH, "ID", 628111),
        (D2, 1, "Ana", "Lim", "F", BIRTH, "SG", 628111),
    ]
    dim = apply_all(spark, rows)
    again = scd2.dim_customers(
        spark.createDataFrame([rows[1][1:]], SNAP.split(", ", 1)[1]), dim, scd2.as_of_midnight(D3)
    )
    assert versions(again) == versions(dim)


def test_repeated_id_is_refused(spark):
    snapshot = spark.createDataFrame(
        [(1, "Ana", "Lim", "F", BIRTH, "ID", 1), (1, "Ana", "Lim", "F", BIRTH, "SG", 1)], SNAP.split(", ", 1)[1]
    )
    with pytest.raises(scd2.SnapshotKeyError):
        scd2.require_unique_ids(snapshot)


def test_one_pass_history_equals_run_by_run_replay(spark, small, scratch):
    snaps = SourceFolder(spark, small).table("customer_snapshots")
    one_pass = scd2.scd2_history(snaps)
    replayed = replay_customers(spark, small, scratch).read("dim_customers")
    assert sorted(map(tuple, one_pass.collect())) == sorted(map(tuple, replayed.collect()))


def test_history_laws_hold_for_the_replay(spark, small):
    snaps = SourceFolder(spark, small).table("customer_snapshots")
    integrity = scd2.history_integrity(scd2.scd2_history(snaps))
    bad = integrity.filter((F.col("n_current") != 1) | F.col("overlapping")).count()
    assert bad == 0


def test_overlap_is_detected(spark):
    t = dt.datetime
    dim = spark.createDataFrame(
        [
            ("a", 1, t(2024, 1, 1), t(2024, 3, 1), False),
            ("b", 1, t(2024, 2, 1), scd2.OPEN_END, True),
            ("c", 2, t(2024, 1, 1), t(2024, 2, 1), False),
            ("d", 2, t(2024, 2, 1), scd2.OPEN_END, True),
        ],
        "customer_sk string, customer_id bigint, effective_start timestamp_ntz, effective_end timestamp_ntz, is_current boolean",
    )
    got = {r.customer_id: r.overlapping for r in scd2.history_integrity(dim).collect()}
    assert got == {1: True, 2: False}
