"""Column expressions: hash keys, calendar parts and money rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import booking_sk, customer_sk, date_key, day_name, is_weekend, long_key, month_name, round_score, short_key

CUSTOMER = "customer_id bigint, customer_first_name string, customer_family_name string, customer_gender string, customer_birth_date date, customer_country string, customer_phone_number bigint"


def test_customer_hash_matches_known_digests(spark):
    # Made-up customers for the test.
    rows = [
        (1, "Ana", "Lim", "F", dt.date(1990, 1, 2), "ID", 628111),
        (1, "Ana", "Lim", "F", dt.date(1990, 1, 2), "SG", 628111),
        (2, "Bo", None, None, None, None, None),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, CUSTOMER).select(customer_sk()).collect()]
    assert got == [
        "21576c069a89703676a42b692150d532",
        "83fdf16631466ba022bc71d26231eb2d",
        "6bfe2a69bad1878fea1cff52e1073bc5",
    ]


def test_null_and_empty_text_give_the_same_customer_hash(spark):
    rows = [(2, "Bo", None, None, None, None, None), (2, "Bo", "", "", None, "", None)]
    a, b = [r[0] for r in spark.createDataFrame(rows, CUSTOMER).select(customer_sk()).collect()]
    assert a == b


def test_booking_key_and_null_part(spark):
    df = spark.createDataFrame([(10, "XA1", "1A"), (10, "XA1", None)], "trip_id bigint, flight_number string, seat_number string")
    got = [r[0] for r in df.select(booking_sk()).collect()]
    assert got == ["87a070c5c057b0aadfd469880395bd10", None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 5),), (dt.date(2024, 5, 3),), (dt.date(2024, 9, 11),)], "d date")
    rows = df.select(date_key("d"), month_name("d"), day_name("d"), is_weekend("d")).collect()
    assert tuple(rows[0]) == (20240505, "May      ", "Sunday   ", True)
    assert tuple(rows[1]) == (20240503, "May      ", "Friday   ", False)
    assert tuple(rows[2]) == (20240911, "September", "Wednesday", False)


def test_score_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(8.25,), (8.125,), (7.375,), (8.35,), (None,), (10.0,)], "s double")
    got = [r[0] for r in df.select(round_score("s")).collect()]
    assert got == [Decimal("8.3"), Decimal("8.1"), Decimal("7.4"), Decimal("8.4"), None, Decimal("10.0")]


def test_score_overflow_fails_the_job(spark):
    df = spark.createDataFrame([(99.95,)], "s double")
    with pytest.raises(Exception, match="out of range"):
        df.select(round_score("s")).collect()


def test_lowercase_hex_md5_is_spark_md5(spark):
    assert spark.range(1).select(F.md5(F.lit("x"))).first()[0] == "9dd4e461268c8034f5c8564e155c67a6"


def test_duration_forms(spark):
    from starmart.functions import duration_minutes

    texts = ["8h 50m", "2 hours 55 minutes", "14:10", "245 min", "10 jam 10 menit", "1 hour 5 minutes",
             " 2H ", "45m", "02:05", "", None, "abc", "2h 61x", "3 days", "2h35m"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(duration_minutes("t")).collect()]
    assert got == [530, 175, 850, 245, 610, 65, 120, 45, 125, None, None, None, None, None, 155]


def test_short_keys_are_shorter_and_give_every_key_back(spark):
    digest = "87a070c5c057b0aadfd469880395bd10"
    texts = [digest, digest.upper(), digest[:31], digest[:16], digest * 2, "", "sk-1", "é" * 8, "x" * 15, "\0" + "x" * 15, "87" * 7 + "8", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", short_key(F.col("t")).alias("s")).select("t", "s", long_key(F.col("s")).alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert len(rows[0].s) == 16 and len({r.s and bytes(r.s) for r in rows[:-1]}) == len(texts) - 1
