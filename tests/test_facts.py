"""Facts, watermark and summaries on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import dimensions, facts, summaries
from starmart.operators.upsert import upsert_delete_insert
from starmart.plans import warehouse

STG_FLIGHTS = "trip_id bigint, flight_number string, seat_number string, customer_id bigint, airline_id bigint, aircraft_id string, airport_src bigint, airport_dst bigint, departure_time string, departure_date date, flight_duration string, travel_class string, price decimal(12,2)"
STG_STAYS = "trip_id bigint, customer_id bigint, hotel_id bigint, check_in_date date, check_out_date date, price decimal(12,2), breakfast_included boolean"


def flight(trip, seat, customer, day, price):
    return (trip, "XA1", seat, customer, 7, "A32", 1, 2, "06:30:00", day, "2h", "Economy", price)


def calendar_for(spark, flights, stays):
    return dimensions.build_calendar(spark, flights, stays)


def test_summary_of_one_day(spark):
    day = dt.date(2024, 5, 5)
    flights = spark.createDataFrame(
        [
            flight(1, "1A", 1, day, Decimal("100")),
            flight(1, "1B", 1, day, Decimal("100")),
            flight(2, "1A", None, day, Decimal("101")),
        ],
        STG_FLIGHTS,
    )
    stays = spark.createDataFrame([], STG_STAYS)
    customers = spark.createDataFrame([(1, "sk1")], "customer_id bigint, customer_sk string")
    cal = calendar_for(spark, flights, stays)
    fact = facts.fct_flight_bookings(flights, customers, cal)
    row = summaries.fct_daily_flights_summary(fact, cal).first()
    assert (row.date_key, row.total_bookings, row.total_revenue, row.avg_ticket_price, row.unique_customers) == (
        20240505, 3, Decimal("301.00"), Decimal("100.333333"), 1
    )


def test_unknown_customer_kept_and_null_date_gets_null_key(spark):
    flights = spark.createDataFrame(
        [flight(1, "1A", 99, dt.date(2024, 1, 1), Decimal("0")), flight(2, "1A", 1, None, Decimal("-5"))], STG_FLIGHTS
    )
    customers = spark.createDataFrame([(1, "sk1")], "customer_id bigint, customer_sk string")
    cal = calendar_for(spark, flights, spark.createDataFrame([], STG_STAYS))
    rows = sorted(facts.fct_flight_bookings(flights, customers, cal).collect(), key=lambda r: r.trip_id)
    assert (rows[0].customer_sk, rows[0].date_key, rows[0].ticket_price) == (None, 20240101, Decimal("0.00"))
    assert (rows[1].customer_sk, rows[1].date_key, rows[1].ticket_price) == ("sk1", None, Decimal("-5.00"))


def test_empty_calendar_spans_the_default_years(spark):
    empty_f = spark.createDataFrame([], STG_FLIGHTS)
    cal = calendar_for(spark, empty_f, spark.createDataFrame([], STG_STAYS))
    assert (cal.first_day, cal.last_day, cal.table.count()) == (dt.date(2019, 1, 1), dt.date(2031, 12, 31), 4748)


def test_padding_is_365_days(spark):
    stays = spark.createDataFrame(
        [(1, 1, 1, dt.date(2024, 2, 28), dt.date(2024, 3, 3), Decimal("300"), True)], STG_STAYS
    )
    cal = calendar_for(spark, spark.createDataFrame([], STG_FLIGHTS), stays)
    assert (cal.first_day, cal.last_day, cal.table.count()) == (dt.date(2023, 2, 28), dt.date(2025, 3, 3), 735)


def test_watermark_is_strict_and_defaults_to_1900(spark):
    days = [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    flights = spark.createDataFrame([flight(i, "1A", 1, d, Decimal("1")) for i, d in enumerate(days)], STG_FLIGHTS)
    cal = calendar_for(spark, flights, spark.createDataFrame([], STG_STAYS))
    stored = spark.createDataFrame([(20240301,)], "date_key int")
    w = facts.watermark_value(stored, cal, "date_key")
    assert w == dt.date(2024, 3, 1)
    assert [r.trip_id for r in facts.after_watermark(flights, "departure_date", w).collect()] == [2]
    empty = spark.createDataFrame([], "date_key int")
    assert facts.watermark_value(empty, cal, "date_key") == facts.EMPTY_WATERMARK
    outside = spark.createDataFrame([(19000101,)], "date_key int")
    assert facts.watermark_value(outside, cal, "date_key") == facts.EMPTY_WATERMARK


def test_upsert_keeps_delta_repeats_and_aligns_columns(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    delta = spark.createDataFrame([("c", 2), ("d", 2), ("e", 3)], "v string, k bigint")
    got = sorted(map(tuple, upsert_delete_insert(target, delta, ["k"]).collect()), key=str)
    assert got == sorted([(1, "a"), (None, "n"), (2, "c"), (2, "d"), (3, "e")], key=str)


def test_stay_price_falls_on_check_in_day(spark):
    stays = spark.createDataFrame(
        [(1, 1, 5, dt.date(2024, 1, 10), dt.date(2024, 1, 13), Decimal("300"), None)], STG_STAYS
    )
    cal = calendar_for(spark, spark.createDataFrame([], STG_FLIGHTS), stays)
    customers = spark.createDataFrame([], "customer_id bigint, customer_sk string")
    fact = facts.fct_hotel_bookings(stays, customers, cal)
    rows = summaries.fct_daily_hotels_summary(fact, cal).collect()
    assert [(r.date_key, r.total_bookings, r.total_revenue) for r in rows] == [(20240110, 1, Decimal("300.00"))]


def test_skewed_lookup_splits_hot_keys(spark):
    from starmart.operators import joins

    facts_df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit(1)).otherwise(F.col("id")).alias("customer_id"), "id"
    )
    dim = spark.range(0, 3000).select(F.col("id").alias("customer_id"), F.concat(F.lit("sk"), F.col("id")).alias("customer_sk"))
    old = joins.BROADCAST_ROWS
    joins.BROADCAST_ROWS = 10
    try:
        out = joins.lookup(facts_df, dim, "customer_id", hot_key_rows=500)
        got = out.groupBy("customer_sk").count().filter("customer_sk = 'sk1'").first()["count"]
        assert out.count() == 3000 and got == 2000
    finally:
        joins.BROADCAST_ROWS = old


def test_average_price_over_time_weights_by_bookings(spark):
    summary = spark.createDataFrame(
        [
            (20240101, dt.date(2024, 1, 1), 1, Decimal("100.00")),
            (20240102, dt.date(2024, 1, 2), 3, Decimal("600.00")),
            (20240205, dt.date(2024, 2, 5), 2, Decimal("-3.00")),
        ],
        "date_key int, full_date date, total_bookings bigint, total_revenue decimal(38,2)",
    )
    monthly = {r.period: r.avg_ticket_price for r in summaries.avg_ticket_price_over_time(summary, "month").collect()}
    assert monthly == {dt.date(2024, 1, 1): Decimal("175.000000"), dt.date(2024, 2, 1): Decimal("-1.500000")}
    yearly = summaries.avg_ticket_price_over_time(summary, "year").first()
    assert (yearly.bookings, yearly.revenue, yearly.avg_ticket_price) == (6, Decimal("697.00"), Decimal("116.166667"))


def test_broadcast_merge_equals_shuffled_merge_in_any_order(spark):
    from starmart.sources.merge import upsert_latest

    d = dt.date
    current = spark.createDataFrame(
        [(1, "old", d(2024, 1, 1)), (2, "newer", d(2024, 3, 1)), (3, "same", d(2024, 2, 1))],
        "k bigint, v string, extract_date date",
    )
    # A made-up late batch: key 2 arrives with an older extract than the stored row.
    delta = spark.createDataFrame(
        [(1, "a", d(2024, 2, 1)), (2, "stale", d(2024, 2, 1)), (3, "same", d(2024, 2, 1)), (4, "new", d(2024, 2, 1)), (4, "new", d(2024, 2, 1))],
        "k bigint, v string, extract_date date",
    )
    shuffled = sorted(map(tuple, upsert_latest(current, delta, ["k"]).collect()))
    broadcast = sorted(map(tuple, upsert_latest(current, delta, ["k"], delta_rows=5).collect()))
    assert shuffled == broadcast == [
        (1, "a", d(2024, 2, 1)), (2, "newer", d(2024, 3, 1)), (3, "same", d(2024, 2, 1)), (4, "new", d(2024, 2, 1))
    ]


def test_hotel_nights_cover_check_in_to_day_before_check_out(spark):
    d = dt.date
    stays = spark.createDataFrame(
        [
            (1, 1, 5, d(2024, 1, 30), d(2024, 2, 2), Decimal("300"), True),
            (2, 1, 5, d(2024, 2, 1), d(2024, 2, 2), Decimal("100"), True),
            (3, 1, 5, d(2024, 2, 1), d(2024, 2, 1), Decimal("100"), True),
            (4, 1, 5, d(2024, 2, 3), d(2024, 2, 1), Decimal("100"), True),
            (5, 1, 5, None, d(2024, 2, 1), Decimal("100"), True),
            (6, 1, None, d(2024, 2, 1), d(2024, 2, 2), Decimal("100"), True),
        ],
        STG_STAYS,
    )
    got = sorted(map(tuple, summaries.hotel_nights_daily(stays).collect()), key=str)
    assert got == sorted(
        [(5, d(2024, 1, 30), 1), (5, d(2024, 1, 31), 1), (5, d(2024, 2, 1), 2), (None, d(2024, 2, 1), 1)], key=str
    )


def test_keys_of_a_fact_come_through_its_shuffle_unchanged(spark):
    """Made-up keys: the one that follows from the row, another digest, other text and none."""
    keys = [None, "other", "", "87a070c5c057b0aadfd469880395bd10", "21576c069a89703676a42b692150d532"]
    rows = [(key, 10, "XA1", "1A", customer) for key in keys for customer in keys]
    fact = spark.createDataFrame(rows, "booking_sk string, trip_id bigint, flight_number string, seat_number string, customer_sk string")
    slim = warehouse._slim(fact)
    assert warehouse._whole(slim).collect() == fact.collect()
    assert max(len(r.customer_sk or b"") for r in slim.collect()) == 16
