"""Every set-based query on a copy of the smallest tables with odd rows added.

The odd rows are made up for the test: exact copies within an extract, later
deliveries that lose their price, NULL dates, customers and hotels, stays
that check out before they check in, space variants of keys and case and
space variants of classes, zero and negative prices, scores on rounding edges and repeated load
markers.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from starmart import schemas
from starmart.sources.scan import SourceFolder
from test_reference_sql import SQL, query_function


@pytest.fixture(scope="module")
def odd(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    src = SourceFolder(spark, small)
    fb = src.table("flight_bookings")
    last = fb.agg(F.max("extract_date")).first()[0]
    fb_edited = (
        fb.withColumn("departure_date", F.when(F.col("trip_id") % 37 == 0, None).otherwise(F.col("departure_date")))
        .withColumn("customer_id", F.when(F.col("trip_id") % 41 == 0, None).otherwise(F.col("customer_id")))
        .withColumn(
            "travel_class",
            F.when(F.col("trip_id") % 5 == 0, F.concat(F.upper("travel_class"), F.lit(" "))).otherwise(F.col("travel_class")),
        )
        .withColumn(
            "price",
            F.when(F.col("trip_id") % 43 == 0, F.lit(0))
            .when(F.col("trip_id") % 47 == 0, F.lit(-5))
            .otherwise(F.col("price"))
            .cast("bigint"),
        )
    )
    # Made-up deliveries get extract dates of their own, so that rows equal in key
    # and extract date stay exact copies, as the tables promise.
    unpriced_later = (
        fb_edited.filter(F.col("trip_id") % 11 == 0)
        .dropDuplicates(schemas.FLIGHT_KEY)
        .withColumn("price", F.lit(None).cast("bigint"))
        .withColumn("extract_date", F.date_add(F.lit(last), 1))
    )
    spaced_seat = (
        fb_edited.filter(F.col("trip_id") % 13 == 0)
        .dropDuplicates(schemas.FLIGHT_KEY)
        .withColumn("seat_number", F.concat("seat_number", F.lit(" ")))
        .withColumn("extract_date", F.date_add(F.lit(last), 2))
    )
    fb_odd = (
        fb_edited.unionByName(fb_edited.filter(F.col("trip_id") % 7 == 0))
        .unionByName(unpriced_later)
        .unionByName(spaced_seat)
    )
    hb = src.table("hotel_bookings")
    hb_edited = (
        hb.withColumn("hotel_id", F.when(F.col("trip_id") % 17 == 0, None).otherwise(F.col("hotel_id")))
        .withColumn(
            "check_out_date",
            F.when(F.col("trip_id") % 19 == 0, F.date_sub("check_in_date", 2)).otherwise(F.col("check_out_date")),
        )
        .withColumn("check_in_date", F.when(F.col("trip_id") % 23 == 0, None).otherwise(F.col("check_in_date")))
    )
    hb_odd = hb_edited.unionByName(hb_edited.filter(F.col("trip_id") % 9 == 0))
    hotel = src.table("hotel").withColumn(
        "hotel_score",
        F.when(F.col("hotel_id") % 3 == 0, F.lit(8.25))
        .when(F.col("hotel_id") % 3 == 1, F.lit(7.375))
        .otherwise(F.lit(None).cast("double")),
    )
    markers = src.table("load_markers")
    tables = {
        "flight_bookings": fb_odd,
        "hotel_bookings": hb_odd,
        "hotel": hotel,
        "load_markers": markers.unionByName(markers.limit(3)),
    }
    for name in schemas.SOURCES:
        df = tables.get(name, src.table(name))
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_on_odd_rows_matches_its_sql(spark, odd, name):
    df = query_function(name)(spark, odd)
    columns, expected = duckdb_rows(odd, SQL[name])
    assert df.columns == columns
    assert diff([tuple(r) for r in df.collect()], expected) == ""
