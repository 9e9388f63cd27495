"""Daily snapshot facts and the reports built on them.

Aggregations run before joins wherever the result allows it: bookings are
first reduced to one row per day (or per day and key), with map-side partial
aggregation, and only those rows meet the calendar or a dimension. Exact
distinct counts stay exact; Spark plans them as a two-level aggregation that
collapses a hot customer on each mapper before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import mean_6, month_start, normalized_class, ratio_6, short_key, total_2
from starmart.operators.dimensions import Calendar


def _daily(fact: DataFrame, calendar: Calendar, key: str, price: str, count_col: str, avg_name: str):
    per_day = (
        fact.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("date_key"))
        .agg(
            F.count(count_col).alias("total_bookings"),
            total_2(price).alias("total_revenue"),
            mean_6(price).alias(avg_name),
            F.count_distinct(short_key(F.col("customer_sk"))).alias("unique_customers"),
        )
    )
    days = calendar.for_join().select("date_key", "full_date")
    return (
        per_day.join(days, "date_key", "inner")
        .select(
            "date_key",
            "full_date",
            F.col("total_bookings").cast("bigint"),
            "total_revenue",
            avg_name,
            F.col("unique_customers").cast("bigint"),
        )
        .orderBy("full_date")
    )


def fct_daily_flights_summary(fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Per departure day: bookings, revenue, average ticket price, distinct customer versions.

    Days without bookings have no row; undated facts are left out.
    """
    return _daily(fact, calendar, "date_key", "ticket_price", "booking_sk", "avg_ticket_price")


def fct_daily_hotels_summary(fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Per check-in day: stays, revenue, average stay price, distinct customer versions.

    A stay's whole price falls on its check-in day.
    """
    return _daily(fact, calendar, "check_in_date_key", "total_price", "trip_id", "avg_total_price")


def daily_booking_volume(flights_summary: DataFrame, hotels_summary: DataFrame) -> DataFrame:
    """Flight bookings and hotel stays per day side by side (0 where a summary has no row)."""
    f = flights_summary.select("full_date", F.col("total_bookings").alias("flight_bookings"))
    h = hotels_summary.select("full_date", F.col("total_bookings").alias("hotel_bookings"))
    return f.join(h, "full_date", "full_outer").select(
        "full_date",
        F.coalesce("flight_bookings", F.lit(0)).cast("bigint").alias("flight_bookings"),
        F.coalesce("hotel_bookings", F.lit(0)).cast("bigint").alias("hotel_bookings"),
    )


GRAINS = ("day", "week", "month", "quarter", "year")


def avg_ticket_price_over_time(flights_summary: DataFrame, grain: str = "day") -> DataFrame:
    """Average ticket price per period: summed revenue over summed bookings.

    ``grain`` is one of day, week (starting Monday), month, quarter or year;
    ``period`` is the first day of each period with bookings. Weighting by
    bookings (never a mean of daily means) keeps the answer exact at any grain.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    period = F.col("full_date") if grain == "day" else F.date_trunc(grain, "full_date").cast("date")
    totals = flights_summary.groupBy(period.alias("period")).agg(
        F.sum("total_bookings").cast("bigint").alias("bookings"),
        total_2("total_revenue").alias("revenue"),
    )
    return totals.select("period", "bookings", "revenue", ratio_6("revenue", "bookings").alias("avg_ticket_price"))


def avg_ticket_price_monthly(flights_summary: DataFrame) -> DataFrame:
    """Monthly average ticket price: summed revenue over summed bookings (never a mean of means)."""
    return avg_ticket_price_over_time(flights_summary, "month")


def _with_period(fact: DataFrame, calendar: Calendar, key: str) -> DataFrame:
    """Dated facts with their calendar day's month start and weekend flag."""
    days = calendar.for_join().select(
        F.col("date_key").alias(key), month_start("full_date").alias("period"), "is_weekend"
    )
    return fact.join(days, key, "inner")


def revenue_by_airline_month(fact: DataFrame, calendar: Calendar, airlines: DataFrame) -> DataFrame:
    """Monthly bookings and revenue per airline; a NULL airline forms its own group."""
    monthly = _with_period(fact, calendar, "date_key").groupBy("airline_id", "period").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        total_2("ticket_price").alias("revenue"),
    )
    names = airlines.select("airline_id", "airline_name")
    return monthly.join(names, "airline_id", "left").select(
        "airline_id", "period", "airline_name", "bookings", "revenue"
    )


def top_routes_by_bookings(fact: DataFrame, airports: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` origin-destination pairs by bookings, ranked, with their cities.

    Ties are broken by origin then destination id. Spark keeps a per-partition
    top ``top`` before merging, so only ``top`` rows per partition reach the
    final sort.
    """
    routes = (
        fact.filter(F.col("origin_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull())
        .groupBy("origin_airport_id", "dest_airport_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("bookings"), total_2("ticket_price").alias("revenue"))
    )
    order = [F.col("bookings").desc(), F.col("origin_airport_id").asc(), F.col("dest_airport_id").asc()]
    best = routes.orderBy(*order).limit(top)
    # The ranking window has no partition on purpose: it only sees the ``top`` rows kept above.
    ranked = best.withColumn("route_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cities = airports.select("airport_id", "city")
    origin = cities.select(F.col("airport_id").alias("origin_airport_id"), F.col("city").alias("origin_city"))
    dest = cities.select(F.col("airport_id").alias("dest_airport_id"), F.col("city").alias("dest_city"))
    return (
        ranked.join(origin, "origin_airport_id", "left")
        .join(dest, "dest_airport_id", "left")
        .select(
            "route_rank", "origin_airport_id", "dest_airport_id", "origin_city", "dest_city", "bookings", "revenue"
        )
        .orderBy("route_rank")
    )


def hotel_revenue_by_city_month(fact: DataFrame, calendar: Calendar, hotels: DataFrame) -> DataFrame:
    """Monthly stays and revenue per hotel country and city, by check-in month.

    Stays are first reduced per (hotel, month), so the hotel join sees one row
    per hotel and month however skewed the stays are.
    """
    per_hotel = _with_period(fact, calendar, "check_in_date_key").groupBy("hotel_id", "period").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("total_price").alias("revenue")
    )
    places = hotels.select("hotel_id", "country", "city")
    located = per_hotel.join(places, "hotel_id", "left")
    return (
        located.groupBy("country", "city", "period")
        .agg(F.sum("stays").cast("bigint").alias("stays"), total_2("revenue").alias("revenue"))
        .withColumn("avg_price", ratio_6("revenue", "stays"))
    )


def bookings_by_travel_class(fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Monthly bookings and revenue per travel class, spelling variants merged."""
    return (
        _with_period(fact, calendar, "date_key")
        .groupBy(normalized_class("travel_class").alias("travel_class"), "period")
        .agg(F.count(F.lit(1)).cast("bigint").alias("bookings"), total_2("ticket_price").alias("revenue"))
    )


def weekend_share_by_month(fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Per departure month: bookings, weekend bookings and their share."""
    monthly = _with_period(fact, calendar, "date_key").groupBy("period").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.count_if(F.col("is_weekend")).cast("bigint").alias("weekend_bookings"),
    )
    return monthly.withColumn(
        "weekend_share", (F.col("weekend_bookings") / F.col("bookings")).cast("double")
    )


def customer_booking_totals(stg_flights: DataFrame, stg_stays: DataFrame) -> DataFrame:
    """Per customer: staged flights and stays with their spend (0 where none).

    Each side is reduced per customer before the join, so a customer holding a
    tenth of all bookings is one row by the time it is shuffled.
    """
    flights = (
        stg_flights.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("price").alias("flight_spend"))
    )
    stays = (
        stg_stays.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("price").alias("stay_spend"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return flights.join(stays, "customer_id", "full_outer").select(
        "customer_id",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce(F.col("flight_spend").cast("decimal(38,2)"), zero).alias("flight_spend"),
        F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
        F.coalesce(F.col("stay_spend").cast("decimal(38,2)"), zero).alias("stay_spend"),
    )


def stay_length_distribution(stg_stays: DataFrame) -> DataFrame:
    """Number of staged stays and their revenue per length of stay in nights."""
    dated = stg_stays.filter(F.col("check_in_date").isNotNull() & F.col("check_out_date").isNotNull())
    return dated.groupBy(F.datediff("check_out_date", "check_in_date").cast("int").alias("nights")).agg(
        F.count(F.lit(1)).cast("bigint").alias("stays"), total_2("price").alias("revenue")
    )


def approx_unique_customers_daily(fact: DataFrame, calendar: Calendar, buckets: int = 14) -> DataFrame:
    """Estimated distinct customer versions per departure day (HyperLogLog of 2^``buckets`` registers).

    Each day's sketch is a fixed-size buffer, so the estimate costs the same
    memory however many bookings or customers a day has.
    """
    per_day = (
        fact.filter(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_sk", buckets)).alias("approx_customers"))
    )
    days = calendar.for_join().select("date_key", "full_date")
    return per_day.join(days, "date_key", "inner").select("date_key", "full_date", "approx_customers")


def approx_ticket_price_quantiles_monthly(
    fact: DataFrame, calendar: Calendar, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th percentile ticket price per departure month.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most ``1 / accuracy`` of the group's rows) and returns prices that occur.
    """
    monthly = _with_period(fact, calendar, "date_key").groupBy("period").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.percentile_approx("ticket_price", [0.5, 0.95], accuracy).alias("_q"),
    )
    return monthly.select(
        "period",
        "bookings",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p95"),
    )


def summary_reconciliation(
    flights_fact: DataFrame,
    hotels_fact: DataFrame,
    flights_summary: DataFrame,
    hotels_summary: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Whether each daily summary's totals equal those of the dated facts it summarises."""
    keys = calendar.for_join().select("date_key")

    def side(name: str, fact: DataFrame, key: str, price: str, summary: DataFrame) -> DataFrame:
        dated = fact.join(keys.withColumnRenamed("date_key", key), key, "left_semi")
        none = F.lit(None).cast("decimal(38,2)")
        facts = dated.select(
            F.lit(1).alias("fact_rows"),
            F.col(price).cast("decimal(38,2)").alias("fact_revenue"),
            F.lit(0).cast("bigint").alias("summary_bookings"),
            none.alias("summary_revenue"),
        )
        summarised = summary.select(
            F.lit(0).alias("fact_rows"),
            none.alias("fact_revenue"),
            F.col("total_bookings").cast("bigint").alias("summary_bookings"),
            F.col("total_revenue").cast("decimal(38,2)").alias("summary_revenue"),
        )
        zero = F.lit(0).cast("decimal(38,2)")
        return facts.unionByName(summarised).agg(
            F.lit(name).alias("summary_name"),
            F.sum("fact_rows").cast("bigint").alias("fact_rows"),
            F.sum("summary_bookings").cast("bigint").alias("summary_bookings"),
            F.coalesce(total_2("fact_revenue"), zero).alias("fact_revenue"),
            F.coalesce(total_2("summary_revenue"), zero).alias("summary_revenue"),
        )

    out = side("fct_daily_flights_summary", flights_fact, "date_key", "ticket_price", flights_summary).unionByName(
        side("fct_daily_hotels_summary", hotels_fact, "check_in_date_key", "total_price", hotels_summary)
    )
    return out.withColumn(
        "matches",
        (F.col("fact_rows") == F.col("summary_bookings")) & (F.col("fact_revenue") == F.col("summary_revenue")),
    )


def hotel_nights_daily(stg_stays: DataFrame) -> DataFrame:
    """Stays in house per hotel and night: each stay counts on every night it covers.

    A stay from check-in to check-out covers the nights check-in, ..., the
    day before check-out. Stays with a missing date, or checking out on or
    before their check-in day, cover no night. Each stay expands only to its
    own nights, and the expanded rows are combined per (hotel, night) on each
    mapper before the shuffle. A NULL hotel forms its own group.
    """
    dated = stg_stays.filter(
        F.col("check_in_date").isNotNull()
        & F.col("check_out_date").isNotNull()
        & (F.col("check_out_date") > F.col("check_in_date"))
    )
    nights = dated.select(
        "hotel_id",
        F.explode(F.sequence("check_in_date", F.date_sub("check_out_date", 1))).alias("night"),
    )
    return nights.groupBy("hotel_id", "night").agg(F.count(F.lit(1)).cast("bigint").alias("stays"))


def customer_cohorts_monthly(stg_flights: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first staged flight, with each month's activity.

    One row per (cohort month, departure month): how many of the cohort's
    customers flew that month and what they spent. Flights are first reduced
    to one row per customer and month (map-side combined, so a customer
    holding a tenth of all flights is a few rows), and only then is each
    customer's first month found with a window over those rows. Flights with
    no customer or no departure date are left out.
    """
    per_month = (
        stg_flights.filter(F.col("customer_id").isNotNull() & F.col("departure_date").isNotNull())
        .groupBy("customer_id", month_start("departure_date").alias("period"))
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("price").alias("spend"))
    )
    first = Window.partitionBy("customer_id")
    with_cohort = per_month.withColumn("cohort", F.min("period").over(first))
    return with_cohort.groupBy("cohort", "period").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("flights").cast("bigint").alias("flights"),
        total_2("spend").alias("spend"),
    )
