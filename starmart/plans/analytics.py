"""Reports over the full-load warehouse: revenue, routes, classes, stays.

Each ``name(spark, source_dir)`` function builds what it needs from a source
folder. To report from a warehouse that is already built, use
``from_warehouse``: the reports then read the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions import duration_minutes
from starmart.operators import reports, sales, staging, summaries
from starmart.operators.dimensions import Calendar
from starmart.plans.build import FullBuild
from starmart.plans.warehouse import Warehouse
from starmart.sources.scan import SourceFolder


def revenue_by_airline_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flight bookings and revenue per airline."""
    b = FullBuild(spark, source_dir)
    return summaries.revenue_by_airline_month(b.fct_flights, b.calendar, b.dim_airlines())


def top_routes_by_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty busiest origin-destination pairs."""
    b = FullBuild(spark, source_dir)
    return summaries.top_routes_by_bookings(b.fct_flights, b.dim_airports())


def hotel_revenue_by_city_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly stays and revenue per hotel country and city."""
    b = FullBuild(spark, source_dir)
    return summaries.hotel_revenue_by_city_month(b.fct_stays, b.calendar, b.dim_hotel())


def bookings_by_travel_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flight bookings and revenue per normalised travel class."""
    b = FullBuild(spark, source_dir)
    return summaries.bookings_by_travel_class(b.fct_flights, b.calendar)


def customer_booking_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: staged flights and stays with their spend."""
    b = FullBuild(spark, source_dir)
    return summaries.customer_booking_totals(b.stg_flights, b.stg_stays)


def weekend_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of flight bookings departing on weekends, per month."""
    b = FullBuild(spark, source_dir)
    return summaries.weekend_share_by_month(b.fct_flights, b.calendar)


def stay_length_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged stays and revenue per length of stay in nights."""
    return summaries.stay_length_distribution(FullBuild(spark, source_dir).stg_stays)


def approx_unique_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customer versions per departure day."""
    b = FullBuild(spark, source_dir)
    return summaries.approx_unique_customers_daily(b.fct_flights, b.calendar)


def approx_ticket_price_quantiles_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile ticket price per month."""
    b = FullBuild(spark, source_dir)
    return summaries.approx_ticket_price_quantiles_monthly(b.fct_flights, b.calendar)


def flight_duration_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each full-load flight booking with its written duration read as minutes."""
    fact = FullBuild(spark, source_dir).fct_flights
    return fact.select("booking_sk", "flight_duration", duration_minutes("flight_duration").alias("duration_minutes"))


def hotel_nights_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged stays in house per hotel and night."""
    return summaries.hotel_nights_daily(FullBuild(spark, source_dir).stg_stays)


def customer_cohorts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first flight, with each later month's flyers and spend."""
    return summaries.customer_cohorts_monthly(FullBuild(spark, source_dir).stg_flights)


def trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per trip with its flights, stay, dates and spend."""
    src = SourceFolder(spark, source_dir)
    return reports.trip_summary(
        staging.stg_flight_bookings(src.table("flight_bookings")), staging.stg_hotel_bookings(src.table("hotel_bookings")))


def revenue_by_origin_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flight bookings and revenue per country of the origin airport."""
    src = SourceFolder(spark, source_dir)
    return reports.revenue_by_origin_country_month(
        staging.stg_flight_bookings(src.table("flight_bookings")), src.table("airport_countries"))


def revenue_by_country_when_booked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flight revenue by the customer's country at the time of booking."""
    src = SourceFolder(spark, source_dir)
    return reports.revenue_by_country_when_booked(src.table("flight_bookings"), src.table("customer_snapshots"))


def booking_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights and stays on the books per travel month at every run date."""
    src = SourceFolder(spark, source_dir)
    flights, stays = src.table("flight_bookings"), src.table("hotel_bookings")
    dates = flights.select("extract_date").union(stays.select("extract_date")).distinct().orderBy("extract_date")
    return reports.booking_pace(flights, stays, [row["extract_date"] for row in dates.collect()])


def _staged(src: SourceFolder) -> tuple[DataFrame, DataFrame]:
    return staging.stg_flight_bookings(src.table("flight_bookings")), staging.stg_hotel_bookings(src.table("hotel_bookings"))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets and stays sold per day of sale."""
    src = SourceFolder(spark, source_dir)
    return sales.daily_sales(*_staged(src), src.table("flight_sales"), src.table("hotel_sales"))


def booking_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far ahead of departure the tickets of each class are sold, and at what price."""
    src = SourceFolder(spark, source_dir)
    return sales.booking_curve(_staged(src)[0], src.table("flight_sales"))


def like_for_like_ticket_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly change of ticket prices on the same routes and classes."""
    return sales.like_for_like_ticket_prices(_staged(SourceFolder(spark, source_dir))[0])


def missed_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights that a reschedule moved behind the flight that follows them."""
    return reports.missed_connections(SourceFolder(spark, source_dir).table("flight_bookings"))


def customer_travel_habits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, their rhythm, and the usual airline and class of every customer."""
    return reports.customer_travel_habits(*_staged(SourceFolder(spark, source_dir)))


def from_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The reports computed from the published tables of a built warehouse.

    Reads the facts and dimensions that a full build or the daily refresh
    published under ``warehouse_dir``; nothing is rebuilt from the sources.
    """
    wh = Warehouse(spark, warehouse_dir)
    calendar = Calendar.from_table(wh.read("dim_date"))
    flights, stays = wh.read("fct_flight_bookings"), wh.read("fct_hotel_bookings")
    flights_summary = wh.read("fct_daily_flights_summary")
    return {
        "daily_booking_volume": summaries.daily_booking_volume(flights_summary, wh.read("fct_daily_hotels_summary")),
        "avg_ticket_price_monthly": summaries.avg_ticket_price_monthly(flights_summary),
        "revenue_by_airline_month": summaries.revenue_by_airline_month(flights, calendar, wh.read("dim_airlines")),
        "top_routes_by_bookings": summaries.top_routes_by_bookings(flights, wh.read("dim_airports")),
        "hotel_revenue_by_city_month": summaries.hotel_revenue_by_city_month(stays, calendar, wh.read("dim_hotel")),
        "bookings_by_travel_class": summaries.bookings_by_travel_class(flights, calendar),
        "weekend_share_by_month": summaries.weekend_share_by_month(flights, calendar),
        "approx_unique_customers_daily": summaries.approx_unique_customers_daily(flights, calendar),
        "approx_ticket_price_quantiles_monthly": summaries.approx_ticket_price_quantiles_monthly(flights, calendar),
    }
