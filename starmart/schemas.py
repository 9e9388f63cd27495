"""Declared schemas: the source extracts and the warehouse table contracts.

Every boundary of the warehouse has a declared ``StructType``. Sources are
read with them (a file that disagrees fails the read) and final tables are
stored in exactly the contract's column names, types and order.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(3,1)": T.DecimalType(3, 1),
    "decimal(12,2)": T.DecimalType(12, 2),
    "decimal(38,2)": T.DecimalType(38, 2),
    "decimal(38,6)": T.DecimalType(38, 6),
}


def _schema(ddl: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type"`` text."""
    fields = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# --- Source extracts, as the daily extract-and-load job delivers them. ---

AIRCRAFTS = _schema(
    "aircraft_name string, aircraft_iata string, aircraft_icao string, aircraft_id string"
)
AIRLINES = _schema(
    "airline_id bigint, airline_name string, country string, airline_iata string, "
    "airline_icao string, alias string"
)
AIRPORTS = _schema(
    "airport_id bigint, airport_name string, city string, latitude double, longitude double"
)
AIRPORT_COUNTRIES = _schema("airport_id bigint, country string")
HOTEL = _schema(
    "hotel_id bigint, hotel_name string, hotel_address string, city string, country string, "
    "hotel_score double"
)
CUSTOMER_SNAPSHOTS = _schema(
    "snapshot_date date, customer_id bigint, customer_first_name string, "
    "customer_family_name string, customer_gender string, customer_birth_date date, "
    "customer_country string, customer_phone_number bigint"
)
FLIGHT_BOOKINGS = _schema(
    "trip_id bigint, customer_id bigint, flight_number string, airline_id bigint, "
    "aircraft_id string, airport_src bigint, airport_dst bigint, departure_time string, "
    "departure_date date, flight_duration string, travel_class string, seat_number string, "
    "price bigint, extract_date date"
)
HOTEL_BOOKINGS = _schema(
    "trip_id bigint, customer_id bigint, hotel_id bigint, check_in_date date, "
    "check_out_date date, price bigint, breakfast_included boolean, extract_date date"
)
FLIGHT_SALES = _schema("trip_id bigint, sale_date date")
HOTEL_SALES = FLIGHT_SALES
LOAD_MARKERS = _schema(
    "table_name string, run_date date, status string, row_count bigint, loaded_at timestamp_ntz"
)

SOURCES: dict[str, T.StructType] = {
    "aircrafts": AIRCRAFTS,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
    "airport_countries": AIRPORT_COUNTRIES,
    "hotel": HOTEL,
    "customer_snapshots": CUSTOMER_SNAPSHOTS,
    "flight_bookings": FLIGHT_BOOKINGS,
    "hotel_bookings": HOTEL_BOOKINGS,
    "flight_sales": FLIGHT_SALES,
    "hotel_sales": HOTEL_SALES,
    "load_markers": LOAD_MARKERS,
}

# Natural keys of the sources (all parts never NULL in a well-formed extract).
FLIGHT_KEY = ["trip_id", "flight_number", "seat_number"]
HOTEL_KEY = ["trip_id"]

# --- Staging views. ---

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_first_name",
    "customer_family_name",
    "customer_gender",
    "customer_birth_date",
    "customer_country",
    "customer_phone_number",
]

STG_CUSTOMERS = _schema(
    "customer_id bigint, customer_first_name string, customer_family_name string, "
    "customer_gender string, customer_birth_date date, customer_country string, "
    "customer_phone_number bigint"
)
STG_FLIGHT_BOOKINGS = _schema(
    "trip_id bigint, flight_number string, seat_number string, customer_id bigint, "
    "airline_id bigint, aircraft_id string, airport_src bigint, airport_dst bigint, "
    "departure_time string, departure_date date, flight_duration string, "
    "travel_class string, price decimal(12,2)"
)
STG_HOTEL_BOOKINGS = _schema(
    "trip_id bigint, customer_id bigint, hotel_id bigint, check_in_date date, "
    "check_out_date date, price decimal(12,2), breakfast_included boolean"
)

# --- Final tables (contracts). The first column is the primary key. ---

DIM_DATE = _schema(
    "date_key int, full_date date, year int, quarter int, month int, month_name string, "
    "day int, day_name string, is_weekend boolean"
)
DIM_CUSTOMERS = _schema(
    "customer_sk string, customer_id bigint, customer_first_name string, "
    "customer_family_name string, customer_gender string, customer_birth_date date, "
    "customer_country string, customer_phone_number bigint, effective_start timestamp_ntz, "
    "effective_end timestamp_ntz, is_current boolean"
)
DIM_AIRCRAFTS = _schema(
    "aircraft_id string, aircraft_name string, aircraft_iata string, aircraft_icao string"
)
DIM_AIRLINES = AIRLINES
DIM_AIRPORTS = AIRPORTS
DIM_HOTEL = _schema(
    "hotel_id bigint, hotel_name string, hotel_address string, city string, country string, "
    "hotel_score decimal(3,1)"
)
FCT_FLIGHT_BOOKINGS = _schema(
    "booking_sk string, trip_id bigint, flight_number string, seat_number string, "
    "date_key int, customer_sk string, origin_airport_id bigint, dest_airport_id bigint, "
    "airline_id bigint, aircraft_id string, travel_class string, flight_duration string, "
    "ticket_price decimal(12,2)"
)
FCT_HOTEL_BOOKINGS = _schema(
    "trip_id bigint, customer_sk string, check_in_date_key int, check_out_date_key int, "
    "hotel_id bigint, total_price decimal(12,2), breakfast_included boolean"
)
FCT_DAILY_FLIGHTS_SUMMARY = _schema(
    "date_key int, full_date date, total_bookings bigint, total_revenue decimal(38,2), "
    "avg_ticket_price decimal(38,6), unique_customers bigint"
)
FCT_DAILY_HOTELS_SUMMARY = _schema(
    "date_key int, full_date date, total_bookings bigint, total_revenue decimal(38,2), "
    "avg_total_price decimal(38,6), unique_customers bigint"
)

LOAD_AUDIT = LOAD_MARKERS

# Run date of the last finished run of a warehouse.
LAST_RUN = T.StructType([T.StructField("run_date", T.DateType())])

# Contract of each final table: (schema, primary key columns).
CONTRACTS: dict[str, tuple[T.StructType, list[str]]] = {
    "dim_date": (DIM_DATE, ["date_key"]),
    "dim_customers": (DIM_CUSTOMERS, ["customer_sk"]),
    "dim_aircrafts": (DIM_AIRCRAFTS, ["aircraft_id"]),
    "dim_airlines": (DIM_AIRLINES, ["airline_id"]),
    "dim_airports": (DIM_AIRPORTS, ["airport_id"]),
    "dim_hotel": (DIM_HOTEL, ["hotel_id"]),
    "fct_flight_bookings": (FCT_FLIGHT_BOOKINGS, ["booking_sk"]),
    "fct_hotel_bookings": (FCT_HOTEL_BOOKINGS, ["trip_id"]),
    "fct_daily_flights_summary": (FCT_DAILY_FLIGHTS_SUMMARY, ["date_key"]),
    "fct_daily_hotels_summary": (FCT_DAILY_HOTELS_SUMMARY, ["date_key"]),
}

FINAL_TABLES = list(CONTRACTS)
