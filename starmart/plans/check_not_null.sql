-- NULL counts of the staged not-null columns.
WITH cur_flights AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trip_id, flight_number, seat_number ORDER BY extract_date DESC) AS rn
        FROM flight_bookings)
    WHERE rn = 1
),
cur_stays AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extract_date DESC) AS rn
        FROM hotel_bookings)
    WHERE rn = 1
),
stg_flights AS (
    SELECT trip_id, flight_number, seat_number, customer_id, airline_id, aircraft_id,
           airport_src, airport_dst, departure_time, departure_date, flight_duration,
           travel_class, CAST(price AS DECIMAL(12,2)) AS price
    FROM cur_flights
    WHERE price IS NOT NULL
),
stg_stays AS (
    SELECT trip_id, customer_id, hotel_id, check_in_date, check_out_date,
           CAST(price AS DECIMAL(12,2)) AS price, breakfast_included
    FROM cur_stays
    WHERE price IS NOT NULL
)
SELECT 'stg_flight_bookings' AS model, c.column_name, c.failures FROM (
    SELECT unnest(['trip_id', 'flight_number', 'seat_number', 'departure_date', 'price']) AS column_name,
           unnest([count(*) FILTER (WHERE trip_id IS NULL), count(*) FILTER (WHERE flight_number IS NULL),
                   count(*) FILTER (WHERE seat_number IS NULL), count(*) FILTER (WHERE departure_date IS NULL),
                   count(*) FILTER (WHERE price IS NULL)]) AS failures
    FROM stg_flights) AS c
UNION ALL
SELECT 'stg_hotel_bookings', c.column_name, c.failures FROM (
    SELECT unnest(['check_in_date', 'check_out_date', 'price']) AS column_name,
           unnest([count(*) FILTER (WHERE check_in_date IS NULL), count(*) FILTER (WHERE check_out_date IS NULL),
                   count(*) FILTER (WHERE price IS NULL)]) AS failures
    FROM stg_stays) AS c
