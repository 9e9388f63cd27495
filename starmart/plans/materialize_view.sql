-- The staged flights read through the view.
WITH cur_flights AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trip_id, flight_number, seat_number ORDER BY extract_date DESC) AS rn
        FROM flight_bookings)
    WHERE rn = 1
),
stg_flights AS (
    SELECT trip_id, flight_number, seat_number, customer_id, airline_id, aircraft_id,
           airport_src, airport_dst, departure_time, departure_date, flight_duration,
           travel_class, CAST(price AS DECIMAL(12,2)) AS price
    FROM cur_flights
    WHERE price IS NOT NULL
)
SELECT * FROM stg_flights
