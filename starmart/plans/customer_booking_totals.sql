-- Per customer flights and stays with their spend.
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
SELECT coalesce(f.customer_id, s.customer_id) AS customer_id,
       CAST(coalesce(f.flights, 0) AS BIGINT) AS flights,
       CAST(coalesce(f.spend, 0) AS DECIMAL(38,2)) AS flight_spend,
       CAST(coalesce(s.stays, 0) AS BIGINT) AS stays,
       CAST(coalesce(s.spend, 0) AS DECIMAL(38,2)) AS stay_spend
FROM (SELECT customer_id, count(*) AS flights, sum(price) AS spend FROM stg_flights WHERE customer_id IS NOT NULL GROUP BY 1) AS f
FULL OUTER JOIN (SELECT customer_id, count(*) AS stays, sum(price) AS spend FROM stg_stays WHERE customer_id IS NOT NULL GROUP BY 1) AS s
  ON f.customer_id = s.customer_id
