-- Customers by month of first flight, with each month's activity.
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
SELECT cohort, period, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(flights) AS BIGINT) AS flights, CAST(sum(spend) AS DECIMAL(38,2)) AS spend
FROM (
    SELECT customer_id, period, flights, spend, min(period) OVER (PARTITION BY customer_id) AS cohort
    FROM (
        SELECT customer_id, CAST(date_trunc('month', departure_date) AS DATE) AS period,
               count(*) AS flights, sum(price) AS spend
        FROM stg_flights
        WHERE customer_id IS NOT NULL AND departure_date IS NOT NULL
        GROUP BY 1, 2
    ) AS m
) AS c
GROUP BY cohort, period
