-- Per departure day totals of the current priced flights.
WITH cur_flights AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trip_id, flight_number, seat_number ORDER BY extract_date DESC) AS rn
        FROM flight_bookings)
    WHERE rn = 1
)
SELECT departure_date, bookings, revenue, CAST(CAST(sign(revenue) * ((abs(CAST(revenue * 100 AS HUGEINT)) * 20000 + bookings) // (2 * bookings)) AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(38,6)) AS avg_price, customers
FROM (
    SELECT departure_date, CAST(count(*) AS BIGINT) AS bookings,
           CAST(sum(CAST(price AS DECIMAL(12,2))) AS DECIMAL(38,2)) AS revenue,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
    FROM cur_flights
    WHERE price IS NOT NULL AND departure_date IS NOT NULL
    GROUP BY departure_date
) AS d
