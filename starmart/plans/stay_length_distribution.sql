-- Stays per length in nights.
WITH cur_stays AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extract_date DESC) AS rn
        FROM hotel_bookings)
    WHERE rn = 1
),
stg_stays AS (
    SELECT trip_id, customer_id, hotel_id, check_in_date, check_out_date,
           CAST(price AS DECIMAL(12,2)) AS price, breakfast_included
    FROM cur_stays
    WHERE price IS NOT NULL
)
SELECT CAST(datediff('day', check_in_date, check_out_date) AS INTEGER) AS nights,
       CAST(count(*) AS BIGINT) AS stays, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
FROM stg_stays
WHERE check_in_date IS NOT NULL AND check_out_date IS NOT NULL
GROUP BY 1
