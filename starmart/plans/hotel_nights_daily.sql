-- Stays in house per hotel and night.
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
SELECT hotel_id, night, CAST(count(*) AS BIGINT) AS stays
FROM (
    SELECT hotel_id, CAST(unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
    FROM stg_stays
    WHERE check_in_date IS NOT NULL AND check_out_date IS NOT NULL AND check_out_date > check_in_date
) AS n
GROUP BY hotel_id, night
