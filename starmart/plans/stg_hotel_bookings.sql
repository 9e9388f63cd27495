-- Current priced hotel stays.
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
SELECT * FROM stg_stays
