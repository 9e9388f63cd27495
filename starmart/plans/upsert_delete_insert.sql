-- First extract's stays upserted with the second extract's priced rows.
WITH d AS (SELECT DISTINCT extract_date FROM hotel_bookings ORDER BY extract_date LIMIT 2),
first_d AS (SELECT min(extract_date) AS e FROM d),
second_d AS (SELECT max(extract_date) AS e FROM d),
target AS (
    SELECT trip_id, customer_id, hotel_id, check_in_date, check_out_date, CAST(price AS DECIMAL(12,2)) AS price, breakfast_included
    FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extract_date DESC) AS rn
          FROM hotel_bookings WHERE extract_date = (SELECT e FROM first_d))
    WHERE rn = 1 AND price IS NOT NULL
),
delta AS (
    SELECT trip_id, customer_id, hotel_id, check_in_date, check_out_date, CAST(price AS DECIMAL(12,2)) AS price, breakfast_included
    FROM hotel_bookings WHERE extract_date = (SELECT e FROM second_d) AND price IS NOT NULL
)
SELECT * FROM target WHERE trip_id NOT IN (SELECT trip_id FROM delta)
UNION ALL SELECT * FROM delta
