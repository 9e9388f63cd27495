-- Hotel source as of 2024-02-26.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extract_date DESC) AS rn
    FROM hotel_bookings WHERE extract_date <= DATE '2024-02-26')
WHERE rn = 1
