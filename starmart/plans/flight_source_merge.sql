-- Flight source as of 2024-02-26.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, flight_number, seat_number ORDER BY extract_date DESC) AS rn
    FROM flight_bookings WHERE extract_date <= DATE '2024-02-26')
WHERE rn = 1
