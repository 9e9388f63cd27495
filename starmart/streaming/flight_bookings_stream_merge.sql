-- The current flight source after the whole stream.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, flight_number, seat_number ORDER BY extract_date DESC) AS rn
    FROM flight_bookings)
WHERE rn = 1
