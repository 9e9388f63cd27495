-- NULL or repeated composite flight keys in the raw rows.
SELECT trip_id, flight_number, seat_number, CAST(count(*) AS BIGINT) AS n_records
FROM flight_bookings
GROUP BY trip_id, flight_number, seat_number
HAVING count(*) > 1 OR trip_id IS NULL OR flight_number IS NULL OR seat_number IS NULL
