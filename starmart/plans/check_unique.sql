-- Trip ids held more than once by the raw stays.
SELECT trip_id, CAST(count(*) AS BIGINT) AS n_records
FROM hotel_bookings
WHERE trip_id IS NOT NULL
GROUP BY trip_id
HAVING count(*) > 1
