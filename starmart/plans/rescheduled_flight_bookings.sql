-- Bookings whose departure date changed between first and latest delivery.
SELECT trip_id, flight_number, seat_number, first_extract_date, latest_extract_date,
       first_departure_date, latest_departure_date,
       CAST(datediff('day', first_departure_date, latest_departure_date) AS INTEGER) AS shift_days
FROM (
    SELECT trip_id, flight_number, seat_number,
           min(extract_date) AS first_extract_date, max(extract_date) AS latest_extract_date,
           arg_min_null(departure_date, extract_date) AS first_departure_date,
           arg_max_null(departure_date, extract_date) AS latest_departure_date
    FROM (SELECT DISTINCT trip_id, flight_number, seat_number, extract_date, departure_date FROM flight_bookings) AS r
    GROUP BY 1, 2, 3
) AS k
WHERE first_departure_date IS DISTINCT FROM latest_departure_date
