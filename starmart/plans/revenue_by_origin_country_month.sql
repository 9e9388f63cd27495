-- Current priced flights by the country of their origin airport.
SELECT country AS origin_country, CAST(date_trunc('month', r.d) AS DATE) AS period, count(*) AS bookings, CAST(sum(r.p) AS DECIMAL(38,2)) AS revenue
FROM (
    SELECT arg_max(struct_pack(a := airport_src, d := departure_date, p := price), extract_date) AS r
    FROM flight_bookings GROUP BY trip_id, flight_number, seat_number
) LEFT JOIN airport_countries ON airport_id = r.a
WHERE r.p IS NOT NULL AND r.d IS NOT NULL
GROUP BY ALL
