-- Each booking looks up its customer's last snapshot up to the day it first arrived.
SELECT nullif(lower(trim(customer_country)), '') AS customer_country, CAST(date_trunc('month', r.d) AS DATE) AS period,
       count(*) AS bookings, CAST(sum(r.p) AS DECIMAL(38,2)) AS revenue
FROM (
    SELECT min(extract_date) AS arrived, arg_max(struct_pack(c := customer_id, d := departure_date, p := price), extract_date) AS r
    FROM flight_bookings GROUP BY trip_id, flight_number, seat_number
) AS b ASOF LEFT JOIN customer_snapshots AS c ON c.customer_id = b.r.c AND b.arrived >= c.snapshot_date
WHERE r.p IS NOT NULL AND r.d IS NOT NULL
GROUP BY ALL
