-- Every trip with its staged flights and stay.
WITH f AS (
    SELECT trip_id, arg_max(struct_pack(c := customer_id, d := departure_date, p := price), extract_date) AS r, flight_number
    FROM flight_bookings GROUP BY trip_id, flight_number, seat_number
),
s AS (
    SELECT trip_id, arg_max(struct_pack(c := customer_id, i := check_in_date, o := check_out_date, p := price), extract_date) AS r
    FROM hotel_bookings GROUP BY trip_id
),
people AS (
    SELECT trip_id, count(DISTINCT c) AS customers
    FROM (SELECT trip_id, r.c AS c FROM f WHERE r.p IS NOT NULL UNION ALL SELECT trip_id, r.c FROM s WHERE r.p IS NOT NULL)
    GROUP BY trip_id
),
tickets AS (
    SELECT trip_id, count(*) AS tickets, count(DISTINCT replace(lower(flight_number), ' ', '')) AS flights,
           min(r.d) AS first_departure, max(r.d) AS last_departure, sum(r.p) AS spend
    FROM f WHERE r.p IS NOT NULL GROUP BY trip_id
)
SELECT people.trip_id, coalesce(tickets, 0) AS tickets, coalesce(flights, 0) AS flights, s.trip_id IS NOT NULL AS has_stay, customers,
       first_departure, last_departure, s.r.i AS check_in_date, s.r.o AS check_out_date,
       CAST(coalesce(spend, 0) AS DECIMAL(38,2)) AS flight_spend, CAST(coalesce(s.r.p, 0) AS DECIMAL(38,2)) AS stay_spend,
       CAST(coalesce(spend, 0) + coalesce(s.r.p, 0) AS DECIMAL(38,2)) AS total_spend
FROM people LEFT JOIN tickets USING (trip_id) LEFT JOIN s ON s.trip_id = people.trip_id AND s.r.p IS NOT NULL
