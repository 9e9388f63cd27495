-- Every customer's trips in date order, and the commonest airline and class of the tickets.
WITH f AS (
    SELECT trip_id, arg_max(struct_pack(u := customer_id, a := airline_id, c := travel_class, d := departure_date, p := price), extract_date) AS r
    FROM flight_bookings GROUP BY trip_id, flight_number, seat_number
),
h AS (SELECT trip_id, arg_max(struct_pack(u := customer_id, d := check_in_date, p := price), extract_date) AS r FROM hotel_bookings GROUP BY trip_id),
t AS (
    SELECT customer_id, trip_id, min(d) AS start
    FROM (SELECT r.u AS customer_id, trip_id, r.d AS d FROM f WHERE r.p IS NOT NULL UNION ALL SELECT r.u, trip_id, r.d FROM h WHERE r.p IS NOT NULL)
    WHERE customer_id IS NOT NULL GROUP BY ALL
),
g AS (SELECT *, start - lag(start) OVER (PARTITION BY customer_id ORDER BY start, trip_id) AS gap FROM t WHERE start IS NOT NULL),
a AS (SELECT r.u AS customer_id, r.a AS v, row_number() OVER (PARTITION BY r.u ORDER BY count(*) DESC, r.a) AS place
      FROM f WHERE r.p IS NOT NULL AND r.a IS NOT NULL GROUP BY r.u, r.a),
c AS (SELECT r.u AS customer_id, lower(trim(r.c, ' ')) AS v, row_number() OVER (PARTITION BY r.u ORDER BY count(*) DESC, lower(trim(r.c, ' '))) AS place
      FROM f WHERE r.p IS NOT NULL AND r.c IS NOT NULL GROUP BY r.u, lower(trim(r.c, ' ')))
SELECT t.customer_id, count(*) AS trips, min(start) AS first_trip, max(start) AS last_trip,
       (SELECT CAST(median(gap) AS DOUBLE) FROM g WHERE g.customer_id = t.customer_id) AS median_gap_days,
       any_value(a.v) AS usual_airline_id, any_value(c.v) AS usual_class
FROM t LEFT JOIN a ON a.customer_id = t.customer_id AND a.place = 1 LEFT JOIN c ON c.customer_id = t.customer_id AND c.place = 1
GROUP BY t.customer_id
