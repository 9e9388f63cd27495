-- All pairs of a trip's tickets that connect as planned but not as they now leave.
WITH t AS (
    SELECT trip_id, flight_number, seat_number, arg_min(struct_pack(d := departure_date), extract_date).d AS planned,
           arg_max(struct_pack(p := price, d := departure_date, s := airport_src, t := airport_dst), extract_date) AS r
    FROM flight_bookings GROUP BY ALL
),
u AS (SELECT * FROM t WHERE r.p IS NOT NULL)
SELECT a.trip_id, a.flight_number AS first_flight, b.flight_number AS next_flight,
       max(a.r.d) AS first_date, min(b.r.d) AS next_date, count(DISTINCT b.seat_number) AS tickets
FROM u a JOIN u b ON a.trip_id = b.trip_id AND a.r.t = b.r.s AND a.planned < b.planned AND a.r.d > b.r.d
GROUP BY ALL
