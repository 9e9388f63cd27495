-- Each class's tickets by days from sale to departure; the share compares them with all tickets of the class.
WITH f AS (
    SELECT trip_id, arg_max(struct_pack(p := price, d := departure_date, c := travel_class), extract_date) AS r
    FROM flight_bookings GROUP BY trip_id, flight_number, seat_number
),
t AS (
    SELECT lower(trim(r.c, ' ')) AS travel_class, CAST(r.d - sale_date AS INTEGER) AS days_ahead, r.p AS price
    FROM f JOIN flight_sales USING (trip_id) WHERE r.p IS NOT NULL AND r.d IS NOT NULL AND sale_date IS NOT NULL
),
g AS (SELECT travel_class, days_ahead, count(*) AS tickets, avg(price) AS mean FROM t GROUP BY ALL)
SELECT travel_class, days_ahead, tickets, CAST(round(mean, 6) AS DECIMAL(38,6)) AS avg_ticket_price,
       CAST(round((SELECT sum(o.tickets) FILTER (o.days_ahead >= g.days_ahead)::DOUBLE / sum(o.tickets) FROM g o
                   WHERE o.travel_class IS NOT DISTINCT FROM g.travel_class), 6) AS DECIMAL(38,6)) AS share_sold
FROM g
