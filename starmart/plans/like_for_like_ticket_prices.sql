-- Each month's tickets beside the mean price of the same route and class in the month before.
WITH f AS (
    SELECT arg_max(struct_pack(p := price, d := departure_date, c := travel_class, s := airport_src, t := airport_dst), extract_date) AS r
    FROM flight_bookings GROUP BY trip_id, flight_number, seat_number
),
m AS (
    SELECT CAST(date_trunc('month', r.d) AS DATE) AS period, r.s AS src, r.t AS dst, coalesce(lower(trim(r.c, ' ')), '<none>') AS class,
           count(*) AS n, sum(r.p) AS revenue
    FROM f WHERE r.p > 0 AND r.d IS NOT NULL AND r.s IS NOT NULL AND r.t IS NOT NULL GROUP BY ALL
),
c AS (
    SELECT m.period, m.n, m.revenue, b.n AS n_before, m.n * (b.revenue::DOUBLE / b.n) AS at_old
    FROM m LEFT JOIN m b ON b.src = m.src AND b.dst = m.dst AND b.class = m.class AND b.period + INTERVAL 1 MONTH = m.period
)
SELECT period, CAST(sum(n) AS BIGINT) AS tickets, CAST(coalesce(sum(n) FILTER (n_before > 0), 0) AS BIGINT) AS matched_tickets,
       CAST(coalesce(sum(revenue) FILTER (n_before > 0), 0) AS DECIMAL(38,2)) AS matched_revenue,
       coalesce(sum(at_old), 0) AS revenue_at_old_prices, sum(revenue) FILTER (n_before > 0)::DOUBLE / sum(at_old) AS price_ratio
FROM c GROUP BY period
