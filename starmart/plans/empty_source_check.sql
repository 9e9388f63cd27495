-- Rows of every table extract of every run.
WITH runs AS (SELECT DISTINCT snapshot_date AS run_date FROM customer_snapshots),
counts AS (
    SELECT 'aircrafts' AS table_name, run_date, (SELECT count(*) FROM aircrafts) AS row_count FROM runs
    UNION ALL SELECT 'airlines', run_date, (SELECT count(*) FROM airlines) FROM runs
    UNION ALL SELECT 'airports', run_date, (SELECT count(*) FROM airports) FROM runs
    UNION ALL SELECT 'hotel', run_date, (SELECT count(*) FROM hotel) FROM runs
    UNION ALL SELECT 'customers', r.run_date, (SELECT count(*) FROM customer_snapshots c WHERE c.snapshot_date = r.run_date) FROM runs r
    UNION ALL SELECT 'flight_bookings', r.run_date, (SELECT count(*) FROM flight_bookings f WHERE f.extract_date = r.run_date) FROM runs r
    UNION ALL SELECT 'hotel_bookings', r.run_date, (SELECT count(*) FROM hotel_bookings h WHERE h.extract_date = r.run_date) FROM runs r
)
SELECT table_name, run_date, CAST(row_count AS BIGINT) AS row_count, row_count = 0 AS is_empty FROM counts
