-- Requested loads without a marker.
SELECT r.table_name, r.run_date
FROM (SELECT t.table_name, d.snapshot_date AS run_date
      FROM (SELECT unnest(['aircrafts', 'airlines', 'airports', 'customers', 'hotel', 'flight_bookings', 'hotel_bookings']) AS table_name) AS t,
           (SELECT DISTINCT snapshot_date FROM customer_snapshots) AS d) AS r
WHERE NOT EXISTS (SELECT 1 FROM load_markers m WHERE m.table_name = r.table_name AND m.run_date = r.run_date)
