-- Orphan references of the current bookings.
WITH cur_flights AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trip_id, flight_number, seat_number ORDER BY extract_date DESC) AS rn
        FROM flight_bookings)
    WHERE rn = 1
),
cur_stays AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extract_date DESC) AS rn
        FROM hotel_bookings)
    WHERE rn = 1
),
stg_customers AS (
    SELECT customer_id, customer_first_name, customer_family_name, customer_gender,
           customer_birth_date, customer_country, customer_phone_number
    FROM customer_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)
)
SELECT 'flight_bookings' AS child, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS orphans FROM cur_flights WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'flight_bookings' AS child, 'airline_id' AS column_name, CAST(count(*) AS BIGINT) AS orphans FROM cur_flights WHERE airline_id IS NOT NULL AND airline_id NOT IN (SELECT airline_id FROM airlines WHERE airline_id IS NOT NULL)
UNION ALL
SELECT 'flight_bookings' AS child, 'airport_src' AS column_name, CAST(count(*) AS BIGINT) AS orphans FROM cur_flights WHERE airport_src IS NOT NULL AND airport_src NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)
UNION ALL
SELECT 'flight_bookings' AS child, 'airport_dst' AS column_name, CAST(count(*) AS BIGINT) AS orphans FROM cur_flights WHERE airport_dst IS NOT NULL AND airport_dst NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)
UNION ALL
SELECT 'flight_bookings' AS child, 'aircraft_id' AS column_name, CAST(count(*) AS BIGINT) AS orphans FROM cur_flights WHERE aircraft_id IS NOT NULL AND aircraft_id NOT IN (SELECT aircraft_id FROM aircrafts WHERE aircraft_id IS NOT NULL)
UNION ALL
SELECT 'hotel_bookings' AS child, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS orphans FROM cur_stays WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'hotel_bookings' AS child, 'hotel_id' AS column_name, CAST(count(*) AS BIGINT) AS orphans FROM cur_stays WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM hotel WHERE hotel_id IS NOT NULL)
