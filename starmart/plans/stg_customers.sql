-- The latest customer snapshot.
WITH stg_customers AS (
    SELECT customer_id, customer_first_name, customer_family_name, customer_gender,
           customer_birth_date, customer_country, customer_phone_number
    FROM customer_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)
)
SELECT * FROM stg_customers
