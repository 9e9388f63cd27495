-- Gender values outside M and F.
WITH stg_customers AS (
    SELECT customer_id, customer_first_name, customer_family_name, customer_gender,
           customer_birth_date, customer_country, customer_phone_number
    FROM customer_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)
)
SELECT customer_gender AS value, CAST(count(*) AS BIGINT) AS n_records
FROM stg_customers
WHERE customer_gender IS NOT NULL AND customer_gender NOT IN ('M', 'F')
GROUP BY 1
