-- Latest snapshot with the version hash.
WITH stg_customers AS (
    SELECT customer_id, customer_first_name, customer_family_name, customer_gender,
           customer_birth_date, customer_country, customer_phone_number
    FROM customer_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)
)
SELECT *, md5(concat_ws('||', CAST(customer_id AS VARCHAR), coalesce(customer_first_name, ''), coalesce(customer_family_name, ''), coalesce(customer_gender, ''), coalesce(strftime(customer_birth_date, '%Y-%m-%d'), ''), coalesce(customer_country, ''), coalesce(CAST(customer_phone_number AS VARCHAR), ''))) AS customer_sk FROM stg_customers
