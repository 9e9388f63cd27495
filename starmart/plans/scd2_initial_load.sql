-- First load of the customer dimension from the earliest snapshot.
WITH snap_dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
    FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots) AS d
),
first_load AS (
    SELECT md5(concat_ws('||', CAST(customer_id AS VARCHAR), coalesce(customer_first_name, ''), coalesce(customer_family_name, ''), coalesce(customer_gender, ''), coalesce(strftime(customer_birth_date, '%Y-%m-%d'), ''), coalesce(customer_country, ''), coalesce(CAST(customer_phone_number AS VARCHAR), ''))) AS customer_sk, customer_id, customer_first_name, customer_family_name,
           customer_gender, customer_birth_date, customer_country, customer_phone_number,
           CAST(snapshot_date AS TIMESTAMP) AS effective_start,
           TIMESTAMP '9999-12-31 00:00:00' AS effective_end, TRUE AS is_current
    FROM customer_snapshots
    WHERE snapshot_date = (SELECT snapshot_date FROM snap_dates WHERE n = 1)
)
SELECT * FROM first_load
