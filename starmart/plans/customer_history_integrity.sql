-- Per customer summary of the replayed history.
WITH hashed AS (
    SELECT snapshot_date, customer_id, customer_first_name, customer_family_name, customer_gender,
           customer_birth_date, customer_country, customer_phone_number, md5(concat_ws('||', CAST(customer_id AS VARCHAR), coalesce(customer_first_name, ''), coalesce(customer_family_name, ''), coalesce(customer_gender, ''), coalesce(strftime(customer_birth_date, '%Y-%m-%d'), ''), coalesce(customer_country, ''), coalesce(CAST(customer_phone_number AS VARCHAR), ''))) AS customer_sk
    FROM customer_snapshots
),
marked AS (
    SELECT *, lag(customer_sk) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS prev_sk
    FROM hashed
),
changes AS (
    SELECT * FROM marked WHERE prev_sk IS NULL OR prev_sk <> customer_sk
),
spans AS (
    SELECT *, lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS next_change,
           row_number() OVER (PARTITION BY customer_id, customer_sk ORDER BY snapshot_date DESC) AS rk
    FROM changes
),
history AS (
    SELECT customer_sk, customer_id, customer_first_name, customer_family_name, customer_gender,
           customer_birth_date, customer_country, customer_phone_number,
           CAST(snapshot_date AS TIMESTAMP) AS effective_start,
           coalesce(CAST(next_change AS TIMESTAMP), TIMESTAMP '9999-12-31 00:00:00') AS effective_end,
           next_change IS NULL AS is_current
    FROM spans
    WHERE rk = 1
)
SELECT h.customer_id,
       CAST(count(*) AS BIGINT) AS n_versions,
       CAST(count(*) FILTER (WHERE h.is_current) AS BIGINT) AS n_current,
       min(h.effective_start) AS first_start,
       max(h.effective_start) AS last_start,
       bool_or(EXISTS (
           SELECT 1 FROM history o
           WHERE o.customer_id = h.customer_id AND o.customer_sk <> h.customer_sk
             AND o.effective_start < h.effective_end AND h.effective_start < o.effective_end
       )) AS overlapping
FROM history h
GROUP BY h.customer_id
