-- Whether each snapshot's customer ids are unique.
SELECT snapshot_date, CAST(sum(n) AS BIGINT) AS customers, CAST(count(customer_id) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_ids, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT snapshot_date, customer_id, count(*) AS n FROM customer_snapshots GROUP BY 1, 2) AS c
GROUP BY snapshot_date
