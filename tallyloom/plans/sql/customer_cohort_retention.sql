, counted AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('quarter', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS q
    FROM orders_fact WHERE date_key BETWEEN 20210101 AND 20241022
),
cohorts AS (SELECT customer_id, min(q) AS cohort_quarter FROM counted GROUP BY customer_id),
sizes AS (SELECT cohort_quarter, count(*) AS customers FROM cohorts GROUP BY cohort_quarter),
quarters AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2024-10-01', INTERVAL 3 MONTH)) AS DATE) AS q),
active AS (SELECT cohort_quarter, q, count(*) AS active FROM counted JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT s.cohort_quarter, CAST(datediff('quarter', s.cohort_quarter, quarters.q) AS INTEGER) AS quarters_since, s.customers,
       coalesce(a.active, 0) AS active, CAST(coalesce(a.active, 0) AS DOUBLE) / s.customers AS retention
FROM sizes s JOIN quarters ON quarters.q >= s.cohort_quarter
LEFT JOIN active a ON a.cohort_quarter = s.cohort_quarter AND a.q = quarters.q
