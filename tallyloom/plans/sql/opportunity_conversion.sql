SELECT CAST(count(*) AS BIGINT) AS opportunities,
       CAST(count(gap) AS BIGINT) AS converted,
       CAST(count(gap) AS DOUBLE) / nullif(count(*), 0) AS conversion_rate,
       avg(gap) AS avg_days_to_order
FROM (
    SELECT o.opportunity_id,
        (SELECT min(CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) - o.date)
         FROM orders_fact f
         WHERE f.customer_id = o.customer_id AND f.date_key IS NOT NULL
           AND CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) BETWEEN o.date AND o.date + 90) AS gap
    FROM opportunities_fact o WHERE o.date IS NOT NULL)
