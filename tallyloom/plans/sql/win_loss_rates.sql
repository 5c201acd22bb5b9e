SELECT r.salesrep,
       CAST(count(*) FILTER (WHERE o.status = 'CLOSED WON') AS BIGINT) AS won,
       CAST(count(*) FILTER (WHERE o.status = 'CLOSED LOST') AS BIGINT) AS lost,
       CAST(count(*) FILTER (WHERE o.status = 'CLOSED WON') AS DOUBLE) / nullif(count(*) FILTER (WHERE o.status IN ('CLOSED WON', 'CLOSED LOST')), 0) AS win_rate,
       CAST(count(*) FILTER (WHERE o.status = 'CLOSED LOST') AS DOUBLE) / nullif(count(*) FILTER (WHERE o.status IN ('CLOSED WON', 'CLOSED LOST')), 0) AS loss_rate
FROM opportunities_fact o LEFT JOIN dim_sales_rep r ON o.sales_rep_key = r.sales_rep_key
GROUP BY r.salesrep
