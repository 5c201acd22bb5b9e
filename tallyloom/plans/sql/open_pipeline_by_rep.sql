SELECT r.salesrep, CAST(count(*) AS BIGINT) AS open_opportunities, CAST(sum(f.amount) AS DECIMAL(38, 2)) AS open_value
FROM opportunities_fact f LEFT JOIN dim_sales_rep r ON f.sales_rep_key = r.sales_rep_key
WHERE f.status IS NOT NULL AND f.status NOT IN ('CLOSED WON', 'CLOSED LOST')
GROUP BY r.salesrep
