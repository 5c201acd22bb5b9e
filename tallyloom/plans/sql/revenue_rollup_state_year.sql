SELECT CASE grouping(c.state, d.year) WHEN 0 THEN 'state_year' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       c.state, d.year, CAST(sum(f.order_amt) AS DECIMAL(38, 2)) AS revenue
FROM orders_fact f JOIN dim_customer c ON f.customer_id = c.customer_id JOIN dim_date d ON f.date_key = d.date_key
GROUP BY ROLLUP (c.state, d.year)
