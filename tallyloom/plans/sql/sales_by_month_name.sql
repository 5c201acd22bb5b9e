SELECT d.month_name, CAST(sum(f.order_amt) AS DECIMAL(38, 2)) AS total_sales
FROM orders_fact f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.month_name ORDER BY d.month_name
