SELECT d.day_of_week, d.day_name, CAST(count(*) AS BIGINT) AS orders, CAST(sum(f.order_amt) AS DECIMAL(38, 2)) AS revenue
FROM orders_fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.day_of_week, d.day_name ORDER BY d.day_of_week
