SELECT c.state, CAST(sum(f.order_amt) AS DECIMAL(38, 2)) AS total_revenue
FROM orders_fact f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.state
