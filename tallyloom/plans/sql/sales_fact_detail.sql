SELECT f.*, c.state, f.order_amt AS revenue
FROM orders_fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
