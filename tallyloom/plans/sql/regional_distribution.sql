SELECT c.state, c.city, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers,
       CAST(count(f.customer_id) AS BIGINT) AS orders, CAST(sum(f.order_amt) AS DECIMAL(38, 2)) AS revenue
FROM dim_customer c LEFT JOIN orders_fact f ON f.customer_id = c.customer_id
GROUP BY c.state, c.city
