SELECT p.customer_id, c.customer_name, p.orders, p.revenue,
       CAST(rank() OVER (ORDER BY p.revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_amt) AS DECIMAL(38, 2)) AS revenue
      FROM orders_fact GROUP BY customer_id) p
LEFT JOIN dim_customer c ON p.customer_id = c.customer_id
