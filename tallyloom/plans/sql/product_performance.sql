SELECT product_id, CAST(count(*) AS BIGINT) AS orders, sum(quantity) AS units, CAST(sum(order_amt) AS DECIMAL(38, 2)) AS revenue
FROM orders_fact GROUP BY product_id
