SELECT p.category, CAST(count(*) AS BIGINT) AS orders, sum(f.quantity) AS units, CAST(sum(f.order_amt) AS DECIMAL(38, 2)) AS revenue
FROM orders_fact f LEFT JOIN dim_product_detail p ON f.product_id = p.product_id
GROUP BY p.category
