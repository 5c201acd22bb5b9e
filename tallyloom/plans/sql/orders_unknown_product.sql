SELECT product_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_amt) AS DECIMAL(38, 2)) AS revenue
FROM orders_fact
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT lower(trim(product_id, ' ')) FROM product_master WHERE product_id IS NOT NULL)
GROUP BY product_id
