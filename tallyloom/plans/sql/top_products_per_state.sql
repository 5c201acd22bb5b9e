SELECT state, product_rank, product_id, revenue FROM (
    SELECT state, product_id, revenue,
           CAST(row_number() OVER (PARTITION BY state ORDER BY revenue DESC NULLS LAST, product_id ASC) AS INTEGER) AS product_rank
    FROM (SELECT c.state, f.product_id, CAST(sum(f.order_amt) AS DECIMAL(38, 2)) AS revenue
          FROM orders_fact f JOIN dim_customer c ON f.customer_id = c.customer_id
          WHERE f.product_id IS NOT NULL
          GROUP BY c.state, f.product_id))
WHERE product_rank <= 5
