SELECT customer_name, CAST(round(total, 2) AS DECIMAL(38, 2)) AS Top_Customer FROM (
    SELECT c.customer_name, sum(f.order_amt) AS total
    FROM orders_fact f JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.customer_name
    ORDER BY total DESC NULLS LAST, c.customer_name ASC
    LIMIT 5)
