SELECT customer_id, min(d) AS first_order_date, max(d) AS last_order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(order_amt) AS DECIMAL(38, 2)) AS revenue, CAST(DATE '2024-10-22' - max(d) AS INTEGER) AS days_since_last_order
FROM (SELECT customer_id, order_amt, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM orders_fact WHERE date_key IS NOT NULL)
WHERE d BETWEEN DATE '2021-01-01' AND DATE '2024-10-22'
GROUP BY customer_id
