SELECT c.customer_id, c.customer_name, c.state,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, o.revenue, o.first_order_date, o.last_order_date,
       CAST(coalesce(p.opportunities, 0) AS BIGINT) AS opportunities,
       CAST(coalesce(p.won, 0) AS BIGINT) AS won, CAST(coalesce(p.lost, 0) AS BIGINT) AS lost
FROM dim_customer c
LEFT JOIN (SELECT customer_id, count(*) AS orders, CAST(sum(order_amt) AS DECIMAL(38, 2)) AS revenue,
                  min(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS first_order_date,
                  max(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS last_order_date
           FROM orders_fact GROUP BY customer_id) o ON o.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS opportunities, count(*) FILTER (WHERE status = 'CLOSED WON') AS won,
                  count(*) FILTER (WHERE status = 'CLOSED LOST') AS lost FROM opportunities_fact GROUP BY customer_id) p
  ON p.customer_id = c.customer_id
