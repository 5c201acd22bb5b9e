SELECT c.state,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(coalesce(o.orders, 0)) AS BIGINT) AS orders,
       CAST(sum(o.revenue) AS DECIMAL(38, 2)) AS revenue,
       CAST(sum(coalesce(p.opportunities, 0)) AS BIGINT) AS opportunities,
       CAST(sum(coalesce(p.won, 0)) AS BIGINT) AS won,
       CAST(sum(coalesce(p.lost, 0)) AS BIGINT) AS lost,
       CAST(sum(coalesce(p.won, 0)) AS DOUBLE) / nullif(sum(coalesce(p.won, 0)) + sum(coalesce(p.lost, 0)), 0) AS win_rate
FROM dim_customer c
LEFT JOIN (SELECT customer_id, count(*) AS orders, sum(order_amt) AS revenue FROM orders_fact GROUP BY customer_id) o
  ON o.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS opportunities, count(*) FILTER (WHERE status = 'CLOSED WON') AS won,
                  count(*) FILTER (WHERE status = 'CLOSED LOST') AS lost FROM opportunities_fact GROUP BY customer_id) p
  ON p.customer_id = c.customer_id
GROUP BY c.state
