SELECT r.sales_rep_key, r.salesrep,
    (SELECT c.state FROM orders_fact f JOIN dim_customer c ON f.customer_id = c.customer_id
     WHERE f.sales_rep_key = r.sales_rep_key AND c.state IS NOT NULL
     GROUP BY c.state ORDER BY sum(f.order_amt) DESC NULLS LAST, c.state ASC LIMIT 1) AS region,
    (SELECT CAST(sum(order_amt) AS DECIMAL(38, 2)) FROM orders_fact f WHERE f.sales_rep_key = r.sales_rep_key) AS revenue,
    (SELECT CAST(count(*) AS BIGINT) FROM orders_fact f WHERE f.sales_rep_key = r.sales_rep_key) AS order_count,
    (SELECT CAST(count(*) FILTER (WHERE status = 'CLOSED WON') AS DOUBLE)
            / nullif(count(*) FILTER (WHERE status IN ('CLOSED WON', 'CLOSED LOST')), 0)
     FROM opportunities_fact o WHERE o.sales_rep_key = r.sales_rep_key) AS win_rate
FROM dim_sales_rep r
