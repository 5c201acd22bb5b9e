SELECT t.stage, t.n AS rows, CAST(coalesce(t.amt, 0) AS DECIMAL(38, 2)) AS revenue,
       CAST(p.n - t.n AS BIGINT) AS dropped_rows, CAST(coalesce(p.amt, 0) - coalesce(t.amt, 0) AS DECIMAL(38, 2)) AS dropped_revenue
FROM (
    SELECT 'loaded' AS stage, 'loaded' AS previous, count(*) AS n,
           sum(CASE WHEN regexp_full_match(orderamt, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast(trim(orderamt, ' ') AS DECIMAL(18, 2)) END) AS amt FROM bo_latest
    UNION ALL SELECT 'cleansed', 'loaded', count(*), sum(orderamt) FROM silver_orders
    UNION ALL SELECT 'identified', 'cleansed', count(*), sum(orderamt) FROM silver_orders WHERE NOT orderid_is_null
    UNION ALL SELECT 'fact', 'identified', count(*), sum(order_amt) FROM orders_fact
    UNION ALL SELECT 'by_month', 'fact', count(*), sum(order_amt) FROM orders_fact JOIN dim_date USING (date_key)
    UNION ALL SELECT 'by_state', 'fact', count(*), sum(order_amt) FROM orders_fact JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'by_rep', 'fact', count(*), sum(order_amt) FROM orders_fact JOIN dim_sales_rep USING (sales_rep_key)
) t JOIN (
    SELECT 'loaded' AS stage, count(*) AS n,
           sum(CASE WHEN regexp_full_match(orderamt, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast(trim(orderamt, ' ') AS DECIMAL(18, 2)) END) AS amt FROM bo_latest
    UNION ALL SELECT 'cleansed', count(*), sum(orderamt) FROM silver_orders
    UNION ALL SELECT 'identified', count(*), sum(orderamt) FROM silver_orders WHERE NOT orderid_is_null
    UNION ALL SELECT 'fact', count(*), sum(order_amt) FROM orders_fact
) p ON t.previous = p.stage
