SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM silver_customers
UNION ALL SELECT 'orders', count(*), 'ok' FROM silver_orders
UNION ALL SELECT 'opportunities', count(*), 'ok' FROM silver_opportunities
