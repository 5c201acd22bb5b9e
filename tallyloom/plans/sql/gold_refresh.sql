SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_sales_rep', count(*) FROM dim_sales_rep
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_phase', count(*) FROM dim_phase
UNION ALL SELECT 'orders_fact', count(*) FROM orders_fact
UNION ALL SELECT 'opportunities_fact', count(*) FROM opportunities_fact
