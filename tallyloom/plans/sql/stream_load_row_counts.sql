-- standalone
SELECT table_name, time_bucket(INTERVAL 1 HOUR, ingestion_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ingestion_timestamp) + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS records
FROM (SELECT 'customers' AS table_name, ingestion_timestamp FROM bronze_customers
      UNION ALL SELECT 'orders', ingestion_timestamp FROM bronze_orders
      UNION ALL SELECT 'opportunities', ingestion_timestamp FROM bronze_opportunities)
GROUP BY 1, 2, 3
