-- standalone
SELECT 'customers' AS table_name, ingestion_timestamp, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE customerid IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT lower(trim(customerid, ' '))) AS BIGINT) AS distinct_keys,
       CAST(count(customerid) - count(DISTINCT lower(trim(customerid, ' '))) AS BIGINT) AS repeated_key_rows
FROM bronze_customers GROUP BY ingestion_timestamp
UNION ALL
SELECT 'orders', ingestion_timestamp, count(*), count(*) FILTER (WHERE orderid IS NULL),
       count(DISTINCT lower(trim(orderid, ' '))), count(orderid) - count(DISTINCT lower(trim(orderid, ' ')))
FROM bronze_orders GROUP BY ingestion_timestamp
UNION ALL
SELECT 'opportunities', ingestion_timestamp, count(*), count(*) FILTER (WHERE opportunityid IS NULL),
       count(DISTINCT lower(trim(opportunityid, ' '))), count(opportunityid) - count(DISTINCT lower(trim(opportunityid, ' ')))
FROM bronze_opportunities GROUP BY ingestion_timestamp
