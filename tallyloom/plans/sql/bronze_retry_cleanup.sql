-- standalone
WITH contents AS (
    SELECT 'customers' AS table_name, ingestion_timestamp, md5(string_agg(r, '|' ORDER BY r)) AS content, count(*) AS row_count
    FROM (SELECT ingestion_timestamp, CAST([customerid, customername, city, state, postcode] AS VARCHAR) AS r FROM bronze_customers) GROUP BY 2
    UNION ALL
    SELECT 'orders', ingestion_timestamp, md5(string_agg(r, '|' ORDER BY r)), count(*)
    FROM (SELECT ingestion_timestamp, CAST([orderid, customerid, productid, orderdate, quantity, orderamt, salesrep] AS VARCHAR) AS r FROM bronze_orders) GROUP BY 2
    UNION ALL
    SELECT 'opportunities', ingestion_timestamp, md5(string_agg(r, '|' ORDER BY r)), count(*)
    FROM (SELECT ingestion_timestamp, CAST([opportunityid, customerid, state, salesrep, phase, amount, date] AS VARCHAR) AS r FROM bronze_opportunities) GROUP BY 2
)
SELECT table_name, ingestion_timestamp, row_count,
       coalesce(content = lag(content) OVER (PARTITION BY table_name ORDER BY ingestion_timestamp), false) AS repeated
FROM contents
