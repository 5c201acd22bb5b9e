-- standalone
WITH RECURSIVE loads AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY ts) AS i FROM (
        SELECT 'customers' AS table_name, ingestion_timestamp AS ts, count(*) AS n FROM bronze_customers GROUP BY ALL
        UNION ALL SELECT 'orders', ingestion_timestamp, count(*) FROM bronze_orders GROUP BY ALL
        UNION ALL SELECT 'opportunities', ingestion_timestamp, count(*) FROM bronze_opportunities GROUP BY ALL)
),
judged AS (
    SELECT table_name, ts, n, i, true AS accepted, n AS measure FROM loads WHERE i = 1
    UNION ALL
    SELECT l.table_name, l.ts, l.n, l.i, 10 * l.n >= 9 * j.measure, CASE WHEN 10 * l.n >= 9 * j.measure THEN l.n ELSE j.measure END
    FROM loads l JOIN judged j ON l.table_name = j.table_name AND l.i = j.i + 1
)
SELECT table_name, ts AS ingestion_timestamp, n AS row_count, accepted FROM judged
