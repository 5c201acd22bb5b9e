-- standalone
WITH per_load AS (
    SELECT * FROM (
        SELECT *, lower(trim(customerid, ' ')) AS k,
               row_number() OVER (PARTITION BY lower(trim(customerid, ' ')), ingestion_timestamp ORDER BY customerid ASC NULLS LAST,
                   customername ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, postcode ASC NULLS LAST) AS rn
        FROM bronze_customers WHERE customerid IS NOT NULL) WHERE rn = 1
),
loads AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM (SELECT DISTINCT ingestion_timestamp AS ts FROM bronze_customers)),
n AS (SELECT p.*, l.ts AS at FROM per_load p JOIN loads l ON p.ingestion_timestamp = l.ts WHERE l.prev IS NOT NULL),
o AS (SELECT p.*, l.ts AS at FROM per_load p JOIN loads l ON p.ingestion_timestamp = l.prev)
SELECT * FROM (
    SELECT coalesce(n.k, o.k) AS customerid, coalesce(n.at, o.at) AS ingestion_timestamp,
           CASE WHEN o.k IS NULL THEN 'inserted' WHEN n.k IS NULL THEN 'deleted'
                WHEN n.customername IS DISTINCT FROM o.customername OR n.city IS DISTINCT FROM o.city
                  OR n.state IS DISTINCT FROM o.state OR n.postcode IS DISTINCT FROM o.postcode THEN 'updated' END AS change
    FROM n FULL OUTER JOIN o ON n.k = o.k AND n.at = o.at)
WHERE change IS NOT NULL
