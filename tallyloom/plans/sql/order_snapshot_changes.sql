-- standalone
WITH keyed AS (
    SELECT *, CASE WHEN regexp_full_match(orderid, ' *[+-]?[0-9]+ *') THEN try_cast(trim(orderid, ' ') AS BIGINT) END AS k
    FROM bronze_orders
),
per_load AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY k, ingestion_timestamp ORDER BY orderid ASC NULLS LAST, customerid ASC NULLS LAST,
                   productid ASC NULLS LAST, orderdate ASC NULLS LAST, quantity ASC NULLS LAST, orderamt ASC NULLS LAST,
                   salesrep ASC NULLS LAST) AS rn
        FROM keyed WHERE k IS NOT NULL) WHERE rn = 1
),
loads AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM (SELECT DISTINCT ingestion_timestamp AS ts FROM bronze_orders)),
n AS (SELECT p.*, l.ts AS at FROM per_load p JOIN loads l ON p.ingestion_timestamp = l.ts WHERE l.prev IS NOT NULL),
o AS (SELECT p.*, l.ts AS at FROM per_load p JOIN loads l ON p.ingestion_timestamp = l.prev)
SELECT * FROM (
    SELECT coalesce(n.k, o.k) AS orderid, coalesce(n.at, o.at) AS ingestion_timestamp,
           CASE WHEN o.k IS NULL THEN 'inserted' WHEN n.k IS NULL THEN 'deleted'
                WHEN n.customerid IS DISTINCT FROM o.customerid OR n.productid IS DISTINCT FROM o.productid
                  OR n.orderdate IS DISTINCT FROM o.orderdate OR n.quantity IS DISTINCT FROM o.quantity
                  OR n.orderamt IS DISTINCT FROM o.orderamt OR n.salesrep IS DISTINCT FROM o.salesrep THEN 'updated' END AS change
    FROM n FULL OUTER JOIN o ON n.k = o.k AND n.at = o.at)
WHERE change IS NOT NULL
