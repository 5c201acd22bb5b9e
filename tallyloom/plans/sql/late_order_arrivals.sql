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
firsts AS (
    SELECT p.k, p.ingestion_timestamp AS first_seen,
           CASE WHEN regexp_full_match(p.orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(p.orderdate AS DATE) END AS orderdate,
           CAST(timezone('UTC', l.prev) AS DATE) AS prev_day
    FROM per_load p JOIN loads l ON p.ingestion_timestamp = l.ts
    WHERE p.ingestion_timestamp = (SELECT min(ingestion_timestamp) FROM per_load q WHERE q.k = p.k)
)
SELECT k AS orderid, orderdate, first_seen, CAST(prev_day - orderdate AS INTEGER) AS days_late
FROM firsts WHERE prev_day IS NOT NULL AND orderdate < prev_day
