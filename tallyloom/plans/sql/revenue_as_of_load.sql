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
typed AS (
    SELECT ingestion_timestamp,
           CASE WHEN regexp_full_match(orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(orderdate AS DATE) END AS d,
           CASE WHEN regexp_full_match(orderamt, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(orderamt, ' ') AS DECIMAL(18, 2)) END AS amt
    FROM per_load
)
SELECT ingestion_timestamp, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(amt) AS DECIMAL(38, 2)) AS revenue
FROM typed WHERE d IS NOT NULL GROUP BY 1, 2
