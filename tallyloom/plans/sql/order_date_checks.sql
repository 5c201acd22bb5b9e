WITH
bo_latest AS (SELECT * FROM bronze_orders WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_orders)),
bo_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY customerid ASC NULLS LAST, productid ASC NULLS LAST,
            orderdate ASC NULLS LAST, quantity ASC NULLS LAST, orderamt ASC NULLS LAST, salesrep ASC NULLS LAST) AS rn
        FROM bo_latest) WHERE rn = 1
),
parsed AS (
    SELECT orderid, orderdate,
           CASE WHEN regexp_full_match(orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(orderdate AS DATE) END AS d
    FROM bo_one
),
flags AS (
    SELECT orderid, orderdate,
           orderdate IS NOT NULL AND d IS NULL AS date_unparseable,
           coalesce(d IN (DATE '1900-01-01', DATE '9999-12-31'), false) AS date_placeholder,
           coalesce(d NOT IN (DATE '1900-01-01', DATE '9999-12-31') AND d > DATE '2025-01-20', false) AS date_future
    FROM parsed
)
SELECT * FROM flags WHERE date_unparseable OR date_placeholder OR date_future
