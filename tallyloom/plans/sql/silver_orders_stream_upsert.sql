-- standalone
SELECT k AS orderid, lower(trim(customerid, ' ')) AS customerid, lower(trim(productid, ' ')) AS productid,
       CASE WHEN regexp_full_match(orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(orderdate AS DATE) END AS orderdate,
       CASE WHEN regexp_full_match(quantity, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(quantity, ' ') AS DOUBLE) END AS quantity,
       CASE WHEN regexp_full_match(orderamt, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(orderamt, ' ') AS DECIMAL(18, 2)) END AS orderamt,
       lower(trim(salesrep, ' ')) AS salesrep, ingestion_timestamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY ingestion_timestamp DESC, orderid ASC NULLS LAST, customerid ASC NULLS LAST,
               productid ASC NULLS LAST, orderdate ASC NULLS LAST, quantity ASC NULLS LAST, orderamt ASC NULLS LAST, salesrep ASC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(orderid, ' *[+-]?[0-9]+ *') THEN try_cast(trim(orderid, ' ') AS BIGINT) END AS k FROM bronze_orders)
    WHERE k IS NOT NULL)
WHERE rn = 1
