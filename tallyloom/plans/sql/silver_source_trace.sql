WITH
bo_latest AS (SELECT * FROM bronze_orders WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_orders)),
bo_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY customerid ASC NULLS LAST, productid ASC NULLS LAST,
            orderdate ASC NULLS LAST, quantity ASC NULLS LAST, orderamt ASC NULLS LAST, salesrep ASC NULLS LAST) AS rn
        FROM bo_latest) WHERE rn = 1
)
SELECT CASE WHEN regexp_full_match(orderid, ' *[+-]?[0-9]+ *') THEN try_cast(trim(orderid, ' ') AS BIGINT) END AS orderid,
       ingestion_timestamp,
       sha256(
           CASE WHEN orderid IS NULL THEN 'N' ELSE 'V' || octet_length(encode(orderid)) || ':' || orderid END ||
           CASE WHEN customerid IS NULL THEN 'N' ELSE 'V' || octet_length(encode(customerid)) || ':' || customerid END ||
           CASE WHEN productid IS NULL THEN 'N' ELSE 'V' || octet_length(encode(productid)) || ':' || productid END ||
           CASE WHEN orderdate IS NULL THEN 'N' ELSE 'V' || octet_length(encode(orderdate)) || ':' || orderdate END ||
           CASE WHEN quantity IS NULL THEN 'N' ELSE 'V' || octet_length(encode(quantity)) || ':' || quantity END ||
           CASE WHEN orderamt IS NULL THEN 'N' ELSE 'V' || octet_length(encode(orderamt)) || ':' || orderamt END ||
           CASE WHEN salesrep IS NULL THEN 'N' ELSE 'V' || octet_length(encode(salesrep)) || ':' || salesrep END) AS source_hash
FROM bo_one
