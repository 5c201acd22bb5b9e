-- standalone
SELECT orderid_t AS orderid, customerid, productid, orderdate_t AS orderdate, quantity_t AS quantity, orderamt_t AS orderamt,
       salesrep, ingestion_timestamp,
       list_filter([CASE WHEN orderid IS NOT NULL AND orderid_t IS NULL THEN 'orderid' END,
                    CASE WHEN orderdate IS NOT NULL AND orderdate_t IS NULL THEN 'orderdate' END,
                    CASE WHEN quantity IS NOT NULL AND quantity_t IS NULL THEN 'quantity' END,
                    CASE WHEN orderamt IS NOT NULL AND orderamt_t IS NULL THEN 'orderamt' END], lambda x: x IS NOT NULL) AS failed_columns
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(orderid, ' *[+-]?[0-9]+ *') THEN try_cast(trim(orderid, ' ') AS BIGINT) END AS orderid_t,
        CASE WHEN regexp_full_match(orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(orderdate AS DATE) END AS orderdate_t,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(quantity, ' ') AS DOUBLE) END AS quantity_t,
        CASE WHEN regexp_full_match(orderamt, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(orderamt, ' ') AS DECIMAL(18, 2)) END AS orderamt_t
    FROM bronze_orders)
