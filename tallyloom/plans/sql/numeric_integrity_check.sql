WITH
bo_latest AS (SELECT * FROM bronze_orders WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_orders)),
bo_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY customerid ASC NULLS LAST, productid ASC NULLS LAST,
            orderdate ASC NULLS LAST, quantity ASC NULLS LAST, orderamt ASC NULLS LAST, salesrep ASC NULLS LAST) AS rn
        FROM bo_latest) WHERE rn = 1
),
flags AS (
    SELECT orderid, quantity, orderamt,
           orderamt IS NOT NULL AND NOT regexp_full_match(orderamt, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') AS amount_not_numeric,
           quantity IS NOT NULL AND NOT coalesce(regexp_full_match(quantity, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
               AND CAST(trim(quantity, ' ') AS DOUBLE) = floor(CAST(trim(quantity, ' ') AS DOUBLE)), false) AS quantity_not_whole
    FROM bo_one
)
SELECT * FROM flags WHERE amount_not_numeric OR quantity_not_whole
