SELECT o.customerid, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(CASE WHEN regexp_full_match(o.orderamt, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                     THEN try_cast(trim(o.orderamt, ' ') AS DECIMAL(18, 2)) END) AS DECIMAL(38, 2)) AS revenue
FROM bo_one o
WHERE regexp_full_match(o.orderid, ' *[+-]?[0-9]+ *') AND try_cast(trim(o.orderid, ' ') AS BIGINT) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customerid = lower(trim(o.customerid, ' ')))
GROUP BY o.customerid
