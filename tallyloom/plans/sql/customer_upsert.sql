-- standalone
SELECT k AS customerid, customername, city, state, postcode, ingestion_timestamp FROM (
    SELECT *, lower(trim(customerid, ' ')) AS k,
           row_number() OVER (PARTITION BY lower(trim(customerid, ' ')) ORDER BY ingestion_timestamp DESC, customerid ASC NULLS LAST,
               customername ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, postcode ASC NULLS LAST) AS rn
    FROM bronze_customers WHERE customerid IS NOT NULL)
WHERE rn = 1
