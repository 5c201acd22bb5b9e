-- standalone
SELECT k AS opportunityid, customerid, state, salesrep, phase, amount, date, ingestion_timestamp FROM (
    SELECT *, lower(trim(opportunityid, ' ')) AS k,
           row_number() OVER (PARTITION BY lower(trim(opportunityid, ' ')) ORDER BY ingestion_timestamp DESC, opportunityid ASC NULLS LAST,
               customerid ASC NULLS LAST, state ASC NULLS LAST, salesrep ASC NULLS LAST, phase ASC NULLS LAST,
               amount ASC NULLS LAST, date ASC NULLS LAST) AS rn
    FROM bronze_opportunities WHERE opportunityid IS NOT NULL)
WHERE rn = 1
