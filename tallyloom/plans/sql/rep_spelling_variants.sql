-- standalone
SELECT canonical, list_sort(list(DISTINCT salesrep)) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM (
    SELECT salesrep, lower(regexp_replace(trim(salesrep, ' '), ' {2,}', ' ', 'g')) AS canonical
    FROM (SELECT salesrep FROM bronze_orders WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_orders)
          UNION ALL
          SELECT salesrep FROM bronze_opportunities WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_opportunities)))
WHERE canonical IS NOT NULL AND canonical <> ''
GROUP BY canonical HAVING count(DISTINCT salesrep) >= 2
