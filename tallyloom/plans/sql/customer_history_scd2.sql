-- standalone
WITH per_load AS (
    SELECT k, ingestion_timestamp, lower(trim(customername, ' ')) AS customername, lower(trim(city, ' ')) AS city,
           upper(trim(state, ' ')) AS state
    FROM (
        SELECT *, lower(trim(customerid, ' ')) AS k,
               row_number() OVER (PARTITION BY lower(trim(customerid, ' ')), ingestion_timestamp ORDER BY customerid ASC NULLS LAST,
                   customername ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, postcode ASC NULLS LAST) AS rn
        FROM bronze_customers WHERE customerid IS NOT NULL) WHERE rn = 1
),
loads AS (SELECT ts, row_number() OVER (ORDER BY ts) AS i FROM (SELECT DISTINCT ingestion_timestamp AS ts FROM bronze_customers)),
rows AS (SELECT p.*, l.i FROM per_load p JOIN loads l ON p.ingestion_timestamp = l.ts),
marked AS (
    SELECT *, CASE WHEN lag(i) OVER w = i - 1 AND lag(customername) OVER w IS NOT DISTINCT FROM customername
                    AND lag(city) OVER w IS NOT DISTINCT FROM city AND lag(state) OVER w IS NOT DISTINCT FROM state
                   THEN 0 ELSE 1 END AS start
    FROM rows WINDOW w AS (PARTITION BY k ORDER BY i)
),
versions AS (SELECT *, sum(start) OVER (PARTITION BY k ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM marked),
runs AS (
    SELECT k, v, min(ingestion_timestamp) AS valid_from, max(i) AS last_i,
           arg_min(customername, i) AS customername, arg_min(city, i) AS city, arg_min(state, i) AS state
    FROM versions GROUP BY k, v
)
SELECT r.k AS customerid, r.customername, r.city, r.state, r.valid_from, l.ts AS valid_to, l.ts IS NULL AS is_current
FROM runs r LEFT JOIN loads l ON l.i = r.last_i + 1
