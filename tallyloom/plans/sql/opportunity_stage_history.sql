-- standalone
WITH per_load AS (
    SELECT k, ingestion_timestamp,
           upper(trim(regexp_replace(lower(trim(phase, ' ')), '^[0-9]+- *', ''), ' ')) AS status,
           CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(amount, ' ') AS DECIMAL(18, 2)) END AS amount
    FROM (
        SELECT *, lower(trim(opportunityid, ' ')) AS k,
               row_number() OVER (PARTITION BY lower(trim(opportunityid, ' ')), ingestion_timestamp ORDER BY opportunityid ASC NULLS LAST,
                   customerid ASC NULLS LAST, state ASC NULLS LAST, salesrep ASC NULLS LAST, phase ASC NULLS LAST,
                   amount ASC NULLS LAST, date ASC NULLS LAST) AS rn
        FROM bronze_opportunities WHERE opportunityid IS NOT NULL) WHERE rn = 1
),
loads AS (SELECT ts, row_number() OVER (ORDER BY ts) AS i FROM (SELECT DISTINCT ingestion_timestamp AS ts FROM bronze_opportunities)),
rows AS (SELECT p.*, l.i FROM per_load p JOIN loads l ON p.ingestion_timestamp = l.ts),
marked AS (
    SELECT *, CASE WHEN lag(i) OVER w = i - 1 AND lag(status) OVER w IS NOT DISTINCT FROM status
                    AND lag(amount) OVER w IS NOT DISTINCT FROM amount THEN 0 ELSE 1 END AS start
    FROM rows WINDOW w AS (PARTITION BY k ORDER BY i)
),
versions AS (SELECT *, sum(start) OVER (PARTITION BY k ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM marked),
runs AS (
    SELECT k, v, min(ingestion_timestamp) AS valid_from, max(i) AS last_i, arg_min(status, i) AS status, arg_min(amount, i) AS amount
    FROM versions GROUP BY k, v
)
SELECT r.k AS opportunityid, r.status, r.amount, r.valid_from, l.ts AS valid_to, l.ts IS NULL AS is_current
FROM runs r LEFT JOIN loads l ON l.i = r.last_i + 1
