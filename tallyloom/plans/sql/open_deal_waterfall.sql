-- standalone
WITH deals AS (
    SELECT k, ingestion_timestamp AS ts, status, coalesce(amount, 0) AS amount,
           coalesce(status NOT IN ('CLOSED WON', 'CLOSED LOST'), false) AS opened
    FROM (
        SELECT *, lower(trim(opportunityid, ' ')) AS k,
               upper(trim(regexp_replace(lower(trim(phase, ' ')), '^[0-9]+- *', ''), ' ')) AS status,
               row_number() OVER (PARTITION BY lower(trim(opportunityid, ' ')), ingestion_timestamp ORDER BY opportunityid ASC NULLS LAST,
                   customerid ASC NULLS LAST, state ASC NULLS LAST, salesrep ASC NULLS LAST, phase ASC NULLS LAST,
                   raw_amount ASC NULLS LAST, date ASC NULLS LAST) AS rn
        FROM (SELECT * EXCLUDE (amount), amount AS raw_amount,
                     CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                          THEN try_cast(trim(amount, ' ') AS DECIMAL(18, 2)) END AS amount FROM bronze_opportunities) b
        WHERE opportunityid IS NOT NULL) WHERE rn = 1
),
loads AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS before FROM (SELECT DISTINCT ingestion_timestamp AS ts FROM bronze_opportunities)),
older AS (SELECT l.ts, d.k, d.amount, d.opened FROM loads l JOIN deals d ON d.ts = l.before),
newer AS (SELECT l.ts, d.k, d.amount, d.opened, d.status FROM loads l JOIN deals d ON d.ts = l.ts WHERE l.before IS NOT NULL),
pairs AS (
    SELECT ts, o.amount AS was, n.amount AS now, coalesce(o.opened, false) AS was_open, coalesce(n.opened, false) AS now_open, n.status
    FROM older o FULL JOIN newer n USING (ts, k)
)
SELECT l.ts AS ingestion_timestamp,
    CAST(coalesce(sum(was) FILTER (was_open), 0) AS DECIMAL(38, 2)) AS opening_value,
    CAST(coalesce(sum(now) FILTER (now_open AND NOT was_open), 0) AS DECIMAL(38, 2)) AS added_value,
    CAST(coalesce(sum(now - was) FILTER (was_open AND status IS NOT NULL), 0) AS DECIMAL(38, 2)) AS revised_value,
    CAST(coalesce(sum(now) FILTER (was_open AND status = 'CLOSED WON'), 0) AS DECIMAL(38, 2)) AS won_value,
    CAST(coalesce(sum(now) FILTER (was_open AND status = 'CLOSED LOST'), 0) AS DECIMAL(38, 2)) AS lost_value,
    CAST(coalesce(sum(was) FILTER (was_open AND status IS NULL), 0) AS DECIMAL(38, 2)) AS removed_value,
    CAST(coalesce(sum(now) FILTER (now_open), 0) AS DECIMAL(38, 2)) AS closing_value
FROM loads l LEFT JOIN pairs p ON p.ts = l.ts
WHERE l.before IS NOT NULL GROUP BY l.ts
