-- standalone
WITH deals AS (
    SELECT k, ingestion_timestamp AS ts, status, amount,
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
latest AS (SELECT * FROM deals WHERE ts = (SELECT max(ingestion_timestamp) FROM bronze_opportunities)),
still_open AS (
    SELECT status, count(*) AS open_deals, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS open_value FROM latest WHERE opened GROUP BY status
),
had AS (SELECT DISTINCT k, status FROM deals WHERE opened AND ts < (SELECT max(ingestion_timestamp) FROM bronze_opportunities)),
past AS (
    SELECT had.status, count(*) AS closed_deals, avg(CAST(latest.status = 'CLOSED WON' AS INTEGER)) AS win_rate
    FROM had JOIN latest USING (k) WHERE latest.status IN ('CLOSED WON', 'CLOSED LOST') GROUP BY had.status
)
SELECT status, open_deals, open_value, coalesce(closed_deals, 0) AS closed_deals, win_rate, CAST(open_value AS DOUBLE) * win_rate AS expected_value
FROM still_open LEFT JOIN past USING (status)
