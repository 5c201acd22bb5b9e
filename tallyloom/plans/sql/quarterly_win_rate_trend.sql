SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, CAST(count(*) AS BIGINT) AS opportunities,
       CAST(count(*) FILTER (WHERE status = 'CLOSED WON') AS BIGINT) AS won,
       CAST(count(*) FILTER (WHERE status = 'CLOSED LOST') AS BIGINT) AS lost,
       CAST(count(*) FILTER (WHERE status = 'CLOSED WON') AS DOUBLE) / nullif(count(*) FILTER (WHERE status IN ('CLOSED WON', 'CLOSED LOST')), 0) AS win_rate
FROM opportunities_fact WHERE date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
