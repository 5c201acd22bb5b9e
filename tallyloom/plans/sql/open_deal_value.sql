SELECT state, CAST(count(*) AS BIGINT) AS open_opportunities, CAST(sum(amount) AS DECIMAL(38, 2)) AS open_value
FROM opportunities_fact
WHERE status IS NOT NULL AND status NOT IN ('CLOSED WON', 'CLOSED LOST')
GROUP BY state
