SELECT status, CAST(count(*) AS BIGINT) AS opportunities, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_amount
FROM opportunities_fact GROUP BY status
