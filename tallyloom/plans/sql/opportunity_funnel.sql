SELECT status, CAST(count(opportunity_id) AS BIGINT) AS opps FROM opportunities_fact GROUP BY status
