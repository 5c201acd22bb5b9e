SELECT customerid, customername, state, dq_issues,
       CASE WHEN coalesce(customerid_is_null, false) OR coalesce(is_duplicate, false) THEN 'FAIL'
            WHEN len(dq_issues) > 0 THEN 'WARN' ELSE 'PASS' END AS dq_status
FROM (
    SELECT *, list_filter([
        CASE WHEN customerid_is_null THEN 'missing_customerid' END,
        CASE WHEN is_duplicate THEN 'duplicate_customerid' END,
        CASE WHEN customername_is_null THEN 'missing_customername' END,
        CASE WHEN state IS NULL THEN 'missing_state' END,
        CASE WHEN invalid_state THEN 'invalid_state' END], lambda x: x IS NOT NULL) AS dq_issues
    FROM silver_customers)
