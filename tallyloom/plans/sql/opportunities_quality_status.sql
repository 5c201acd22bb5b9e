SELECT opportunityid, customerid, amount, dq_issues,
       CASE WHEN coalesce(opportunityid_is_null, false) OR coalesce(is_duplicate, false) OR amount IS NULL
                 OR coalesce(amount_invalid, false) THEN 'FAIL'
            WHEN len(dq_issues) > 0 THEN 'WARN' ELSE 'PASS' END AS dq_status
FROM (
    SELECT *, list_filter([
        CASE WHEN opportunityid_is_null THEN 'missing_opportunityid' END,
        CASE WHEN is_duplicate THEN 'duplicate_opportunityid' END,
        CASE WHEN amount IS NULL THEN 'missing_amount' END,
        CASE WHEN amount_invalid THEN 'negative_amount' END,
        CASE WHEN customerid_is_null THEN 'missing_customerid' END,
        CASE WHEN is_orphan THEN 'orphan_customer' END,
        CASE WHEN is_large_deal_suspicious THEN 'large_deal' END,
        CASE WHEN invalid_salesrep THEN 'invalid_salesrep' END,
        CASE WHEN state IS NULL THEN 'missing_state' END,
        CASE WHEN state IS NOT NULL AND upper(state) NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT') THEN 'invalid_state' END
        ], lambda x: x IS NOT NULL) AS dq_issues
    FROM silver_opportunities)
