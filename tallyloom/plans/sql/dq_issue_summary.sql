SELECT table_name, issue, severity, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT 'customers' AS table_name, unnest(list_filter([
        CASE WHEN customerid_is_null THEN 'missing_customerid' END, CASE WHEN is_duplicate THEN 'duplicate_customerid' END,
        CASE WHEN customername_is_null THEN 'missing_customername' END, CASE WHEN state IS NULL THEN 'missing_state' END,
        CASE WHEN invalid_state THEN 'invalid_state' END], lambda x: x IS NOT NULL)) AS issue
    FROM silver_customers
    UNION ALL
    SELECT 'orders', unnest(list_filter([
        CASE WHEN orderid_is_null THEN 'missing_orderid' END, CASE WHEN is_duplicate THEN 'duplicate_orderid' END,
        CASE WHEN orderamt_is_null THEN 'missing_orderamt' END, CASE WHEN orderamt_invalid THEN 'negative_orderamt' END,
        CASE WHEN quantity_is_null THEN 'missing_quantity' END, CASE WHEN quantity_invalid THEN 'invalid_quantity' END,
        CASE WHEN customerid_is_null THEN 'missing_customerid' END, CASE WHEN is_orphan THEN 'orphan_customer' END,
        CASE WHEN is_large_deal_suspicious THEN 'large_deal' END, CASE WHEN invalid_salesrep THEN 'invalid_salesrep' END,
        CASE WHEN productid_is_null THEN 'missing_productid' END, CASE WHEN orderdate_is_null THEN 'missing_orderdate' END], lambda x: x IS NOT NULL))
    FROM silver_orders
    UNION ALL
    SELECT 'opportunities', unnest(list_filter([
        CASE WHEN opportunityid_is_null THEN 'missing_opportunityid' END, CASE WHEN is_duplicate THEN 'duplicate_opportunityid' END,
        CASE WHEN amount IS NULL THEN 'missing_amount' END, CASE WHEN amount_invalid THEN 'negative_amount' END,
        CASE WHEN customerid_is_null THEN 'missing_customerid' END, CASE WHEN is_orphan THEN 'orphan_customer' END,
        CASE WHEN is_large_deal_suspicious THEN 'large_deal' END, CASE WHEN invalid_salesrep THEN 'invalid_salesrep' END,
        CASE WHEN state IS NULL THEN 'missing_state' END,
        CASE WHEN state IS NOT NULL AND upper(state) NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT') THEN 'invalid_state' END],
        lambda x: x IS NOT NULL))
    FROM silver_opportunities) x
JOIN (VALUES ('customers', 'missing_customerid', 'FAIL'), ('customers', 'duplicate_customerid', 'FAIL'),
             ('customers', 'missing_customername', 'WARN'), ('customers', 'missing_state', 'WARN'), ('customers', 'invalid_state', 'WARN'),
             ('orders', 'missing_orderid', 'FAIL'), ('orders', 'duplicate_orderid', 'FAIL'), ('orders', 'missing_orderamt', 'FAIL'),
             ('orders', 'negative_orderamt', 'FAIL'), ('orders', 'missing_quantity', 'FAIL'), ('orders', 'invalid_quantity', 'FAIL'),
             ('orders', 'missing_customerid', 'WARN'), ('orders', 'orphan_customer', 'WARN'), ('orders', 'large_deal', 'WARN'),
             ('orders', 'invalid_salesrep', 'WARN'), ('orders', 'missing_productid', 'WARN'), ('orders', 'missing_orderdate', 'WARN'),
             ('opportunities', 'missing_opportunityid', 'FAIL'), ('opportunities', 'duplicate_opportunityid', 'FAIL'),
             ('opportunities', 'missing_amount', 'FAIL'), ('opportunities', 'negative_amount', 'FAIL'),
             ('opportunities', 'missing_customerid', 'WARN'), ('opportunities', 'orphan_customer', 'WARN'),
             ('opportunities', 'large_deal', 'WARN'), ('opportunities', 'invalid_salesrep', 'WARN'),
             ('opportunities', 'missing_state', 'WARN'), ('opportunities', 'invalid_state', 'WARN')) s(t, i, severity)
  ON x.table_name = s.t AND x.issue = s.i
GROUP BY table_name, issue, severity
