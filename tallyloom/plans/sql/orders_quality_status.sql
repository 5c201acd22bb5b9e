SELECT orderid, customerid, orderamt, dq_issues,
       CASE WHEN coalesce(orderid_is_null OR is_duplicate OR orderamt_is_null OR orderamt_invalid OR quantity_is_null OR quantity_invalid, false)
                 OR coalesce(orderid_is_null, false) OR coalesce(is_duplicate, false) OR coalesce(orderamt_is_null, false)
                 OR coalesce(orderamt_invalid, false) OR coalesce(quantity_is_null, false) OR coalesce(quantity_invalid, false) THEN 'FAIL'
            WHEN len(dq_issues) > 0 THEN 'WARN' ELSE 'PASS' END AS dq_status
FROM (
    SELECT *, list_filter([
        CASE WHEN orderid_is_null THEN 'missing_orderid' END,
        CASE WHEN is_duplicate THEN 'duplicate_orderid' END,
        CASE WHEN orderamt_is_null THEN 'missing_orderamt' END,
        CASE WHEN orderamt_invalid THEN 'negative_orderamt' END,
        CASE WHEN quantity_is_null THEN 'missing_quantity' END,
        CASE WHEN quantity_invalid THEN 'invalid_quantity' END,
        CASE WHEN customerid_is_null THEN 'missing_customerid' END,
        CASE WHEN is_orphan THEN 'orphan_customer' END,
        CASE WHEN is_large_deal_suspicious THEN 'large_deal' END,
        CASE WHEN invalid_salesrep THEN 'invalid_salesrep' END,
        CASE WHEN productid_is_null THEN 'missing_productid' END,
        CASE WHEN orderdate_is_null THEN 'missing_orderdate' END], lambda x: x IS NOT NULL) AS dq_issues
    FROM silver_orders)
