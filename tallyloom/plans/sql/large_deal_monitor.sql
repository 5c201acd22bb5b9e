SELECT 'order' AS source, CAST(orderid AS VARCHAR) AS record_id, customerid, orderamt AS amount, orderdate AS date, salesrep
FROM silver_orders WHERE is_large_deal_suspicious
UNION ALL
SELECT 'opportunity', opportunityid, customerid, amount, date, salesrep
FROM silver_opportunities WHERE is_large_deal_suspicious
