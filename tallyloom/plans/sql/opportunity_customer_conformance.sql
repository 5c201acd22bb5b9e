SELECT opportunityid, customerid, upper(state) AS state_code,
       customerid IS NULL OR customerid NOT IN (SELECT customerid FROM silver_customers WHERE customerid IS NOT NULL) AS is_orphan_customer,
       CASE WHEN state IS NULL THEN NULL ELSE upper(state) NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT') END AS invalid_state
FROM silver_opportunities
