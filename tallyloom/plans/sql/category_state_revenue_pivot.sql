SELECT category, NSW, VIC, QLD, WA, SA, TAS, ACT, NT, other_state,
       CAST(NSW + VIC + QLD + WA + SA + TAS + ACT + NT + other_state AS DECIMAL(38, 2)) AS total
FROM (
    SELECT p.category,
        CAST(coalesce(sum(f.order_amt) FILTER (WHERE c.state = 'NSW'), 0) AS DECIMAL(38, 2)) AS NSW,
        CAST(coalesce(sum(f.order_amt) FILTER (WHERE c.state = 'VIC'), 0) AS DECIMAL(38, 2)) AS VIC,
        CAST(coalesce(sum(f.order_amt) FILTER (WHERE c.state = 'QLD'), 0) AS DECIMAL(38, 2)) AS QLD,
        CAST(coalesce(sum(f.order_amt) FILTER (WHERE c.state = 'WA'), 0) AS DECIMAL(38, 2)) AS WA,
        CAST(coalesce(sum(f.order_amt) FILTER (WHERE c.state = 'SA'), 0) AS DECIMAL(38, 2)) AS SA,
        CAST(coalesce(sum(f.order_amt) FILTER (WHERE c.state = 'TAS'), 0) AS DECIMAL(38, 2)) AS TAS,
        CAST(coalesce(sum(f.order_amt) FILTER (WHERE c.state = 'ACT'), 0) AS DECIMAL(38, 2)) AS ACT,
        CAST(coalesce(sum(f.order_amt) FILTER (WHERE c.state = 'NT'), 0) AS DECIMAL(38, 2)) AS NT,
        CAST(coalesce(sum(f.order_amt) FILTER (WHERE c.state IS NULL OR c.state NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT')), 0) AS DECIMAL(38, 2)) AS other_state
    FROM orders_fact f JOIN dim_customer c ON f.customer_id = c.customer_id
    LEFT JOIN dim_product_detail p ON f.product_id = p.product_id
    GROUP BY p.category)
