SELECT customer_id, state, coalesce(spelling, history, city_state) AS repaired_state,
       CASE WHEN spelling IS NOT NULL THEN 'spelling' WHEN history IS NOT NULL THEN 'history' WHEN city_state IS NOT NULL THEN 'city' END AS source
FROM (
    SELECT c.*, CASE WHEN replace(c.state, '.', '') IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT') THEN replace(c.state, '.', '')
                     WHEN c.state = 'NEW SOUTH WALES' THEN 'NSW' WHEN c.state = 'VICTORIA' THEN 'VIC' WHEN c.state = 'QUEENSLAND' THEN 'QLD'
                     WHEN c.state = 'WESTERN AUSTRALIA' THEN 'WA' WHEN c.state = 'SOUTH AUSTRALIA' THEN 'SA' WHEN c.state = 'TASMANIA' THEN 'TAS'
                     WHEN c.state = 'AUSTRALIAN CAPITAL TERRITORY' THEN 'ACT' WHEN c.state = 'NORTHERN TERRITORY' THEN 'NT' END AS spelling,
           (SELECT arg_max(s, ts) FROM (
                SELECT lower(trim(customerid, ' ')) AS k, ingestion_timestamp AS ts, upper(trim(b.state, ' ')) AS s,
                       row_number() OVER (PARTITION BY lower(trim(customerid, ' ')), ingestion_timestamp ORDER BY customerid ASC NULLS LAST,
                           customername ASC NULLS LAST, b.city ASC NULLS LAST, b.state ASC NULLS LAST, postcode ASC NULLS LAST) AS rn
                FROM bronze_customers b WHERE customerid IS NOT NULL) h
            WHERE rn = 1 AND h.k = c.customer_id AND s IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT')) AS history,
           (SELECT CASE WHEN count(*) = 1 THEN max(s) END FROM (
                SELECT d.city AS of_city, d.state AS s, rank() OVER (PARTITION BY d.city ORDER BY count(*) DESC) AS place
                FROM dim_customer d WHERE d.state IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT') GROUP BY d.city, d.state) v
            WHERE place = 1 AND v.of_city = c.city) AS city_state
    FROM dim_customer c WHERE c.state IS NULL OR c.state NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT'))
