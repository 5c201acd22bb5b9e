-- The silver and gold tables of the sales star schema, written as DuckDB SQL over the raw tables
-- (bronze_customers, bronze_orders, bronze_opportunities, product_master). Query files in this
-- folder select from these names; tests compare them with the Spark jobs.
WITH
bc_latest AS (
    SELECT * FROM bronze_customers
    WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_customers)
),
bc_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY customername ASC NULLS LAST,
            city ASC NULLS LAST, state ASC NULLS LAST, postcode ASC NULLS LAST) AS rn
        FROM bc_latest) WHERE rn = 1
),
bc_clean AS (
    SELECT lower(trim(customerid, ' ')) AS customerid, lower(trim(customername, ' ')) AS customername,
           lower(trim(city, ' ')) AS city, upper(trim(state, ' ')) AS state, postcode, ingestion_timestamp
    FROM bc_one
),
silver_customers AS (
    SELECT *, customerid IS NULL AS customerid_is_null, customername IS NULL AS customername_is_null,
           row_number() OVER (PARTITION BY customerid ORDER BY customername ASC NULLS LAST, city ASC NULLS LAST,
               state ASC NULLS LAST, postcode ASC NULLS LAST) > 1 AS is_duplicate,
           CASE WHEN state IS NULL THEN NULL ELSE state NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT') END AS invalid_state
    FROM bc_clean
),
bo_latest AS (
    SELECT * FROM bronze_orders
    WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_orders)
),
bo_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY customerid ASC NULLS LAST, productid ASC NULLS LAST,
            orderdate ASC NULLS LAST, quantity ASC NULLS LAST, orderamt ASC NULLS LAST, salesrep ASC NULLS LAST) AS rn
        FROM bo_latest) WHERE rn = 1
),
bo_typed AS (
    SELECT
        CASE WHEN regexp_full_match(orderid, ' *[+-]?[0-9]+ *') THEN try_cast(trim(orderid, ' ') AS BIGINT) END AS orderid,
        lower(trim(customerid, ' ')) AS customerid,
        lower(trim(productid, ' ')) AS productid,
        CASE WHEN regexp_full_match(orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(orderdate AS DATE) END AS orderdate,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(quantity, ' ') AS DOUBLE) END AS quantity,
        CASE WHEN regexp_full_match(orderamt, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(orderamt, ' ') AS DECIMAL(18, 2)) END AS orderamt,
        lower(trim(salesrep, ' ')) AS salesrep,
        ingestion_timestamp,
        orderdate IS NULL AS raw_orderdate_is_null
    FROM bo_one
),
so_flags AS (
    SELECT * EXCLUDE (raw_orderdate_is_null),
        orderid IS NULL AS orderid_is_null, customerid IS NULL AS customerid_is_null, productid IS NULL AS productid_is_null,
        raw_orderdate_is_null AS orderdate_is_null, orderamt IS NULL AS orderamt_is_null, quantity IS NULL AS quantity_is_null,
        salesrep IS NULL AS salesrep_is_null,
        row_number() OVER (PARTITION BY orderid ORDER BY customerid ASC NULLS LAST, productid ASC NULLS LAST,
            orderdate ASC NULLS LAST, quantity ASC NULLS LAST, orderamt ASC NULLS LAST, salesrep ASC NULLS LAST) > 1 AS is_duplicate,
        quantity < 1 AS quantity_invalid,
        orderamt < 0 AS orderamt_invalid
    FROM bo_typed
),
silver_orders AS (
    SELECT *,
        customerid IS NULL OR customerid NOT IN (SELECT customerid FROM silver_customers WHERE customerid IS NOT NULL) AS is_orphan,
        orderamt > 750000 AS is_large_deal_suspicious,
        salesrep IS NULL OR upper(trim(salesrep, ' ')) IN ('', 'N/A', 'TBD') AS invalid_salesrep,
        CAST(strftime(orderdate, '%Y%m%d') AS INTEGER) AS date_key
    FROM so_flags
),
bp_latest AS (
    SELECT * FROM bronze_opportunities
    WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_opportunities)
),
bp_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY opportunityid ORDER BY customerid ASC NULLS LAST, state ASC NULLS LAST,
            salesrep ASC NULLS LAST, phase ASC NULLS LAST, amount ASC NULLS LAST, date ASC NULLS LAST) AS rn
        FROM bp_latest) WHERE rn = 1
),
bp_typed AS (
    SELECT
        lower(trim(opportunityid, ' ')) AS opportunityid,
        lower(trim(customerid, ' ')) AS customerid,
        lower(trim(state, ' ')) AS state,
        lower(trim(salesrep, ' ')) AS salesrep,
        lower(trim(phase, ' ')) AS phase,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(amount, ' ') AS DECIMAL(18, 2)) END AS amount,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
        ingestion_timestamp
    FROM bp_one
),
sp_flags AS (
    SELECT *,
        upper(trim(regexp_replace(phase, '^[0-9]+- *', ''), ' ')) AS status_clean,
        opportunityid IS NULL AS opportunityid_is_null, customerid IS NULL AS customerid_is_null,
        salesrep IS NULL AS salesrep_is_null,
        row_number() OVER (PARTITION BY opportunityid ORDER BY customerid ASC NULLS LAST, state ASC NULLS LAST,
            salesrep ASC NULLS LAST, phase ASC NULLS LAST, amount ASC NULLS LAST, date ASC NULLS LAST) > 1 AS is_duplicate,
        amount < 0 AS amount_invalid
    FROM bp_typed
),
silver_opportunities AS (
    SELECT *,
        customerid IS NULL OR customerid NOT IN (SELECT customerid FROM silver_orders WHERE customerid IS NOT NULL) AS is_orphan,
        salesrep IS NULL OR upper(trim(salesrep, ' ')) IN ('', 'N/A', 'TBD') AS invalid_salesrep,
        amount > 750000 AS is_large_deal_suspicious,
        CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key
    FROM sp_flags
),
dim_customer AS (
    SELECT DISTINCT customerid AS customer_id, customername AS customer_name, city, state
    FROM silver_customers
    WHERE NOT customerid_is_null AND NOT customername_is_null AND NOT is_duplicate
),
rep_values AS (
    SELECT salesrep FROM silver_orders UNION SELECT salesrep FROM silver_opportunities
),
dim_sales_rep AS (
    SELECT CAST(row_number() OVER (ORDER BY salesrep ASC NULLS FIRST) AS INTEGER) AS sales_rep_key, salesrep
    FROM rep_values
),
dim_product AS (
    SELECT DISTINCT productid AS product_id FROM silver_orders WHERE NOT productid_is_null
),
date_values AS (
    SELECT orderdate AS date FROM silver_orders UNION SELECT date FROM silver_opportunities
),
dim_date AS (
    SELECT date,
        CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key,
        CAST(year(date) AS INTEGER) AS year,
        CAST(quarter(date) AS INTEGER) AS quarter,
        CAST(month(date) AS INTEGER) AS month,
        monthname(date) AS month_name,
        CAST(weekofyear(date) AS INTEGER) AS week_of_year,
        CAST(day(date) AS INTEGER) AS day_of_month,
        CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
        dayname(date) AS day_name,
        coalesce(dayofweek(date) IN (0, 6), false) AS is_weekend
    FROM date_values
),
dim_phase AS (
    SELECT DISTINCT phase, status_clean AS status FROM silver_opportunities WHERE NOT opportunityid_is_null
),
orders_fact AS (
    SELECT o.customerid AS customer_id, o.orderid AS order_id, o.productid AS product_id, o.date_key,
           o.quantity, o.orderamt AS order_amt, r.sales_rep_key
    FROM silver_orders o LEFT JOIN dim_sales_rep r ON o.salesrep = r.salesrep
    WHERE NOT o.orderid_is_null AND NOT o.is_orphan
),
opportunities_fact AS (
    SELECT p.customerid AS customer_id, p.opportunityid AS opportunity_id, p.state, p.date, p.amount, p.phase,
           p.status_clean AS status, r.sales_rep_key, p.date_key
    FROM silver_opportunities p LEFT JOIN dim_sales_rep r ON p.salesrep = r.salesrep
    WHERE NOT p.opportunityid_is_null AND NOT p.is_orphan
),
catalogue_best AS (
    SELECT * FROM (
        SELECT lower(trim(product_id, ' ')) AS pid, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
               row_number() OVER (PARTITION BY lower(trim(product_id, ' ')) ORDER BY updated_at DESC NULLS LAST, product_name ASC NULLS LAST) AS rn
        FROM product_master) WHERE rn = 1
),
dim_product_detail AS (
    SELECT d.product_id, c.product_name, c.category FROM dim_product d LEFT JOIN catalogue_best c ON d.product_id = c.pid
)
