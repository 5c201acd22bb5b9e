, kpis AS (
    SELECT CAST(round(sum(order_amt), 2) AS DECIMAL(38, 2)) AS revenue, count(order_id) AS orders,
           CAST(round(CAST(sum(order_amt) AS DECIMAL(38, 10)) / count(order_amt), 2) AS DECIMAL(38, 2)) AS mean
    FROM orders_fact
)
SELECT 'Total Revenue by State' AS widget, state AS category, 'sum(total_revenue)' AS measure, CAST(sum(order_amt) AS DECIMAL(38, 2)) AS value
FROM orders_fact JOIN dim_customer USING (customer_id) GROUP BY state
UNION ALL SELECT 'Sales Rep Performance', salesrep, 'TopSales', sum(order_amt) FROM orders_fact JOIN dim_sales_rep USING (sales_rep_key) GROUP BY salesrep
UNION ALL SELECT 'Sales Pipeline Funnel', status, 'sum(opps)', count(opportunity_id) FROM opportunities_fact GROUP BY status
UNION ALL SELECT * FROM (
    SELECT 'Top Five Customers', customer_name, 'sum(Top_Customer)', sum(order_amt) AS total
    FROM orders_fact JOIN dim_customer USING (customer_id) GROUP BY customer_name ORDER BY total DESC NULLS LAST, customer_name LIMIT 5)
UNION ALL SELECT 'Executive KPI Cards', NULL, 'Total_Revenue', revenue FROM kpis
UNION ALL SELECT 'Executive KPI Cards', NULL, 'Total_Orders', orders FROM kpis
UNION ALL SELECT 'Executive KPI Cards', NULL, 'Average_Deal_Size', mean FROM kpis
UNION ALL SELECT 'Executive KPI Cards', NULL, 'Pipeline_Value', (SELECT sum(amount) FROM opportunities_fact)
