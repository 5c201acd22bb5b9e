SELECT r.salesrep, CAST(sum(f.order_amt) AS DECIMAL(38, 2)) AS TopSales
FROM orders_fact f JOIN dim_sales_rep r ON f.sales_rep_key = r.sales_rep_key
GROUP BY r.salesrep
