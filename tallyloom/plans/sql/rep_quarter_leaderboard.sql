SELECT year, quarter, rank, salesrep, revenue FROM (
    SELECT year, quarter, salesrep, revenue,
           CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY revenue DESC NULLS LAST, salesrep ASC) AS INTEGER) AS rank
    FROM (SELECT d.year, d.quarter, r.salesrep, CAST(sum(f.order_amt) AS DECIMAL(38, 2)) AS revenue
          FROM orders_fact f JOIN dim_sales_rep r ON f.sales_rep_key = r.sales_rep_key
          JOIN dim_date d ON f.date_key = d.date_key
          GROUP BY d.year, d.quarter, r.salesrep))
WHERE rank <= 3
