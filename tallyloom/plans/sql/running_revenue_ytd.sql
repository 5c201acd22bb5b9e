SELECT date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS ytd_revenue
FROM (SELECT d.date, CAST(coalesce(sum(f.order_amt), 0) AS DECIMAL(38, 2)) AS revenue
      FROM orders_fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.date)
