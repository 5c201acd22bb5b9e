SELECT month, revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DECIMAL(38, 2)) AS change,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DOUBLE) / nullif(CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE), 0) AS growth
FROM (
    SELECT CAST(m.month AS DATE) AS month, CAST(coalesce(sum(f.order_amt), 0) AS DECIMAL(38, 2)) AS revenue
    FROM range(DATE '2021-01-01', DATE '2024-11-01', INTERVAL 1 MONTH) m(month)
    LEFT JOIN (SELECT f.order_amt, d.date FROM orders_fact f JOIN dim_date d ON f.date_key = d.date_key) f
      ON date_trunc('month', f.date) = CAST(m.month AS DATE)
    GROUP BY m.month)
ORDER BY month
