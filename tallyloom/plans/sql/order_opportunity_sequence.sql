SELECT o.orderid, o.customerid, o.orderdate, f.first_opportunity_date, CAST(f.first_opportunity_date - o.orderdate AS INTEGER) AS days_before
FROM silver_orders o
JOIN (SELECT customerid, min(date) AS first_opportunity_date FROM silver_opportunities WHERE date IS NOT NULL GROUP BY customerid) f
  ON o.customerid = f.customerid
WHERE o.orderdate IS NOT NULL AND f.first_opportunity_date - o.orderdate > 30
