SELECT
    (SELECT CAST(round(sum(order_amt), 2) AS DECIMAL(38, 2)) FROM orders_fact) AS Total_Revenue,
    (SELECT CAST(count(order_id) AS BIGINT) FROM orders_fact) AS Total_Orders,
    (SELECT CAST(round(CAST(sum(order_amt) AS DECIMAL(38, 10)) / count(order_amt), 2) AS DECIMAL(38, 2)) FROM orders_fact) AS Average_Deal_Size,
    (SELECT CAST(sum(amount) AS DECIMAL(38, 2)) FROM opportunities_fact) AS Pipeline_Value
