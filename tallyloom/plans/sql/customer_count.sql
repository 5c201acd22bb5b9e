SELECT CAST(count(customer_id) AS BIGINT) AS Customers FROM dim_customer
