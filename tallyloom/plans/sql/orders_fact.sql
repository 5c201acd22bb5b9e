SELECT * FROM orders_fact
