-- standalone
SELECT * FROM bronze_orders
