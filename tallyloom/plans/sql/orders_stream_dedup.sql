-- standalone
SELECT DISTINCT * FROM bronze_orders
