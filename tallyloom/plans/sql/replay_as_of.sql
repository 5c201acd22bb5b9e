-- standalone
SELECT * FROM bronze_orders
WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_orders WHERE ingestion_timestamp <= TIMESTAMPTZ '2024-10-10 00:00:00+00')
