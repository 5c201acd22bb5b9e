-- standalone
SELECT *, CAST(row_number() OVER (PARTITION BY orderid ORDER BY ingestion_timestamp DESC, customerid ASC NULLS LAST,
    productid ASC NULLS LAST, orderdate ASC NULLS LAST, quantity ASC NULLS LAST, orderamt ASC NULLS LAST,
    salesrep ASC NULLS LAST) AS INTEGER) AS version_rank
FROM bronze_orders WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_orders)
