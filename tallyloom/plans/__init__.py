"""The sales pipeline: bronze -> silver -> gold, and the queries built on it.

Every public query function takes ``(spark, source_dir)``: ``source_dir`` holds the raw tables
as ``<name>.parquet`` (bronze_customers, bronze_orders, bronze_opportunities, product_master).
Functions that write tables take an optional ``warehouse`` folder and otherwise write under the
session's shared ``spark.checkpoint.dir``."""
