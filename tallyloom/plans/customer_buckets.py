"""The order fact and the customer dimension written in buckets by customer.

Reports that bring order lines together with their customers shuffle both tables by customer each time.
Here that is done once, when the tables are written: bucket n of the fact meets bucket n of the dimension
in one task, without an exchange. One bucket is one task, so customers with a large share of the lines
would make theirs slow. Their lines lie apart, in no buckets, and are summed up before they meet their few
customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import metrics as M
from tallyloom.operators.quality import busy_keys
from tallyloom.plans.refresh import gold_refresh, gold_star
from tallyloom.sources.tables import new_warehouse, read_table

KEY = "customer_id"
#: Buckets of both tables. For large ones, choose so many that a bucket fits a task.
BUCKETS = 32


def _write(df: DataFrame, database: str, name: str, warehouse: str, buckets: int) -> None:
    """One file for each bucket, sorted by customer, under ``warehouse``."""
    writer = df.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY)
    writer.mode("overwrite").option("path", f"{warehouse}/by_customer/{name}").saveAsTable(f"{database}.{name}")


def write_by_customer(spark: SparkSession, warehouse: str, database: str, buckets: int = BUCKETS) -> None:
    """Write the gold tables of ``warehouse`` by customer, as ``orders_fact``, ``busy_orders`` and
    ``dim_customer`` in ``database``. The catalog keeps the buckets, so read them by name."""
    star = gold_star(spark, warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    path = f"{warehouse}/by_customer/busy_customers"
    busy_keys(star.orders_fact.select(KEY)).select(F.col("__busy").alias(KEY)).write.mode("overwrite").parquet(path)
    busy = F.broadcast(read_table(spark, path))
    _write(star.orders_fact.join(busy, KEY, "left_anti"), database, "orders_fact", warehouse, buckets)
    _write(star.dim_customer, database, "dim_customer", warehouse, buckets)
    apart = star.orders_fact.join(busy, KEY, "left_semi").write.mode("overwrite")
    apart.option("path", f"{warehouse}/by_customer/busy_orders").saveAsTable(f"{database}.busy_orders")


def bucketed_revenue(spark: SparkSession, database: str) -> DataFrame:
    """Revenue by state of all customers but the busy ones, joined bucket by bucket."""
    lines, customers = (spark.table(f"{database}.{name}") for name in ("orders_fact", "dim_customer"))
    # Buckets fit together as they are; a broadcast would only copy the customers.
    joined = lines.groupBy(KEY).agg(F.sum("order_amt").alias("__rev")).join(customers.select(KEY, "state").hint("merge"), KEY)
    return joined.groupBy("state").agg(F.sum("__rev").alias("__rev"))


def revenue_by_state_from_buckets(spark: SparkSession, database: str) -> DataFrame:
    """Revenue per customer state, as the dashboard has it, from the tables written by customer."""
    busy = spark.table(f"{database}.busy_orders").groupBy(KEY).agg(F.sum("order_amt").alias("__rev"))
    # One row for each busy customer, of whom there can't be many.
    busy = spark.table(f"{database}.dim_customer").select(KEY, "state").join(F.broadcast(busy), KEY).select("state", "__rev")
    return bucketed_revenue(spark, database).union(busy).groupBy("state").agg(M.money_sum("__rev").alias("total_revenue"))


def customer_bucket_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None, database: str = "sales_by_customer") -> DataFrame:
    """Rebuild the star schema, write its order fact and customers in buckets by customer, and return
    revenue per customer state from them."""
    warehouse = warehouse or new_warehouse(spark, "buckets")
    gold_refresh(spark, source_dir, warehouse)
    write_by_customer(spark, warehouse, database)
    return revenue_by_state_from_buckets(spark, database)
