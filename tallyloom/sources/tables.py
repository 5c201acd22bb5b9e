"""Table locations, reads, overwrites and the post-write audit.

Tables are Parquet directories under a base path: ``<base>/<name>.parquet`` for sources and
``<warehouse>/<layer>/<name>`` for tables this library writes. Paths always come from the caller
or, for the shared working area, from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Bytes of Parquet that a task reads at once. Raw tables repeat their values, so they grow manyfold when
#: they are read, and most jobs begin by sorting or grouping what a task has read.
READ_BYTES = 16 << 20


def limit_bytes(spark: SparkSession, setting: str, most: int) -> None:
    """Lower a size among the session's settings to ``most`` bytes, unless it is that low already."""
    size = spark.conf.get(setting).rstrip("b")
    if not size.isdigit() or int(size) > most:
        spark.conf.set(setting, str(most))


def read_in_small_parts(spark: SparkSession) -> None:
    """Let the session's tasks read at most ``READ_BYTES`` each, so that their memory doesn't grow with the
    table. Spark would give each task a larger share of a larger table, up to 128 MB. A row group of a
    file is never split."""
    limit_bytes(spark, "spark.sql.files.maxPartitionBytes", READ_BYTES)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the source table ``name`` (a Parquet file or directory) under ``source_dir``."""
    read_in_small_parts(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir`` (or set on the context
    with ``setCheckpointDir``).

    Jobs keep their written tables and streaming progress there, so that work survives the loss
    of an executor or of the driver's local disk."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    found = spark.sparkContext.getCheckpointDir()
    if configured:
        if not found:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if found:
        return found.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def new_warehouse(spark: SparkSession, prefix: str = "warehouse") -> str:
    """A fresh folder for one run's tables under the shared folder."""
    return f"{shared_dir(spark)}/tallyloom-{prefix}/{uuid.uuid4().hex}"


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> int | None:
    """Replace the table at ``path`` with ``df``. Columns added upstream are carried into the
    table; readers merge schemas across files. Returns the number of rows, counted while they are written,
    or None if Spark did not report it."""
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("overwrite").option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return seen.get.get("rows")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def audit_tables(spark: SparkSession, tables: dict[str, str], fmt: str = "parquet", counts: dict[str, int | None] | None = None) -> DataFrame:
    """Row count of each written table: one row per table with status 'ok', or a NULL count and status
    'missing' when the table cannot be read.

    ``counts`` holds what ``overwrite_table`` returned; such a table is only looked up, not read again."""
    parts = []
    for name, path in tables.items():
        rows = (counts or {}).get(name)
        if rows is not None and table_exists(spark, path, fmt):
            parts.append(spark.createDataFrame([(name, rows, "ok")], AUDIT_SCHEMA))
            continue
        try:
            df = spark.read.format(fmt).load(path)
            parts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), "row_count", F.lit("ok").alias("status")
                )
            )
        except AnalysisException:
            parts.append(spark.createDataFrame([(name, None, "missing")], AUDIT_SCHEMA))
    return reduce(DataFrame.unionByName, parts)
