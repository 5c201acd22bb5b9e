"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyloom.sources.tables import limit_bytes, new_warehouse


#: Lets Spark remove the shuffle files of a query when it ends, not when its DataFrame is garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and return the stored table.

    This cuts lineage, survives lost executors, and gives the planner real sizes, so that it
    broadcasts small tables and splits skewed joins by itself. What was shuffled for the table is
    removed once it is stored, so a job of many steps needs the disk of one."""
    spark = df.sparkSession
    path = f"{new_warehouse(spark, 'llm')}/{name}"
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(REMOVE_SHUFFLES) if before is None else spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


#: Bytes of a batch that a Python worker gets at once; a single longer text is a batch of its own.
BATCH_BYTES = 8 << 20


def to_python(df: DataFrame) -> DataFrame:
    """``df`` for use in Python workers. Spark bounds only the rows of a batch, and texts can be long, so
    this bounds the session's batches in bytes too."""
    limit_bytes(df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df
