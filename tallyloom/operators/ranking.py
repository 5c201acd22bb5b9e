"""Global ordering without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. These operators number
rows across the whole cluster instead: a range-partitioned sort, one count per partition, and a
running offset over the (few) partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.sources.tables import shared_dir

_PID = "__pid"
_ROW = "__row"


def global_positions(df: DataFrame, order, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n following the sort ``order`` (a list of sort Columns).

    Rows with equal sort keys get distinct, arbitrary but stable positions. The sorted rows are
    checkpointed to the shared folder so that the per-partition counts and the rows agree even if
    an executor is lost and tasks are re-run."""
    spark = df.sparkSession
    shared_dir(spark)  # make sure a reliable checkpoint folder is configured
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: a bounded table, safe to order globally and to broadcast.
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_ROW).alias("__first"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("__offset") + F.col(_ROW) - F.col("__first") + 1))
        .drop(_PID, _ROW, "__first", "__offset")
    )


def global_rank(df: DataFrame, order, tie_cols, name: str = "rank") -> DataFrame:
    """SQL ``rank()`` over the whole table: equal values of ``tie_cols`` share the position of
    their first row and the next rank skips (1, 2, 2, 4). Tie groups are resolved by an
    aggregate and a join, so a very large tie group is never held by one window task."""
    positioned = global_positions(df, order, "__pos")
    aliases = {c: f"__tie{i}" for i, c in enumerate(tie_cols)}
    firsts = positioned.groupBy(*tie_cols).agg(F.min("__pos").alias("__first")).select(
        *[F.col(c).alias(a) for c, a in aliases.items()], "__first"
    )
    cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in aliases.items()]
    joined = positioned.join(firsts, cond, "inner")
    return joined.withColumn(name, F.col("__first").cast("int")).drop("__pos", "__first", *aliases.values())


def rank_within_groups(df: DataFrame, keys, order, name: str = "rank") -> DataFrame:
    """``row_number()`` within each group of ``keys`` following ``order``, computed from global
    positions: a group's numbers are its rows' positions minus the group's first position. A
    group holding a large share of the table is spread over many sorted partitions instead of one
    window task."""
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    positioned = global_positions(df, key_order + list(order), "__pos")
    aliases = {k: f"__grp{i}" for i, k in enumerate(keys)}
    firsts = positioned.groupBy(*keys).agg(F.min("__pos").alias("__first")).select(
        *[F.col(k).alias(a) for k, a in aliases.items()], "__first"
    )
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in aliases.items()]
    joined = positioned.join(firsts, cond, "inner")
    return joined.withColumn(name, (F.col("__pos") - F.col("__first") + 1).cast("int")).drop("__pos", "__first", *aliases.values())
