"""Operators over snapshot histories: every load appends a full copy of a source table, and all
rows of one load share one load stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.ordering import asc_nulls_last
from tallyloom.functions.util import as_col

STAMP = "ingestion_timestamp"


def latest_load(df: DataFrame, stamp: str = STAMP) -> DataFrame:
    """Rows of the newest load (the table-wide greatest stamp).

    The greatest stamp is a scalar subquery, so a history partitioned by stamp is pruned to
    one partition."""
    newest = df.select(F.max(stamp)).scalar()
    return df.where(F.col(stamp) == newest)


def load_as_of(df: DataFrame, as_of, stamp: str = STAMP) -> DataFrame:
    """Rows of the load that was current at ``as_of``: the greatest stamp at or before it.
    Empty when every load is later."""
    cut = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    eligible = df.where(F.col(stamp) <= cut)
    newest = eligible.select(F.max(stamp)).scalar()
    return eligible.where(F.col(stamp) == newest)


def _rank_window(keys, order) -> Window:
    return Window.partitionBy(*[as_col(k) for k in keys]).orderBy(*order)


def keep_first(df: DataFrame, keys, order, rank_col: str = "__rn") -> DataFrame:
    """One row per key: the first by ``order``. All NULL keys form one group.

    ``row_number() == 1`` lets Spark run a partial group limit before the shuffle, so a key
    holding a large share of the rows is cut down to one row per input partition early."""
    return df.withColumn(rank_col, F.row_number().over(_rank_window(keys, order))).where(F.col(rank_col) == 1).drop(rank_col)


def keep_latest(df: DataFrame, keys, tiebreak_cols, stamp: str = STAMP) -> DataFrame:
    """One row per key, newest load first, then ``tiebreak_cols`` ascending with NULLs last."""
    order = [F.col(stamp).desc()] + asc_nulls_last(tiebreak_cols)
    return keep_first(df, keys, order)


def first_per_key_and_load(df: DataFrame, key: Column, order_cols, stamp: str = STAMP, key_name: str = "key") -> DataFrame:
    """Per load, one row per converted key (NULL keys dropped): the smallest by ``order_cols``
    ascending, NULLs last. Adds the key as ``key_name``."""
    keyed = df.withColumn(key_name, key).where(F.col(key_name).isNotNull())
    return keep_first(keyed, [key_name, stamp], asc_nulls_last(order_cols))


def load_calendar(df: DataFrame, stamp: str = STAMP) -> DataFrame:
    """One row per load: its stamp, its index 0..n-1, and the previous and next stamps.

    The table has one row per load, so the single-partition window over it is bounded by the
    number of loads, not by the data."""
    w = Window.orderBy(stamp)
    return (
        df.select(stamp)
        .distinct()
        .select(
            stamp,
            (F.row_number().over(w) - 1).alias("load_index"),
            F.lag(stamp).over(w).alias("previous_stamp"),
            F.lead(stamp).over(w).alias("next_stamp"),
        )
    )


def beside_neighbours(per_load: DataFrame, key: str, values, stamp: str = STAMP, loads: DataFrame | None = None) -> DataFrame:
    """Put every row of a key and load beside the same key one load earlier and later.

    ``per_load`` holds at most one row per key and load, so a key's window holds one row per load.
    ``loads`` holds the stamps of all loads, also of those without a usable key (default: those in
    ``per_load``). Adds the columns of ``load_calendar``, ``__earlier`` (the struct of ``values`` one
    load before, NULL if the key was absent) and ``__stays`` (whether the next load has the key)."""
    calendar = F.broadcast(load_calendar(per_load if loads is None else loads, stamp))
    of_key = Window.partitionBy(key).orderBy("load_index")
    index = F.col("load_index")
    return per_load.join(calendar, stamp).withColumns(
        {
            "__earlier": F.when(F.lag(index).over(of_key) == index - 1, F.lag(F.struct(*values)).over(of_key)),
            "__stays": F.coalesce(F.lead(index).over(of_key) == index + 1, F.lit(False)),
        }
    )


def snapshot_changes(per_load: DataFrame, key: str, compare_cols, stamp: str = STAMP, loads: DataFrame | None = None) -> DataFrame:
    """Label each key 'inserted', 'updated' or 'deleted' between every load and the one before.

    Unchanged keys give no row; values are compared NULL-safely. ``per_load`` and ``loads`` are as in
    ``beside_neighbours``. Output: key, the newer load's stamp, change."""
    rows = beside_neighbours(per_load, key, compare_cols, stamp, loads)
    earlier = F.col("__earlier")
    here = F.when(earlier.isNull() & F.col("previous_stamp").isNotNull(), F.lit("inserted")).when(
        earlier.isNotNull() & ~earlier.eqNullSafe(F.struct(*compare_cols)), F.lit("updated")
    )
    after = F.when(~F.col("__stays") & F.col("next_stamp").isNotNull(), F.lit("deleted"))
    changes = F.array(
        F.struct(F.col(stamp).alias(stamp), here.alias("change")), F.struct(F.col("next_stamp").alias(stamp), after.alias("change"))
    )
    return rows.select(key, F.inline(changes)).where(F.col("change").isNotNull())


def version_history(per_load: DataFrame, key: str, tracked, stamp: str = STAMP, loads: DataFrame | None = None) -> DataFrame:
    """Type-2 validity intervals: one row per maximal run of consecutive loads in which a key is
    present with the same tracked values (NULL equals NULL).

    valid_to is the stamp of the load after the run (where the key changed or was absent), NULL
    when the run reaches the last load. ``per_load`` and ``loads`` are as in ``beside_neighbours``."""
    rows = beside_neighbours(per_load, key, tracked, stamp, loads)
    starts = F.when(F.col("__earlier").eqNullSafe(F.struct(*tracked)), 0).otherwise(1)
    so_far = Window.partitionBy(key).orderBy("load_index").rowsBetween(Window.unboundedPreceding, 0)
    runs = rows.withColumn("__start", starts).withColumn("__version", F.sum("__start").over(so_far)).groupBy(key, "__version")
    # Tracked values are constant within a run.
    return runs.agg(
        *[F.first(c).alias(c) for c in tracked], F.min(stamp).alias("valid_from"), F.max_by("next_stamp", "load_index").alias("valid_to")
    ).select(key, *tracked, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def merge_into(target: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``updates`` (one per key) replace target rows with the same key, new keys
    are inserted and target keys absent from ``updates`` stay."""
    if target is None:
        return updates
    kept = target.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)
