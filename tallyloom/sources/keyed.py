"""Tables with one row per key that new rows are merged into, a few parts at a time.

A row's part is a hash of its key. Merging reads and rewrites only the parts that new rows fall into:

* ``path/data/<run>/part=<n>/``  the rows of one part, as one run wrote them; never changed later;
* ``path/parts/``                which run's folder holds each part, appended when a run is complete;
* ``path/loads/``                the loads merged so far, with their row counts.

A stopped run leaves the table as it was. Which row of a key stays is decided by an order over the
rows, not by their arrival: rows that come late, in pieces or again give the same table as one run
over all of them. One run may write at a time. Folders that no part points to any more can be deleted
when no reader uses them (see ``unused_folders``)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.snapshots import STAMP, keep_first

#: Parts of a new table. For large ones, choose so many that a part is a few files.
PARTS = 32

#: Rows that one task sorts by key at most, if keys are spread evenly.
TASK_ROWS = 1 << 19

PART, KEY = "part", "__key"
CURRENT_SCHEMA = "run long, part int, parts int, folder string"
LOADS_SCHEMA = "load long, rows long"


def _current(spark: SparkSession, path: str) -> list:
    """For each part the newest run that wrote it: one row per part."""
    try:
        written = spark.read.schema(CURRENT_SCHEMA).parquet(f"{path}/parts")
        return written.groupBy(PART).agg(F.max("run").alias("run"), F.max_by("folder", "run").alias("folder"), F.max("parts").alias("parts")).collect()
    except AnalysisException:
        return []


def _rows(spark: SparkSession, path: str, current: list, schema) -> DataFrame:
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/data/{r.folder}/{PART}={r.part}" for r in current])


@contextmanager
def enough_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Lets shuffles of ``rows`` rows have so many partitions that a task's memory doesn't grow with the table."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(before), -(-rows // TASK_ROWS))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def merge_rows(path: str, rows: DataFrame, key: Column, order: list[Column], parts: int = PARTS) -> None:
    """Merge ``rows`` into the table at ``path``: of all rows with the same ``key``, old and new, the first by
    ``order`` stays. ``order`` must tell any two different rows apart. Rows with a NULL key are left out.
    ``parts`` counts for a new table only."""
    spark = rows.sparkSession
    current = _current(spark, path)
    parts = current[0].parts if current else parts
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(PART)
    rows = rows.where(key.isNotNull())
    touched = {r[PART]: r["count"] for r in rows.groupBy(part).count().collect()}
    if not touched:
        return
    size = sum(touched.values())
    if current:
        old = _rows(spark, path, [r for r in current if r.part in touched], rows.schema)
        size += old.count()
        rows = rows.unionByName(old)
    folder = uuid.uuid4().hex
    merged = keep_first(rows.withColumn(KEY, key), [KEY], order).drop(KEY)
    # Large parts are split over several tasks and files, so that a task's memory doesn't grow with the table.
    with enough_tasks(spark, size):
        merged.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{path}/data/{folder}")
    run = max((r.run for r in current), default=0) + 1
    pointers = spark.createDataFrame([(run, p, parts, folder) for p in sorted(touched)], CURRENT_SCHEMA)
    pointers.coalesce(1).write.mode("append").parquet(f"{path}/parts")


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; empty if nothing was merged yet."""
    return _rows(spark, path, _current(spark, path), schema)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of ``path`` whose parts have all been rewritten since."""
    current = _current(spark, path)
    if not current:
        return []
    known = spark.read.schema(CURRENT_SCHEMA).parquet(f"{path}/parts").select("folder").distinct().collect()
    return [f"{path}/data/{name}" for name in sorted({r.folder for r in known} - {r.folder for r in current})]


def new_loads(history: DataFrame, path: str, stamp: str = STAMP) -> tuple[DataFrame, DataFrame]:
    """The rows of loads that ``path`` doesn't have in full yet, and the row count of each of those loads.

    Only the stamps of the whole history are read. A load that grew since, as its rest came later, is new."""
    spark = history.sparkSession
    counts = history.groupBy(F.unix_micros(stamp).alias("load")).agg(F.count("*").alias("rows"))
    try:
        merged = spark.read.schema(LOADS_SCHEMA).parquet(f"{path}/loads")
        counts = counts.join(F.broadcast(merged), ["load", "rows"], "left_anti")
    except AnalysisException:
        pass  # nothing was merged yet
    found = counts.collect()  # one row per load
    loads = spark.createDataFrame(found, LOADS_SCHEMA)
    return history.where(F.col(stamp).isin([F.timestamp_micros(F.lit(r.load)) for r in found]) if found else F.lit(False)), loads


def merge_new_loads(history: DataFrame, path: str, key: Column, order: list[Column], parts: int = PARTS) -> None:
    """Merge the loads of ``history`` that the table at ``path`` doesn't have in full yet. They are noted as
    merged afterwards, so a run that stops in between merges them again, to the same end."""
    rows, loads = new_loads(history, path)
    merge_rows(path, rows, key, order, parts)
    loads.coalesce(1).write.mode("append").parquet(f"{path}/loads")
