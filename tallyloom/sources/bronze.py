"""Bronze histories: append-only Parquet tables holding every load of a source.

Layout of a history at ``path``:
  * ``path/load_id=<stamp>/...``  one partition per load, so a load can be replaced whole and
    a reader of one load touches one folder;
  * ``path/_loads/``             the manifest of committed loads, appended after each load's
    data is written. A load is committed once its stamp is in the manifest; data of a load
    that is not in the manifest is a partial write and is replaced whole on retry.

Readers drop ``load_id``; the load stamp stays in ``ingestion_timestamp``."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAMP = "ingestion_timestamp"
LOAD_ID = "load_id"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField(LOAD_ID, T.StringType()),
        T.StructField(STAMP, T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
    ]
)


class SchemaConflict(ValueError):
    """A load carries a column whose type differs from the history's."""


def load_id_of(stamp: dt.datetime) -> str:
    """Folder-safe, sortable identity of a load stamp (UTC, microseconds)."""
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return stamp.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def _load_id_col(ts) -> F.Column:
    """Column version of ``load_id_of`` for a TIMESTAMP column."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc, "yyyyMMdd'T'HHmmss"), F.date_format(utc, "SSSSSS"), F.lit("Z"))


def manifest(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/_loads")
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All committed loads of a history, schemas merged by column name."""
    data = spark.read.option("mergeSchema", "true").parquet(path)
    committed = manifest(spark, path).select(LOAD_ID).distinct()
    return data.join(F.broadcast(committed), LOAD_ID, "left_semi").drop(LOAD_ID)


def read_newest_load(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed load, with the columns of the whole history. The manifest tells which load it
    is, so only that load's folder is read, however long the history."""
    newest = manifest(spark, path).agg(F.max(LOAD_ID)).first()[0]
    return spark.read.option("mergeSchema", "true").parquet(path).where(F.col(LOAD_ID) == F.lit(newest)).drop(LOAD_ID)


def history_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def check_schema(history: DataFrame | None, load: DataFrame) -> None:
    """Reject a load whose shared columns change type; added or missing columns are allowed."""
    if history is None:
        return
    known = {f.name.lower(): f.dataType for f in history.schema.fields}
    for f in load.schema.fields:
        t = known.get(f.name.lower())
        if t is not None and t != f.dataType:
            raise SchemaConflict(f"column {f.name} is {t.simpleString()} in the history but {f.dataType.simpleString()} in the load")


def write_load(spark: SparkSession, path: str, load: DataFrame, stamp: dt.datetime, run_id: str = "", table_name: str = "") -> int:
    """Write one stamped load into its own partition and commit it in the manifest.

    A load whose stamp is already committed adds nothing (a retry after success); a partly
    written load, not yet committed, is overwritten whole (dynamic partition overwrite leaves the
    other loads untouched). Returns the rows of the load."""
    load_id = load_id_of(stamp)
    done = manifest(spark, path).where(F.col(LOAD_ID) == load_id).limit(1).count()
    if done:
        return manifest(spark, path).where(F.col(LOAD_ID) == load_id).agg(F.max("rows")).first()[0]
    if history_exists(spark, path):
        check_schema(spark.read.option("mergeSchema", "true").parquet(path).drop(LOAD_ID), load)
    stamped = load.drop(STAMP).withColumn(STAMP, F.lit(stamp).cast("timestamp")).withColumn(LOAD_ID, F.lit(load_id))
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_ID)
        .parquet(path)
    )
    rows = spark.read.parquet(path).where(F.col(LOAD_ID) == load_id).count()
    entry = spark.createDataFrame([(load_id, stamp, rows, run_id, table_name)], MANIFEST_SCHEMA)
    entry.write.mode("append").parquet(f"{path}/_loads")
    return rows


def append_stamped_load(spark: SparkSession, path: str, load: DataFrame) -> DataFrame:
    """Append an already stamped load (rows carry their own ``ingestion_timestamp``, one value),
    at most once per stamp. Returns the history."""
    first = load.select(F.unix_micros(STAMP)).limit(1).collect()
    if first:
        stamp = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=first[0][0])
        write_load(spark, path, load, stamp)
    return read_history(spark, path)


def next_stamp(spark: SparkSession, path: str, now: dt.datetime | None = None) -> dt.datetime:
    """A load stamp later than every committed load: now, or one microsecond after the newest
    load if the clock is behind. Read from the manifest (one row per load), not the data."""
    now = now or dt.datetime.now(dt.timezone.utc)
    micros = manifest(spark, path).agg(F.unix_micros(F.max(STAMP))).first()[0]
    if micros is not None:
        newest = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
        if newest >= now:
            now = newest + dt.timedelta(microseconds=1)
    return now


def seed_history(spark: SparkSession, path: str, history: DataFrame) -> None:
    """Write an existing history (every load with its own stamp) into the partitioned layout,
    committing every load in the manifest."""
    with_ids = history.withColumn(LOAD_ID, _load_id_col(F.col(STAMP)))
    with_ids.write.mode("overwrite").partitionBy(LOAD_ID).parquet(path)
    loads = spark.read.parquet(path).groupBy(LOAD_ID, STAMP).agg(F.count(F.lit(1)).alias("rows"))
    loads.select(LOAD_ID, STAMP, "rows", F.lit("seed").alias("run_id"), F.lit("").alias("table_name")).write.mode("overwrite").parquet(
        f"{path}/_loads"
    )
