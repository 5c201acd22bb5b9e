"""Streaming jobs over the order feed and the other raw feeds.

All jobs read Parquet files as a stream, keep progress under ``<work>/checkpoints/<job>`` and
write to sinks under ``<work>``. Sinks are exactly-once: the file sink records committed files
in its own log, and ``foreachBatch`` sinks overwrite a folder named after the micro-batch id, so a
replayed micro-batch rewrites its own output instead of adding to it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import strict_date, utc_date
from tallyloom.functions.numbers import to_bigint, to_double, to_money
from tallyloom.functions.ordering import asc_nulls_last
from tallyloom.functions.text import clean_text
from tallyloom.operators import metrics as M
from tallyloom.operators.snapshots import STAMP, keep_first
from tallyloom.plans.silver import ORDER_COLUMNS
from tallyloom.sources.keyed import merge_rows, read_keyed
from tallyloom.sources.tables import new_warehouse, read_in_small_parts, read_table

BATCH = "batch_id"
RAW_SCHEMA = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + f", {STAMP} timestamp"


def source_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw table ``<source_dir>/<name>.parquet``, a folder of files or a single file.
    The schema is taken from the table as it is now."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    read_in_small_parts(spark)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # A single-file table: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)


def _run(writer, checkpoint: str, trigger_once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def land_stream(stream: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True):
    """Append every arriving record to a Parquet sink exactly once."""
    return _run(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, trigger_once)


def distinct_batch(spark: SparkSession, table_dir: str):
    """``foreachBatch`` function landing the records of a micro-batch that the table doesn't have
    yet, equal in every column (NULL equal to NULL).

    Equal records share their load stamp, so a batch is compared only with rows of its own loads,
    however late they come. A replayed batch overwrites its own folder."""

    def land(df: DataFrame, batch_id: int) -> None:
        new = df.distinct()
        try:
            landed = spark.read.parquet(table_dir).where(F.col(BATCH) < batch_id).select(*df.columns)
            new = new.subtract(landed.join(F.broadcast(df.select(STAMP).distinct()), STAMP, "left_semi").select(*df.columns))
        except AnalysisException:
            pass  # nothing has landed yet
        new.write.mode("overwrite").parquet(f"{table_dir}/{BATCH}={batch_id}")

    return land


def _batch_writer(path: str, prepare=None):
    """A ``foreachBatch`` function writing each micro-batch's result to ``path/batch_id=<n>``;
    a replayed batch overwrites its own folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df, batch_id) if prepare else df
        out.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def upsert_batch(spark: SparkSession, table_dir: str):
    """``foreachBatch`` function merging a micro-batch into the table of current orders.

    The table keeps raw rows, so that of a load that arrives in pieces the same row stays as if it came
    whole, and a replayed batch changes nothing. Only parts that the batch's orders fall into are rewritten."""

    def merge(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*ORDER_COLUMNS, STAMP)
        merge_rows(table_dir, rows, to_bigint("orderid"), [F.col(STAMP).desc(), *asc_nulls_last(ORDER_COLUMNS)])

    return merge


def typed_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows in the schema of the current-orders table."""
    return raw.select(
        to_bigint("orderid").alias("orderid"),
        clean_text("customerid").alias("customerid"),
        clean_text("productid").alias("productid"),
        strict_date("orderdate").alias("orderdate"),
        to_double("quantity").alias("quantity"),
        to_money("orderamt").alias("orderamt"),
        clean_text("salesrep").alias("salesrep"),
        F.col(STAMP),
    )


def latest_version(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a table written by ``_batch_writer``."""
    versions = spark.read.parquet(table_dir)
    newest = versions.select(F.max(BATCH)).scalar()
    return versions.where(F.col(BATCH) == newest).drop(BATCH)


def hourly_record_counts(streams: dict[str, DataFrame]) -> DataFrame:
    """Records per table per fixed hour of load time."""
    tagged = [s.select(F.lit(name).alias("table_name"), F.col(STAMP)) for name, s in streams.items()]
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("table_name", F.window(STAMP, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("table_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
    )


def orders_in_time(spark: SparkSession, work: str, lateness_days: int):
    """``foreachBatch`` function merging dated orders into ``work/orders``, unless they come too late.

    The newest order date that earlier batches had, less ``lateness_days``, closes the days before it:
    records dated there are dropped. A date after the record's own load is an error, which neither counts
    nor closes any day. A correction from a later load replaces its order, so it moves revenue from one
    day to another instead of counting twice."""

    def merge(df: DataFrame, batch_id: int) -> None:
        day = strict_date("orderdate")
        dated = df.select(*ORDER_COLUMNS, STAMP).where(day <= utc_date(STAMP))
        try:
            newest = spark.read.parquet(f"{work}/newest").where(F.col(BATCH) < batch_id).agg(F.max("day")).first()[0]
        except AnalysisException:
            newest = None  # the first batch
        in_time = dated if newest is None else dated.where(day >= newest - dt.timedelta(days=lateness_days))
        merge_rows(f"{work}/orders", in_time, _order_or_content(), [F.col(STAMP).desc(), *asc_nulls_last(ORDER_COLUMNS)])
        dated.agg(F.max(day).alias("day")).write.mode("overwrite").parquet(f"{work}/newest/{BATCH}={batch_id}")

    return merge


def _order_or_content() -> Column:
    """Identifies an order by its number; rows without one are told apart by content."""
    return F.coalesce(to_bigint("orderid"), F.xxhash64(*ORDER_COLUMNS))


# -- jobs ----------------------------------------------------------------------------------


def orders_stream_ingest(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Land the order feed into an append-only table exactly once; returns the landed table."""
    work = work or new_warehouse(spark, "stream_ingest")
    land_stream(source_stream(spark, source_dir, "bronze_orders"), f"{work}/orders_landed", f"{work}/checkpoints/ingest")
    return read_table(spark, f"{work}/orders_landed")


def orders_stream_dedup(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Land the order feed without exact repeats; returns the landed table."""
    work = work or new_warehouse(spark, "stream_dedup")
    stream = source_stream(spark, source_dir, "bronze_orders")
    _run(stream.writeStream.foreachBatch(distinct_batch(spark, f"{work}/orders_distinct")), f"{work}/checkpoints/dedup")
    return read_table(spark, f"{work}/orders_distinct").drop(BATCH)


def silver_orders_stream_upsert(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Keep a typed current-orders table up to date by upserting each arriving load."""
    work = work or new_warehouse(spark, "stream_upsert")
    table_dir = f"{work}/current_orders"
    stream = source_stream(spark, source_dir, "bronze_orders")
    _run(stream.writeStream.foreachBatch(upsert_batch(spark, table_dir)), f"{work}/checkpoints/upsert")
    return typed_orders(read_keyed(spark, table_dir, RAW_SCHEMA))


def stream_load_row_counts(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Records per raw table per hour of load time, from the three feeds as streams."""
    work = work or new_warehouse(spark, "stream_counts")
    streams = {
        "customers": source_stream(spark, source_dir, "bronze_customers"),
        "orders": source_stream(spark, source_dir, "bronze_orders"),
        "opportunities": source_stream(spark, source_dir, "bronze_opportunities"),
    }
    counts = hourly_record_counts(streams)
    # Complete mode: the result holds one row per table and hour, a table bounded by time.
    writer = counts.writeStream.outputMode("complete").foreachBatch(_batch_writer(f"{work}/hourly_counts"))
    _run(writer, f"{work}/checkpoints/counts")
    return latest_version(spark, f"{work}/hourly_counts")


def late_order_windows_stream(spark: SparkSession, source_dir: str, work: str | None = None, lateness_days: int = 30) -> DataFrame:
    """Daily revenue by order date from the order feed, without orders that came after their day was closed."""
    work = work or new_warehouse(spark, "stream_late")
    stream = source_stream(spark, source_dir, "bronze_orders")
    _run(stream.writeStream.foreachBatch(orders_in_time(spark, work, lateness_days)), f"{work}/checkpoints/late")
    orders = read_keyed(spark, f"{work}/orders", RAW_SCHEMA).select(strict_date("orderdate").alias("order_date"), to_money("orderamt").alias("__amt"))
    return orders.groupBy("order_date").agg(F.count("*").alias("orders"), M.money_sum("__amt").alias("revenue"))
