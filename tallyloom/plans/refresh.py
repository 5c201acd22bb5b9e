"""Layer refresh jobs: ingest sources into bronze, rebuild silver, rebuild gold, refresh the
dashboard datasets, and run all layers end to end with restart from the layer that stopped.

Each layer writes its tables to a warehouse folder and the next layer reads them back, so a
table is computed once per run and a stopped run resumes from written tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.operators.quality import quality_status
from tallyloom.plans import checks, dashboard
from tallyloom.plans.gold import DIMENSIONS, FACTS, SalesStar
from tallyloom.sources import bronze
from tallyloom.sources.tables import (
    audit_tables,
    new_warehouse,
    overwrite_table,
    read_table,
    table_exists,
)

# Source table name -> bronze history name.
BRONZE_TABLES = {"customers": "bronze_customers", "orders": "bronze_orders", "opportunities": "bronze_opportunities"}
SILVER_TABLES = {"customers": "silver_customers", "orders": "silver_orders", "opportunities": "silver_opportunities"}

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)


# -- bronze --------------------------------------------------------------------------------


def ingest_sources(spark: SparkSession, sources: dict[str, DataFrame], bronze_dir: str, run_id: str = "") -> DataFrame:
    """Append each source's current snapshot to its history ``<bronze_dir>/<name>`` with one new
    stamp per table, later than every stamp already there. An empty source appends nothing.
    A table already ingested by this ``run_id`` is not appended again (restart safety).
    Returns (table_name, rows_appended, ingestion_timestamp)."""
    rows = []
    for name, source in sources.items():
        path = f"{bronze_dir}/{name}"
        done = bronze.manifest(spark, path).where((F.col("run_id") == run_id) & (F.col("table_name") == name)).collect() if run_id else []
        if done:
            rows.append((name, done[0]["rows"], done[0][bronze.STAMP]))
            continue
        if source.isEmpty():
            rows.append((name, 0, None))
            continue
        stamp = bronze.next_stamp(spark, path)
        n = bronze.write_load(spark, path, source, stamp, run_id=run_id, table_name=name)
        rows.append((name, n, stamp))
    return spark.createDataFrame(rows, INGEST_SCHEMA)


# -- silver --------------------------------------------------------------------------------


def write_silver(star: SalesStar, silver_dir: str) -> SalesStar:
    """Write the three silver tables, each read back before its dependants are built, and
    return a star over the written tables."""
    write_silver_counted(star, silver_dir)
    return star


def write_silver_counted(star: SalesStar, silver_dir: str) -> dict[str, int | None]:
    """``write_silver`` on ``star`` itself; returns the rows of each table."""
    spark, counts = star.bronze_customers.sparkSession, {}
    for name, silver in SILVER_TABLES.items():
        counts[name] = overwrite_table(star.table(silver), f"{silver_dir}/{name}")
        star.__dict__[silver] = read_table(spark, f"{silver_dir}/{name}")
    return counts


def silver_star(spark: SparkSession, silver_dir: str) -> SalesStar:
    """A star whose silver tables are read from ``silver_dir`` (bronze is not needed)."""
    star = SalesStar(None, None, None)
    for name in SILVER_TABLES:
        star.__dict__[f"silver_{name}"] = read_table(spark, f"{silver_dir}/{name}")
    return star


def refresh_silver(spark: SparkSession, star: SalesStar, warehouse: str) -> DataFrame:
    silver_dir = f"{warehouse}/silver"
    counts = write_silver_counted(star, silver_dir)
    return audit_tables(spark, {name: f"{silver_dir}/{name}" for name in SILVER_TABLES}, counts=counts)


def silver_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and overwrite the three silver tables, then audit their row counts."""
    warehouse = warehouse or new_warehouse(spark, "refresh")
    written = refresh_silver(spark, SalesStar.from_dir(spark, source_dir), warehouse)
    _names_follow(spark, warehouse)
    return written


#: A load with fewer rows than this percentage of the last accepted one is taken for truncated.
LEAST_PERCENT = 90


def accepted_loads(sizes: list[int], least_percent: int = LEAST_PERCENT) -> list[bool]:
    """For loads in time order, given by their rows, whether each is complete enough. The measure is the last
    accepted load, so that one truncated load doesn't let smaller ones pass."""
    accepted, last = [], 0
    for rows in sizes:
        accepted.append(100 * rows >= least_percent * last)
        last = rows if accepted[-1] else last
    return accepted


def load_acceptance_gate(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the silver tables from accepted loads only, and return every load of each table with its
    rows and whether it was accepted. The bronze histories stay as they are."""
    given, report, histories = SalesStar.from_dir(spark, source_dir), [], []
    for name, source in BRONZE_TABLES.items():
        history = getattr(given, source)
        # One row per load.
        loads = history.groupBy(F.unix_micros(bronze.STAMP).alias("load")).agg(F.count("*").alias("rows")).orderBy("load").collect()
        accepted = accepted_loads([r.rows for r in loads])
        held_back = [F.timestamp_micros(F.lit(r.load)) for r, ok in zip(loads, accepted) if not ok]
        histories.append(history.where(~F.col(bronze.STAMP).isin(held_back)) if held_back else history)
        report += [(name, r.load, r.rows, ok) for r, ok in zip(loads, accepted)]
    refresh_silver(spark, SalesStar(*histories), warehouse or new_warehouse(spark, "gate"))
    report = spark.createDataFrame(report, "table_name string, load bigint, row_count bigint, accepted boolean")
    return report.select("table_name", F.timestamp_micros("load").alias(bronze.STAMP), "row_count", "accepted")


# -- gold ----------------------------------------------------------------------------------


def refresh_gold(spark: SparkSession, star: SalesStar, warehouse: str) -> DataFrame:
    """Write the five dimensions, then the two facts keyed against the written rep dimension, so
    rep keys and facts always come from the same run."""
    gold_dir = f"{warehouse}/gold"
    counts = {name: overwrite_table(star.table(name), f"{gold_dir}/{name}") for name in DIMENSIONS}
    star.__dict__["rep_keys"] = read_table(spark, f"{gold_dir}/dim_sales_rep")
    counts |= {name: overwrite_table(star.table(name), f"{gold_dir}/{name}") for name in FACTS}
    audited = audit_tables(spark, {name: f"{gold_dir}/{name}" for name in (*DIMENSIONS, *FACTS)}, counts=counts)
    return audited.select("table_name", "row_count")


def gold_star(spark: SparkSession, warehouse: str) -> SalesStar:
    """A star whose gold tables are read from the warehouse. Reports that read fact lines get
    them from the written facts, with the rep text looked up by key."""
    star = SalesStar(None, None, None)
    for name in (*DIMENSIONS, *FACTS):
        star.__dict__[name] = read_table(spark, f"{warehouse}/gold/{name}")
    reps = star.dim_sales_rep.select("sales_rep_key", "salesrep")
    for lines, fact in (("order_lines", "orders_fact"), ("opportunity_lines", "opportunities_fact")):
        star.__dict__[lines] = star.table(fact).join(reps, "sales_rep_key", "left").drop("sales_rep_key")
    return star


def gold_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild silver once, then build and overwrite the seven gold tables from it."""
    warehouse = warehouse or new_warehouse(spark, "refresh")
    star = write_silver(SalesStar.from_dir(spark, source_dir), f"{warehouse}/silver")
    written = refresh_gold(spark, star, warehouse)
    _names_follow(spark, warehouse)
    return written


# -- dashboard -----------------------------------------------------------------------------


def refresh_dashboard(spark: SparkSession, star: SalesStar, warehouse: str) -> DataFrame:
    """Write every dashboard dataset over the gold tables; returns (dataset, row_count)."""
    out_dir = f"{warehouse}/dashboard"
    counts = {name: overwrite_table(build(star), f"{out_dir}/{name}") for name, build in dashboard.DATASETS.items()}
    audited = audit_tables(spark, {name: f"{out_dir}/{name}" for name in dashboard.DATASETS}, counts=counts)
    return audited.select(F.col("table_name").alias("dataset"), "row_count")


def dashboard_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh silver and gold, then all twelve dashboard datasets from the written gold tables."""
    warehouse = warehouse or new_warehouse(spark, "refresh")
    star = write_silver(SalesStar.from_dir(spark, source_dir), f"{warehouse}/silver")
    refresh_gold(spark, star, warehouse).collect()
    _names_follow(spark, warehouse)
    return refresh_dashboard(spark, gold_star(spark, warehouse), warehouse)


def register_views(spark: SparkSession, warehouse: str, source_dir: str | None = None) -> dict[str, str]:
    """Make the written tables of a warehouse, and the raw histories under ``source_dir`` if given,
    queryable in SQL by name: ``silver_orders``, ``orders_fact``, ``dim_customer`` and so on. Returns
    the layer of each name.

    A view names the table's folder, not its files, so it gives the new rows after another refresh."""
    tables = {view: ("silver", f"{warehouse}/silver/{name}") for name, view in SILVER_TABLES.items()}
    tables |= {name: ("gold", f"{warehouse}/gold/{name}") for name in (*DIMENSIONS, *FACTS)}
    if source_dir:
        tables |= {name: ("bronze", f"{source_dir.rstrip('/')}/{name}.parquet") for name in BRONZE_TABLES.values()}
    found = {name: layer for name, (layer, path) in tables.items() if table_exists(spark, path)}
    for name in found:
        path = tables[name][1].replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return found


def _names_follow(spark: SparkSession, warehouse: str) -> None:
    """Let names that ``register_views`` gave in this session show what was just refreshed, also if it was
    written to another folder than before."""
    if spark.catalog.tableExists(SILVER_TABLES["orders"]):
        register_views(spark, warehouse)


def sql_layer_tables(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild silver and gold, make every table of the three layers available by name, and list the
    names with their layer, row count and columns as SQL finds them."""
    warehouse = warehouse or new_warehouse(spark, "layers")
    gold_refresh(spark, source_dir, warehouse).collect()
    listed = []
    for name, layer in register_views(spark, warehouse, source_dir).items():
        table = spark.table(name)
        columns = F.array(*[F.lit(c) for c in sorted(table.columns)])
        listed.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count", columns.alias("columns")
            )
        )
    return reduce(DataFrame.unionByName, listed)


# -- trusted rows only ---------------------------------------------------------------------

SILVER_RULES = {"customers": checks.CUSTOMER_RULES, "orders": checks.ORDER_RULES, "opportunities": checks.OPPORTUNITY_RULES}


def strict_gold_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the star schema from rows without a critical failure. The cleansed rows are written once,
    with their issues, split into accepted and quarantined; gold is built from the accepted ones.
    All tables lie under ``<warehouse>/strict``, apart from those of ``gold_refresh``."""
    strict = f"{warehouse or new_warehouse(spark, 'refresh')}/strict"
    every, trusted = SalesStar.from_dir(spark, source_dir), SalesStar(None, None, None)
    counts = []
    for name, silver in SILVER_TABLES.items():
        split = checks.split_by_status(quality_status(every.table(silver), SILVER_RULES[name]), f"{strict}/silver/{name}")
        # Flags of dependent tables look at all rows, the star schema at accepted ones.
        every.__dict__[silver] = split
        trusted.__dict__[silver] = split.where(F.col("route") == "accepted")
        for route in ("accepted", "quarantined"):
            part = split.where(F.col("route") == route).agg(F.count(F.lit(1)).alias("row_count"))
            counts.append(part.select(F.lit(f"{route}_{name}").alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts, refresh_gold(spark, trusted, strict))


# -- end to end ----------------------------------------------------------------------------

LAYERS = ("bronze", "silver", "gold")


def _layer_done(spark: SparkSession, warehouse: str, layer: str) -> bool:
    return table_exists(spark, f"{warehouse}/_state/{layer}")


def _open_run(spark: SparkSession, warehouse: str) -> int:
    """The number of the run that was stopped, or of the next one."""
    run = 0
    while _layer_done(spark, f"{warehouse}/run={run}", LAYERS[-1]):
        run += 1
    return run


def _mark_layer(spark: SparkSession, warehouse: str, layer: str, report: DataFrame) -> DataFrame:
    """Record a finished layer together with its report, so a restart can return it."""
    overwrite_table(report, f"{warehouse}/_state/{layer}")
    return read_table(spark, f"{warehouse}/_state/{layer}")


def end_to_end(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    bronze_dir: str,
    warehouse: str,
    product_master: DataFrame | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Ingest ``sources`` into the bronze histories, rebuild silver from bronze and gold from
    silver. Finished layers are recorded under
    ``<warehouse>/run=<n>/_state``; calling again after a stop
    resumes after the last finished layer; after a finished run it starts a new one, which ingests
    ``sources`` as a new load.
    ``stop_after`` ends the run after that layer (as a stop would). Returns
    (layer, table_name, row_count) for the silver and gold tables."""
    run_id = f"{warehouse}/run={_open_run(spark, warehouse)}"
    if not _layer_done(spark, run_id, "bronze"):
        _mark_layer(spark, run_id, "bronze", ingest_sources(spark, sources, bronze_dir, run_id))
    if stop_after == "bronze":
        return None
    if not _layer_done(spark, run_id, "silver"):
        star = SalesStar(
            # The silver layer shows the newest load alone.
            *(bronze.read_newest_load(spark, f"{bronze_dir}/{name}") for name in BRONZE_TABLES),
            product_master,
        )
        report = refresh_silver(spark, star, warehouse).select(F.lit("silver").alias("layer"), "table_name", "row_count")
        _mark_layer(spark, run_id, "silver", report)
    if stop_after == "silver":
        return None
    if not _layer_done(spark, run_id, "gold"):
        star = silver_star(spark, f"{warehouse}/silver")
        report = refresh_gold(spark, star, warehouse).select(F.lit("gold").alias("layer"), "table_name", "row_count")
        _mark_layer(spark, run_id, "gold", report)
    parts = [read_table(spark, f"{run_id}/_state/{layer}") for layer in ("silver", "gold")]
    return reduce(DataFrame.unionByName, parts)
