"""Loading, refresh and streaming jobs: retries add nothing, partial loads are replaced, added
columns merge and type conflicts fail, refreshes are repeatable, stopped runs resume, and
streams restarted on the same checkpoint neither lose nor repeat records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyloom.plans import refresh
from tallyloom.sources import bronze, keyed, tables
from tallyloom.sources.tables import read_source
from tallyloom.streaming import orders as stream_orders

from . import compare


def stamp(day):
    return dt.datetime(2024, 10, day, 2, 0, tzinfo=dt.timezone.utc)


def test_retried_load_adds_nothing_and_partial_load_is_replaced(spark, scratch):
    path = f"{scratch}/history"
    # Made-up customer rows.
    load = spark.createDataFrame([("C1", "acme"), ("C2", "blue")], "customerid string, customername string")
    bronze.write_load(spark, path, load, stamp(1))
    bronze.write_load(spark, path, load, stamp(1))
    assert bronze.read_history(spark, path).count() == 2
    # A stop left half of the next load on disk without committing it.
    partial = load.limit(1).withColumn("ingestion_timestamp", F.lit(stamp(8))).withColumn("load_id", F.lit(bronze.load_id_of(stamp(8))))
    partial.write.mode("append").partitionBy("load_id").parquet(path)
    assert bronze.read_history(spark, path).count() == 2
    bronze.write_load(spark, path, load, stamp(8))
    history = bronze.read_history(spark, path)
    assert history.count() == 4
    assert history.where(F.col("ingestion_timestamp") == F.lit(stamp(8))).count() == 2


def test_added_column_merges_and_type_conflict_fails(spark, scratch):
    path = f"{scratch}/history"
    old = spark.createDataFrame([("C1", "acme")], "customerid string, customername string")
    new = spark.createDataFrame([("C1", "acme", "3000")], "customerid string, customername string, postcode string")
    bronze.write_load(spark, path, old, stamp(1))
    bronze.write_load(spark, path, new, stamp(8))
    rows = {r["ingestion_timestamp"].day: r["postcode"] for r in bronze.read_history(spark, path).collect()}
    assert rows == {1: None, 8: "3000"}
    bad = spark.createDataFrame([("C1", "acme", 3000)], "customerid string, customername string, postcode int")
    with pytest.raises(bronze.SchemaConflict):
        bronze.write_load(spark, path, bad, stamp(15))


def test_ingest_skips_empty_sources(spark, scratch):
    empty = spark.createDataFrame([], "customerid string")
    some = spark.createDataFrame([("C1",)], "customerid string")
    report = {r["table_name"]: r for r in refresh.ingest_sources(spark, {"a": empty, "b": some}, scratch).collect()}
    assert report["a"]["rows_appended"] == 0 and report["a"]["ingestion_timestamp"] is None
    assert report["b"]["rows_appended"] == 1 and report["b"]["ingestion_timestamp"] is not None


def test_silver_refresh_is_repeatable_and_reports_missing_tables(spark, scratch):
    source = compare.data_dir("sf0.001")
    first = sorted(tuple(r) for r in refresh.silver_refresh(spark, source, scratch).collect())
    second = sorted(tuple(r) for r in refresh.silver_refresh(spark, source, scratch).collect())
    assert first == second and all(r[2] == "ok" for r in first)
    from tallyloom.sources.tables import audit_tables

    missing = audit_tables(spark, {"nowhere": f"{scratch}/does_not_exist"}).collect()[0]
    assert missing["row_count"] is None and missing["status"] == "missing"


def test_dashboard_refresh_writes_every_dataset(spark, scratch):
    from tallyloom.plans import dashboard

    source = compare.data_dir("sf0.001")
    rows = {r["dataset"]: r["row_count"] for r in refresh.dashboard_refresh(spark, source, scratch).collect()}
    assert set(rows) == set(dashboard.DATASETS)
    assert rows["customer_count"] == 1 and rows["executive_kpis"] == 1
    written = spark.read.parquet(f"{scratch}/dashboard/revenue_by_state")
    direct = dashboard.revenue_by_state(spark, source)
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_end_to_end_resumes_after_each_layer(spark, scratch):
    source = compare.data_dir("sf0.001")
    tables = {name: read_source(spark, source, t) for name, t in refresh.BRONZE_TABLES.items()}
    sources = {name: df.where(F.col("ingestion_timestamp") == df.select(F.max("ingestion_timestamp")).scalar()).drop("ingestion_timestamp") for name, df in tables.items()}
    once = sorted(tuple(r) for r in refresh.end_to_end(spark, sources, f"{scratch}/one/bronze", f"{scratch}/one").collect())
    for stop in ("bronze", "silver"):
        run = f"{scratch}/stop_{stop}"
        assert refresh.end_to_end(spark, sources, f"{run}/bronze", run, stop_after=stop) is None
        resumed = sorted(tuple(r) for r in refresh.end_to_end(spark, sources, f"{run}/bronze", run).collect())
        assert resumed == once
        # The restart did not ingest the sources a second time.
        assert bronze.read_history(spark, f"{run}/bronze/orders").count() == sources["orders"].count()


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    source = compare.data_dir("sf0.001")
    first = stream_orders.orders_stream_ingest(spark, source, scratch).count()
    second = stream_orders.orders_stream_ingest(spark, source, scratch).count()
    expected = read_source(spark, source, "bronze_orders").count()
    assert first == second == expected


def test_stream_upsert_replay_gives_same_table(spark, scratch):
    source = compare.data_dir("sf0.001")
    a = compare.spark_rows(stream_orders.silver_orders_stream_upsert(spark, source, scratch))
    b = compare.spark_rows(stream_orders.silver_orders_stream_upsert(spark, source, scratch))
    assert sorted(a, key=str) == sorted(b, key=str)


# Made-up order loads: a first one; a second in three files, of which one has an impossible date
# and one repeats a record and then names another rep; and an older load that arrives last.
LOADS = [
    [("1", "c1", "p1", "2024-01-05", "1", "10.00", "ann", "2024-01-08"), ("2", "c1", "p1", "2024-01-06", "1", "5.00", "ann", "2024-01-08")],
    [("1", "c1", "p1", "2024-01-05", "1", "12.00", "bob", "2024-01-15"), ("3", "c2", "p1", "9999-12-31", "1", "7.00", "ann", "2024-01-15")],
    [("1", "c1", "p1", "2024-01-05", "1", "12.00", "bob", "2024-01-15"), ("1", "c1", "p1", "2024-01-05", "1", "12.00", "ann", "2024-01-15")],
    [("4", "c2", "p1", "2024-01-09", "1", "1.00", "ann", "2024-01-15")],
    [("1", "c1", "p1", "2024-01-05", "1", "9.00", "old", "2024-01-01"), ("5", "c3", "p1", "2024-01-01", "1", "2.00", "old", "2024-01-01")],
]


def _deliver(spark, source, load):
    columns = "orderid string, customerid string, productid string, orderdate string, quantity string, orderamt string, salesrep string, at string"
    rows = spark.createDataFrame(load, columns).withColumn("ingestion_timestamp", F.col("at").cast("timestamp")).drop("at")
    rows.coalesce(1).write.mode("append").parquet(f"{source}/bronze_orders.parquet")


@pytest.mark.parametrize("job", ["orders_stream_dedup", "silver_orders_stream_upsert", "late_order_windows_stream"])
def test_new_loads_give_what_one_run_gives(spark, scratch, job):
    run = getattr(stream_orders, job)
    for load in LOADS:
        _deliver(spark, f"{scratch}/source", load)
        got = run(spark, f"{scratch}/source", f"{scratch}/work")
    once = run(spark, f"{scratch}/source", f"{scratch}/once")
    assert sorted(map(str, got.select(once.columns).collect())) == sorted(map(str, once.collect()))
    if job == "orders_stream_dedup":
        assert once.count() == 8
    if job == "late_order_windows_stream":
        assert once.agg(F.sum("orders")).first()[0] == 4


def test_a_corrected_order_date_moves_its_revenue(spark, scratch):
    # Made-up loads: the second corrects a date; the third comes after January's days are closed.
    loads = [
        [("1", "c", "p", "2024-01-05", "1", "10.00", "ann", "2024-01-08"), ("2", "c", "p", "2024-01-05", "1", "4.00", "ann", "2024-01-08")],
        [("1", "c", "p", "2024-01-06", "1", "10.00", "ann", "2024-01-15"), ("3", "c", "p", "2024-03-20", "1", "1.00", "ann", "2024-03-25")],
        [("4", "c", "p", "2024-01-07", "1", "9.00", "ann", "2024-03-26")],
    ]
    for load in loads:
        _deliver(spark, f"{scratch}/source", load)
        daily = stream_orders.late_order_windows_stream(spark, f"{scratch}/source", f"{scratch}/work")
    found = {(str(r.order_date), r.orders, float(r.revenue)) for r in daily.collect()}
    assert found == {("2024-01-05", 1, 4.0), ("2024-01-06", 1, 10.0), ("2024-03-20", 1, 1.0)}


def test_upsert_continues_with_new_loads(spark, scratch):
    from tallyloom.plans import history

    columns = "customerid string, customername string, city string, state string, postcode string, ingestion_timestamp timestamp"
    loads = [[("c1", "a", "x", "NSW", None, dt.datetime(2024, 1, d)), (f"c{d}", "b", "y", "VIC", None, dt.datetime(2024, 1, d))] for d in (8, 15, 2)]
    for n in range(1, 4):
        bronze = spark.createDataFrame([r for load in loads[:n] for r in load], columns)
        got = history.customer_upsert_frame(bronze, f"{scratch}/kept")
    once = history.customer_upsert_frame(bronze, f"{scratch}/once")
    assert sorted(map(str, got.collect())) == sorted(map(str, once.collect()))
    assert {r.customerid: r.ingestion_timestamp.day for r in once.collect()} == {"c1": 15, "c8": 8, "c15": 15, "c2": 2}


def test_the_newest_load_is_read_alone(spark, scratch):
    path = f"{scratch}/history"
    for day, rows in ((1, [("C1",)]), (8, [("C1",), ("C2",)])):
        bronze.write_load(spark, path, spark.createDataFrame(rows, "customerid string"), stamp(day))
    newest = bronze.read_newest_load(spark, path)
    assert sorted(r.customerid for r in newest.collect()) == ["C1", "C2"]
    scan = newest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_id" in scan and bronze.load_id_of(stamp(8)) in scan


def test_row_counts_come_from_the_write(spark, scratch):
    counts = {name: tables.overwrite_table(spark.range(n), f"{scratch}/{name}") for name, n in (("some", 7), ("none", 0))}
    assert counts["some"] == 7 and not counts["none"]
    paths = {name: f"{scratch}/{name}" for name in ("some", "none", "gone")}
    audit = tables.audit_tables(spark, paths, counts=counts | {"gone": 3})
    assert {tuple(r) for r in audit.collect()} == {("some", 7, "ok"), ("none", 0, "ok"), ("gone", None, "missing")}
    assert not any("/some/" in path for path in audit.inputFiles())


def test_sql_names_follow_a_refresh(spark, scratch):
    source = compare.data_dir("sf0.001")
    refresh.sql_layer_tables(spark, source, f"{scratch}/first").collect()
    refresh.gold_refresh(spark, source, f"{scratch}/second").collect()
    assert all("/second/" in path for name in ("orders_fact", "silver_orders") for path in spark.table(name).inputFiles())


def test_truncated_loads_do_not_reach_silver(spark, scratch):
    assert refresh.accepted_loads([100, 90, 80, 50, 81, 72]) == [True, True, False, False, True, False]
    source = compare.data_dir("sf0.001")
    for name in refresh.BRONZE_TABLES.values():
        history = read_source(spark, source, name)
        cut = history.where(F.col("ingestion_timestamp") == history.select(F.max("ingestion_timestamp")).scalar()).limit(20)
        later = cut.withColumn("ingestion_timestamp", F.col("ingestion_timestamp") + F.expr("INTERVAL 7 DAYS"))
        history.union(later).write.parquet(f"{scratch}/source/{name}.parquet")
    read_source(spark, source, "product_master").write.parquet(f"{scratch}/source/product_master.parquet")
    report = refresh.load_acceptance_gate(spark, f"{scratch}/source", scratch)
    assert report.where("NOT accepted").count() == 3
    want = refresh.silver_refresh(spark, source, f"{scratch}/want").collect()
    assert [spark.read.parquet(f"{scratch}/silver/{r.table_name}").count() for r in want] == [r.row_count for r in want]


def test_a_small_load_rewrites_few_parts(spark, scratch):
    columns = "id string, v string, ingestion_timestamp timestamp"
    load = lambda day, ids: spark.createDataFrame([(f" K{i}", str(day), dt.datetime(2024, 1, day)) for i in ids], columns)
    key, order = F.lower(F.trim("id")), [F.col("ingestion_timestamp").desc(), F.col("id").asc(), F.col("v").asc()]
    read = lambda: keyed.read_keyed(spark, scratch, columns)
    history = load(8, range(500))
    keyed.merge_new_loads(history, scratch, key, order)
    before = set(read().inputFiles())
    history = history.union(load(15, [3, 700]))
    keyed.merge_new_loads(history, scratch, key, order)
    after = set(read().inputFiles())
    assert len(before & after) >= keyed.PARTS - 2 and len(after) == keyed.PARTS
    assert {r.id: r.v for r in read().collect()} == {f" K{i}": "15" if i in (3, 700) else "8" for i in [*range(500), 700]}
    # A late load, and one that comes again, only in part and then whole.
    late = load(2, [3, 900]).union(load(15, [3, 4]))
    for more in (late, late.union(load(15, [4, 5]))):
        keyed.merge_new_loads(history.union(more), scratch, key, order)
        rows, loads = keyed.new_loads(history.union(more), scratch)
        assert rows.count() == loads.count() == 0
    assert {r.id: r.v for r in read().where("id in (' K3', ' K4', ' K5', ' K6', ' K900')").collect()} == {" K3": "15", " K4": "15", " K5": "15", " K6": "8", " K900": "2"}
    # Once every part has been rewritten, nothing needs the older folders.
    used = {x.split("/data/")[1].split("/")[0] for x in read().inputFiles()}
    keyed.merge_new_loads(history.union(late).union(load(22, range(500))), scratch, key, order)
    assert used <= {x.rsplit("/", 1)[1] for x in keyed.unused_folders(spark, scratch)}


def test_a_large_part_is_written_by_several_tasks(spark, scratch):
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in small}
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("orderid"))
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        keyed.merge_rows(scratch, rows, F.col("orderid"), [F.col("orderid")], parts=1)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = keyed.read_keyed(spark, scratch, rows.schema)
    assert len(table.inputFiles()) > 1
    assert table.distinct().count() == table.count() == 20_000


def test_a_load_without_keys_deletes_and_inserts(spark):
    from tallyloom.plans import history

    columns = "customerid string, customername string, city string, state string, postcode string, ingestion_timestamp timestamp"
    rows = [(key, "a", "x", "NSW", None, dt.datetime(2024, 1, d)) for key, d in (("c1", 1), (None, 8), ("c1", 15))]
    bronze = spark.createDataFrame(rows, columns)
    changes = history.customer_snapshot_changes_frame(bronze).orderBy("ingestion_timestamp").collect()
    assert [r.change for r in changes] == ["deleted", "inserted"]
    assert history.customer_history_frame(bronze).count() == 2


def test_a_finished_run_is_followed_by_a_new_one(spark, scratch):
    source = compare.data_dir("sf0.001")
    tables = {name: read_source(spark, source, t).drop("ingestion_timestamp").limit(50) for name, t in refresh.BRONZE_TABLES.items()}
    for n in (1, 2):
        refresh.end_to_end(spark, tables, f"{scratch}/bronze", scratch).collect()
        assert bronze.read_history(spark, f"{scratch}/bronze/orders").select("ingestion_timestamp").distinct().count() == n


def test_a_large_merge_is_shuffled_to_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "TASK_ROWS", 10)
    setting = "spark.sql.shuffle.partitions"
    before = int(spark.conf.get(setting))
    rows = spark.range(20 * before).select("id", F.lit("x").alias("value"))
    with keyed.enough_tasks(spark, rows.count()):
        assert int(spark.conf.get(setting)) == 2 * before
    keyed.merge_rows(f"{scratch}/table", rows, F.col("id"), [F.col("value")])
    assert int(spark.conf.get(setting)) == before
    assert keyed.read_keyed(spark, f"{scratch}/table", rows.schema).count() == 20 * before
