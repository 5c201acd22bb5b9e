"""Operators on small rows built here, checked against brute-force answers. Rows are made up
for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.dimensional import surrogate_keys
from tallyloom.operators.quality import FAIL, SPREAD, WARN, Rule, busy_keys, flag_duplicates, quality_status, spread_join, unlisted
from tallyloom.operators.ranking import global_positions, global_rank, rank_within_groups
from tallyloom.operators.snapshots import keep_first, keep_latest, latest_load, merge_into, snapshot_changes, version_history
from tallyloom.sources import tables
from tallyloom.streaming.orders import source_stream


def test_global_positions_are_a_sorted_numbering(spark):
    rnd = random.Random(3)
    values = [(rnd.choice([None, rnd.randint(0, 50)]),) for _ in range(500)]
    df = spark.createDataFrame(values, "v int")
    rows = global_positions(df, [F.col("v").asc_nulls_first()], "pos", partitions=7).collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 501))
    ordered = [r["v"] for r in sorted(rows, key=lambda r: r["pos"])]
    assert ordered == sorted((r[0] for r in values), key=lambda v: (v is not None, v if v is not None else 0))


def test_global_rank_matches_sql_rank(spark):
    rnd = random.Random(5)
    values = [(i, rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 9])) for i in range(300)]
    df = spark.createDataFrame(values, "id int, v int")
    got = {r["id"]: r["rank"] for r in global_rank(df, [F.col("v").desc_nulls_last()], ["v"], "rank").collect()}
    non_null = [v for _, v in values if v is not None]
    for i, v in values:
        expected = 1 + sum(1 for w in non_null if w > v) if v is not None else len(non_null) + 1
        assert got[i] == expected


def test_rank_within_groups_matches_row_number(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 1000), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = rank_within_groups(df, ["k"], [F.col("v").asc(), F.col("id").asc()], "r").collect()
    by_key = {}
    for k, v, i in rows:
        by_key.setdefault(k, []).append((v, i))
    expected = {}
    for k, items in by_key.items():
        for n, (v, i) in enumerate(sorted(items), start=1):
            expected[i] = n
    assert {r["id"]: r["r"] for r in got} == expected


def test_surrogate_keys_null_first_binary_order(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("a  b",), ("a b",), ("",)], "salesrep string")
    rows = surrogate_keys(df, "salesrep", "key").orderBy("key").collect()
    assert [r["salesrep"] for r in rows] == [None, "", "B", "a  b", "a b", "b"]
    assert [r["key"] for r in rows] == [1, 2, 3, 4, 5, 6]


def test_keep_latest_prefers_newest_then_smallest_nulls_last(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("1", "z", t1), ("1", None, t2), ("1", "b", t2), (None, "x", t2), (None, "a", t2)]
    df = spark.createDataFrame(rows, "id string, v string, ingestion_timestamp timestamp")
    got = sorted((r["id"] or "", r["v"]) for r in keep_latest(df, ["id"], ["v"]).collect())
    assert got == [("", "a"), ("1", "b")]
    assert latest_load(df).count() == 4


def test_flag_duplicates_marks_all_but_first(spark):
    rows = [("c1", "b", 1), ("c1", "a", 2), ("c1", None, 3), ("c2", "x", 4), (None, "y", 5), ("c3", "same", 7), ("c3", "same", 6)]
    df = spark.createDataFrame(rows, "k string, v string, id int")
    got = {r["id"]: r["is_duplicate"] for r in flag_duplicates(df, "k", ["v"], "id").collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False, 7: True}


@pytest.mark.parametrize("parts", [1, 32])
def test_flag_duplicates_with_a_hot_null_key(spark, parts):
    rows = [(None, i % 7, i) for i in range(3000)] + [("k", 1, 9999), ("k", None, 9998), ("k", 1, 9997)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(8)
    flagged = flag_duplicates(df, "k", ["v"], "id", keyless_parts=parts)
    firsts = [r["id"] for r in flagged.where(~F.col("is_duplicate")).collect()]
    assert sorted(firsts) == [0, 9997]
    assert flagged.count() == 3003


def test_only_busy_keys_are_spread(spark):
    rows = [("hot", i) for i in range(5000)] + [(f"k{i % 4000}", i) for i in range(5000)] + [(None, i) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, id int").repartition(8)
    busy = busy_keys(df.select("k"))
    assert [r[0] for r in busy.collect()] == ["hot"]
    lookup = spark.createDataFrame([("hot", 1), *((f"k{i}", i) for i in range(3000))], "name string, v int")
    for how, n in (("inner", 5000 + 3000 + 1000), ("left", len(rows))):
        joined = spread_join(df, "k", lookup, "name", how, "id", busy)
        found = {r["id"]: r["v"] for r in joined.where("k = 'hot'").collect()}
        assert joined.count() == n and found == {i: 1 for i in range(5000)}
    # Each part of the busy key is a key of its own for the shuffle; the others have one part.
    part = F.when(F.col("k") == "hot", F.pmod(F.xxhash64("id"), F.lit(SPREAD))).otherwise(0)
    sizes = df.groupBy("k", part).count().where("k = 'hot'")
    assert sizes.count() == SPREAD and sizes.agg(F.max("count")).first()[0] < 5000 / SPREAD * 2
    assert spread_join(df.limit(0), "k", lookup, "name").count() == 0


def test_unlisted_never_multiplies_rows(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), ("a",), (None,)], "k string")
    got = sorted((r["k"] or "", r["is_orphan"]) for r in unlisted(child, "k", parent, "k", "is_orphan").collect())
    assert got == [("", True), ("a", False), ("a", False), ("b", True)]


def test_quality_status_order_and_null_flags(spark):
    df = spark.createDataFrame([(True, None, True), (False, False, True), (None, False, False)], "a boolean, b boolean, c boolean")
    rules = [Rule("rule_a", "a", FAIL), Rule("rule_b", "b", FAIL), Rule("rule_c", "c", WARN)]
    got = [(r["dq_issues"], r["dq_status"]) for r in quality_status(df, rules).collect()]
    assert got == [(["rule_a", "rule_c"], "FAIL"), (["rule_c"], "WARN"), ([], "PASS")]


def test_snapshot_changes_and_history(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [
        ("a", "x", t[0]), ("b", "y", t[0]),
        ("a", "x", t[1]), ("b", "z", t[1]), ("c", None, t[1]),
        ("a", "x", t[2]), ("c", None, t[2]),
        ("a", "w", t[3]), ("b", "z", t[3]), ("c", None, t[3]),
    ]
    df = spark.createDataFrame(rows, "k string, v string, ingestion_timestamp timestamp")
    changes = {(r["k"], r["ingestion_timestamp"]): r["change"] for r in snapshot_changes(df, "k", ["v"]).collect()}
    assert changes == {
        ("b", t[1]): "updated", ("c", t[1]): "inserted", ("b", t[2]): "deleted", ("a", t[3]): "updated", ("b", t[3]): "inserted",
    }
    hist = sorted((r["k"], r["v"], r["valid_from"], r["valid_to"], r["is_current"]) for r in version_history(df, "k", ["v"]).collect())
    assert hist == [
        ("a", "w", t[3], None, True), ("a", "x", t[0], t[3], False),
        ("b", "y", t[0], t[1], False), ("b", "z", t[1], t[2], False), ("b", "z", t[3], None, True),
        ("c", None, t[1], None, True),
    ]


def test_merge_into_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(tuple(r) for r in merge_into(target, updates, "k").collect()) == [("a", 1), ("b", 20), ("c", 30)]


def test_keep_first_handles_a_hot_key(spark):
    rows = [("hot", i) for i in range(2000)] + [("cold", 5)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(8)
    got = sorted(tuple(r) for r in keep_first(df, ["k"], [F.col("v").desc()]).collect())
    assert got == [("cold", 5), ("hot", 1999)]


def test_enforce_schema_lists_failures_in_schema_order(spark):
    from pyspark.sql import types as T

    from tallyloom.operators.conform import enforce_schema

    # Made-up raw rows: good values, bad values and NULLs.
    rows = [("7", "2024-01-05", "1.5", "x"), ("7.0", "2024-02-30", "abc", None), (None, None, None, "y")]
    df = spark.createDataFrame(rows, "id string, day string, qty string, note string")
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("day", T.DateType()),
            T.StructField("qty", T.DoubleType()),
            T.StructField("note", T.StringType()),
        ]
    )
    out = enforce_schema(df, schema).collect()
    assert [r["failed_columns"] for r in out] == [[], ["id", "day", "qty"], []]
    assert out[0]["id"] == 7 and out[0]["day"] == dt.date(2024, 1, 5) and out[0]["qty"] == 1.5
    assert out[1]["id"] is None and out[1]["note"] is None


def test_tasks_read_small_parts_of_a_table(spark, scratch, monkeypatch):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.range(100_000).select(F.xxhash64("id").alias("v")).coalesce(1).write.parquet(f"{scratch}/values.parquet")
    try:
        monkeypatch.setattr(tables, "READ_BYTES", 1 << 16)
        for read in (tables.read_source, source_stream):
            spark.conf.set(setting, "128m")
            read(spark, scratch, "values")
            assert spark.read.parquet(f"{scratch}/values.parquet").rdd.getNumPartitions() > 8
        spark.conf.set(setting, str(1 << 14))
        tables.read_source(spark, scratch, "values")
        assert spark.conf.get(setting).rstrip("b") == str(1 << 14)
    finally:
        spark.conf.set(setting, before)
