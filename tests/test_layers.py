"""Jobs over whole layers: names in SQL, a star schema of trusted rows, past figures, repeated loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyloom.plans import checks, dashboard, gold, history, refresh
from tallyloom.sources.tables import overwrite_table

from .compare import spark_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_names_of_all_layers_follow_a_refresh(spark, odd, data_root, scratch):
    listed = {r["table_name"]: r for r in refresh.sql_layer_tables(spark, odd, scratch).collect()}
    assert len(listed) == 13
    assert listed["bronze_orders"]["layer"] == "bronze" and listed["dim_date"]["layer"] == "gold"
    assert listed["silver_orders"]["row_count"] == gold.silver_orders(spark, odd).count()
    assert listed["dim_sales_rep"]["columns"] == ["sales_rep_key", "salesrep"]
    refresh.gold_refresh(spark, f"{data_root}/sf0.001", scratch).collect()
    now = spark.sql("SELECT count(*) FROM silver_orders").first()[0]
    assert now == gold.silver_orders(spark, f"{data_root}/sf0.001").count() != listed["silver_orders"]["row_count"]


def test_strict_star_holds_no_critical_failure(spark, odd, scratch):
    counts = {r["table_name"]: r["row_count"] for r in refresh.strict_gold_refresh(spark, odd, scratch).collect()}
    assert len(counts) == 13
    graded = {"customers": checks.customers_quality_status, "orders": checks.orders_quality_status, "opportunities": checks.opportunities_quality_status}
    for name, query in graded.items():
        failed = query(spark, odd).agg(F.count_if(F.col("dq_status") == "FAIL"), F.count("*")).first()
        assert (counts[f"quarantined_{name}"], counts[f"accepted_{name}"]) == (failed[0], failed[1] - failed[0])
    fact = spark.read.parquet(f"{scratch}/strict/gold/orders_fact")
    assert fact.where("order_amt IS NULL OR order_amt < 0").isEmpty()
    assert fact.count() == fact.select("order_id").distinct().count() == counts["orders_fact"] > 0


def test_past_figures_end_with_the_current_ones(spark, odd):
    rows = history.kpi_backfill(spark, odd).orderBy("load_date").collect()
    stamps = gold.SalesStar.from_dir(spark, odd).bronze_orders.select(F.to_date("ingestion_timestamp")).distinct().count()
    assert len(rows) >= stamps
    current = dashboard.executive_kpis(spark, odd).first()
    assert rows[-1][1:] == (dashboard.customer_count(spark, odd).first()[0], *current)
    assert rows[0]["Total_Revenue"] != rows[-1]["Total_Revenue"]


def test_loads_before_a_table_exists_count_as_empty(spark):
    """Made-up loads: orders start a day after customers."""
    day = dt.datetime(2024, 1, 1, 3)
    star = gold.SalesStar(
        spark.createDataFrame([("C1", "Ada", "Perth", "wa", None, day)], "customerid string, customername string, city string, state string, postcode string, ingestion_timestamp timestamp"),
        spark.createDataFrame(
            [("1", "C1", "p", "2024-01-01", "1", "5.00", "Kim", day + dt.timedelta(days=1))],
            "orderid string, customerid string, productid string, orderdate string, quantity string, orderamt string, salesrep string, ingestion_timestamp timestamp",
        ),
        spark.createDataFrame([], "opportunityid string, customerid string, state string, salesrep string, phase string, amount string, date string, ingestion_timestamp timestamp"),
    )
    got = spark_rows(history.kpi_backfill_frame(star))
    assert [r[1:] for r in got] == [(1, None, 0, None, None), (1, "5.00", 1, "5.00", None)]


def test_repeated_loads_go_and_the_rest_stays(spark, scratch):
    """Made-up loads: equal rows in another order, a value that moved to the next column, and an old
    load that comes back."""
    loads = [
        [("a", None), ("b", "x"), ("b", "x")],
        [("b", "x"), ("a", None), ("b", "x")],
        [("b", "x"), (None, "a"), ("b", "x")],
        [("b", "x"), (None, "a")],
        [("a", None), ("b", "x"), ("b", "x")],
    ]
    rows = [(*row, dt.datetime(2024, 1, 1 + i)) for i, load in enumerate(loads) for row in load]
    given = spark.createDataFrame(rows, "k string, v string, ingestion_timestamp timestamp")
    overwrite_table(given, f"{scratch}/given")
    report = history.bronze_retry_cleanup_frame({"orders": spark.read.parquet(f"{scratch}/given")}, f"{scratch}/clean")
    assert [r["repeated"] for r in report.orderBy("ingestion_timestamp").collect()] == [False, True, False, False, False]
    kept = spark.read.parquet(f"{scratch}/clean/bronze_orders.parquet")
    assert kept.columns == given.columns and kept.count() == given.count() - 3
    assert history.repeated_loads(kept).where("repeated").isEmpty()
