"""Properties of the pipeline on the given tables: flags keep rows, cleaning is idempotent,
results survive repartitioning, quarantine loses nothing, row order where it is part of the
result, and plans without Python evaluation or cartesian products."""

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.text import clean_code, clean_text
from tallyloom.operators.snapshots import latest_load
from tallyloom.plans import analytics, checks, dashboard, gold
from tallyloom.plans.gold import SalesStar
from tallyloom.sources.tables import read_source

from . import compare


@pytest.fixture(scope="module")
def odd(spark):
    return compare.data_dir("odd")


def test_silver_keeps_one_row_per_raw_key(spark, odd):
    bronze = read_source(spark, odd, "bronze_orders")
    raw_keys = latest_load(bronze).select("orderid").distinct().count()
    assert gold.silver_orders(spark, odd).count() == raw_keys


def test_cleaning_twice_changes_nothing(spark, odd):
    silver = gold.silver_customers(spark, odd)
    again = silver.select(clean_text("customerid").alias("a"), clean_text("customername").alias("b"), clean_code("state").alias("c"))
    once = silver.select(F.col("customerid").alias("a"), F.col("customername").alias("b"), F.col("state").alias("c"))
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_results_survive_repartitioning(spark, odd):
    star = SalesStar.from_dir(spark, odd)
    shuffled = SalesStar(
        star.bronze_customers.repartition(5),
        star.bronze_orders.repartition(13, "salesrep"),
        star.bronze_opportunities.repartition(3),
        star.product_master,
    )
    a = compare.spark_rows(dashboard.revenue_by_state_frame(star))
    b = compare.spark_rows(dashboard.revenue_by_state_frame(shuffled))
    assert sorted(a, key=str) == sorted(b, key=str)


def test_quarantine_loses_no_rows(spark, odd, scratch):
    routed = checks.orders_quarantine(spark, odd, scratch)
    silver = gold.silver_orders(spark, odd).count()
    counts = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    assert sum(counts.values()) == silver
    assert routed.where((F.col("route") == "quarantined") != (F.col("dq_status") == "FAIL")).count() == 0
    assert spark.read.parquet(f"{scratch}/orders/route=quarantined").count() == counts["quarantined"]


def test_month_names_are_sorted_as_text(spark, odd):
    names = [r["month_name"] for r in dashboard.sales_by_month_name(spark, odd).collect()]
    assert names == sorted(names) and len(names) == 12


def test_period_reports_are_in_time_order(spark, odd):
    years = [r["year"] for r in analytics.revenue_by_year(spark, odd).collect()]
    assert years == sorted(years) and 1900 in years and 9999 in years
    ym = [(r["year"], r["month"]) for r in analytics.revenue_by_year_month(spark, odd).collect()]
    assert ym == sorted(ym)


def test_sales_fact_detail_reconciles_with_kpis(spark, odd):
    detail = analytics.sales_fact_detail(spark, odd).agg(F.sum("revenue")).first()[0]
    kpi = dashboard.executive_kpis(spark, odd).first()["Total_Revenue"]
    assert round(detail, 2) == kpi


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn", [dashboard.revenue_by_state, dashboard.executive_kpis, analytics.state_scorecard, analytics.opportunity_conversion]
)
def test_plans_have_no_python_or_cartesian_product(spark, odd, fn):
    df = fn(spark, odd)
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_what_a_report_needs(spark, odd):
    star = SalesStar.from_dir(spark, odd)
    customers_only = dashboard.customer_count_frame(star)._jdf.queryExecution().executedPlan().toString()
    assert "bronze_customers" in customers_only
    assert "bronze_orders" not in customers_only and "product_master" not in customers_only
    # The newest-load subquery reads the stamp column alone.
    assert "ReadSchema: struct<ingestion_timestamp:timestamp>" in customers_only
    funnel = dashboard.opportunity_funnel_frame(star)._jdf.queryExecution().executedPlan().toString()
    assert "product_master" not in funnel


def test_widgets_show_their_datasets_unchanged(spark, odd):
    star = SalesStar.from_dir(spark, odd)
    shown = dashboard.dashboard_widget_results_frame(star).collect()
    for title, dataset, category, measures in dashboard.WIDGETS:
        for row in dashboard.DATASETS[dataset](star).collect():
            for measure, column in measures.items():
                assert (title, row[category] if category else None, measure, row[column]) in shown
