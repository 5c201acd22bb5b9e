"""Reports over a handful of raw rows, with answers worked out by hand, and the plans behind them."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyloom.plans import checks, customer_buckets, dashboard, gold
from tallyloom.plans.gold import SalesStar
from tallyloom.plans.refresh import refresh_gold, register_views, write_silver

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)


@pytest.fixture(scope="module")
def star(spark):
    """Made-up loads: an id in two spellings, an unknown customer, text for numbers, a placeholder date."""
    customers = [
        ("C1", "Ada", "Perth", "wa", "6000", NEW),
        (" c1", "Zoe", "Perth", "vic", "6000", NEW),  # later name: the duplicate of C1
        ("C2", "Bo", "Hobart", "tas", "7000", NEW),
        ("C3", None, "Hobart", "tas", "7000", NEW),
        ("C4", "Old", "Perth", "wa", "6000", OLD),
    ]
    orders = [
        ("1", "c1", "p1", "2024-01-05", "1", "10.50", "Kim", NEW),
        ("2", "C1", "p2", "9999-12-31", "2", "4.50", "Kim", NEW),
        ("3", "C2", "p1", "2023-01-05", "1", "7.00", None, NEW),
        ("4", "C3", "p1", None, "1", "1.00", "Lee", NEW),
        ("5", "C4", "p1", "2024-01-05", "1", "99.00", "Lee", NEW),
        ("x", "C1", "p1", "2024-01-05", "1", "99.00", "Lee", NEW),
        ("6", "C1", "p1", "2024-01-05", "1", "99.00", "Kim", OLD),
    ]
    opportunities = [
        ("o1", "C1", "wa", "Kim", "2- Closed Won", "100.00", "2023-12-01", NEW),
        ("o2", "C9", "wa", "Kim", "1- Open", "50.00", "2023-12-01", NEW),
    ]
    return SalesStar(
        spark.createDataFrame(customers, "CustomerID string, CustomerName string, City string, State string, PostCode string, ingestion_timestamp timestamp"),
        spark.createDataFrame(
            orders,
            "OrderID string, CustomerID string, ProductID string, OrderDate string, Quantity string, OrderAmt string, SalesRep string, "
            "ingestion_timestamp timestamp",
        ),
        spark.createDataFrame(
            opportunities,
            "OpportunityID string, CustomerID string, State string, SalesRep string, Phase string, Amount string, Date string, "
            "ingestion_timestamp timestamp",
        ),
    )


def test_reports_give_the_answers_worked_out_by_hand(star):
    assert dashboard.customer_count_frame(star).collect() == [(2,)]
    assert sorted(dashboard.revenue_by_state_frame(star).collect()) == [("TAS", Decimal("7.00")), ("WA", Decimal("15.00"))]
    assert sorted(dashboard.revenue_by_rep_frame(star).collect()) == [("kim", Decimal("15.00")), ("lee", Decimal("1.00"))]
    assert dashboard.sales_by_month_name_frame(star).collect() == [("December", Decimal("4.50")), ("January", Decimal("17.50"))]
    assert [r["customer_name"] for r in dashboard.top_customers_frame(star).collect()] == ["ada", "bo"]


def test_widgets_show_their_datasets(star):
    shown = {(r["widget"], r["category"], r["measure"]): r["value"] for r in dashboard.dashboard_widget_results_frame(star).collect()}
    assert shown["Total Revenue by State", "WA", "sum(total_revenue)"] == 15
    assert shown["Sales Rep Performance", "lee", "TopSales"] == 1
    assert shown["Sales Pipeline Funnel", "CLOSED WON", "sum(opps)"] == 1
    assert shown["Executive KPI Cards", None, "Total_Orders"] == 4
    assert shown["Executive KPI Cards", None, "Pipeline_Value"] == 100


def test_a_report_leaves_out_flags_it_does_not_read(spark, data_root):
    report = dashboard.revenue_by_state(spark, f"{data_root}/sf0.001")
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Scan ExistingRDD" not in plan and plan.count("orderamt") > 0
    assert "date_key" not in plan and "is_large_deal_suspicious" not in plan


def tables_read(report):
    return {path.rsplit("/", 1)[-1].removesuffix(".parquet") for path in report.inputFiles()}


def test_a_report_reads_only_the_tables_it_needs(spark, data_root):
    source = f"{data_root}/sf0.001"
    assert tables_read(checks.display_labels(spark, source)) == {"bronze_opportunities"}
    assert tables_read(checks.large_deal_monitor(spark, source)) == {"bronze_opportunities", "bronze_orders"}
    assert tables_read(gold.dim_date(spark, source)) == {"bronze_opportunities", "bronze_orders"}


def test_duplicate_flags_read_their_load_once(spark, data_root):
    source = f"{data_root}/sf0.001"
    # Each load is read once for its rows, where one row of each key is kept: the table's own and the one it is checked against.
    for report in (gold.silver_orders(spark, source), gold.silver_opportunities(spark, source)):
        assert report._jdf.queryExecution().optimizedPlan().toString().count("(__rn#") == 2


def test_buckets_by_customer_join_without_an_exchange(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    found = customer_buckets.customer_bucket_refresh(spark, source, scratch, "made_for_test")
    assert sorted(map(str, found.collect())) == sorted(map(str, dashboard.revenue_by_state(spark, source).collect()))
    busy, others = ({r[0] for r in spark.table(f"made_for_test.{name}").select("customer_id").distinct().collect()} for name in ("busy_orders", "orders_fact"))
    assert "c7" in busy and len(busy) < len(others) and not busy & others
    plan = customer_buckets.bucketed_revenue(spark, "made_for_test")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == plan.count("Exchange hashpartitioning(state") == 1


def test_written_tables_can_be_queried_by_name(spark, star, scratch):
    tables = SalesStar(star.bronze_customers, star.bronze_orders, star.bronze_opportunities)
    refresh_gold(spark, write_silver(tables, f"{scratch}/silver"), scratch).collect()
    assert {"silver_orders", "orders_fact", "dim_customer"} <= set(register_views(spark, scratch))
    got = spark.sql("SELECT r.salesrep, sum(order_amt) FROM orders_fact JOIN dim_sales_rep r USING (sales_rep_key) GROUP BY 1 ORDER BY 1")
    assert got.collect() == [("kim", Decimal("15.00")), ("lee", Decimal("1.00"))]
