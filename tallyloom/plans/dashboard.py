"""The twelve dashboard datasets over the gold tables.

Seven are aggregates (customer count, revenue by month name, state and rep, the opportunity
funnel, top customers, executive KPIs); five return a gold table whole (``gold_scan``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import metrics as M
from tallyloom.operators.dimensional import with_calendar
from tallyloom.plans.gold import SalesStar


def _per_customer(star: SalesStar) -> DataFrame:
    """Exact revenue per customer id: one row for each, however many orders it has."""
    return star.order_lines.groupBy("customer_id").agg(F.sum("order_amt").alias("__rev"))


def customer_count_frame(star: SalesStar) -> DataFrame:
    return star.dim_customer.agg(F.count("customer_id").cast("bigint").alias("Customers"))


def sales_by_month_name_frame(star: SalesStar) -> DataFrame:
    """Revenue per month name with all years merged, sorted by the name as text."""
    per_day = star.order_lines.groupBy("date_key").agg(F.sum("order_amt").alias("__rev"))
    return with_calendar(per_day, "month_name").groupBy("month_name").agg(M.money_sum("__rev").alias("total_sales")).orderBy("month_name")


def revenue_by_state_frame(star: SalesStar) -> DataFrame:
    """Revenue per customer state; facts of customers outside dim_customer are left out."""
    joined = _per_customer(star).join(star.dim_customer.select("customer_id", "state"), "customer_id")
    return joined.groupBy("state").agg(M.money_sum("__rev").alias("total_revenue"))


def revenue_by_rep_frame(star: SalesStar) -> DataFrame:
    """Revenue per rep. Every non-NULL rep value has a key in dim_sales_rep and a NULL rep has
    none, so grouping order lines by their rep text equals joining facts through the key."""
    lines = star.order_lines.where(F.col("salesrep").isNotNull())
    return lines.groupBy("salesrep").agg(M.money_sum("order_amt").alias("TopSales"))


def opportunity_funnel_frame(star: SalesStar) -> DataFrame:
    return star.opportunity_lines.groupBy("status").agg(F.count("opportunity_id").cast("bigint").alias("opps"))


def top_customers_frame(star: SalesStar, k: int = 5) -> DataFrame:
    """The k customer names with the highest exact revenue, ties by name; namesakes merge."""
    joined = _per_customer(star).join(star.dim_customer.select("customer_id", "customer_name"), "customer_id")
    sums = joined.groupBy("customer_name").agg(F.sum("__rev").alias("__total"))
    top = sums.orderBy(F.col("__total").desc_nulls_last(), F.col("customer_name").asc_nulls_first()).limit(k)
    return top.select("customer_name", M.round_money("__total").alias("Top_Customer"))


def executive_kpis_frame(star: SalesStar) -> DataFrame:
    """Rounded revenue, order count, exact mean deal size rounded, and the unrounded value of
    every opportunity fact whatever its status. One aggregate over the order fact; the pipeline
    value is an uncorrelated scalar subquery over the opportunity fact."""
    pipeline = star.opportunity_lines.select(M.money_sum("amount")).scalar()
    orders = star.order_lines.agg(
        F.sum("order_amt").alias("__total"),
        F.count("order_id").cast("bigint").alias("Total_Orders"),
        F.count("order_amt").alias("__amounts"),
    )
    return orders.select(
        M.round_money("__total").alias("Total_Revenue"),
        "Total_Orders",
        M.exact_mean_rounded(F.col("__total"), F.col("__amounts")).alias("Average_Deal_Size"),
        pipeline.alias("Pipeline_Value"),
    )


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executive card: number of customers in the customer dimension."""
    return customer_count_frame(SalesStar.from_dir(spark, source_dir))


def sales_by_month_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard trend: revenue per month name, years merged, alphabetical."""
    return sales_by_month_name_frame(SalesStar.from_dir(spark, source_dir))


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: revenue per customer state, invalid and missing states included."""
    return revenue_by_state_frame(SalesStar.from_dir(spark, source_dir))


def revenue_by_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: revenue per sales rep."""
    return revenue_by_rep_frame(SalesStar.from_dir(spark, source_dir))


def opportunity_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard funnel: opportunities per clean status."""
    return opportunity_funnel_frame(SalesStar.from_dir(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard table: the five customer names with the highest revenue."""
    return top_customers_frame(SalesStar.from_dir(spark, source_dir))


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executive cards in one row."""
    return executive_kpis_frame(SalesStar.from_dir(spark, source_dir))


# Dataset name -> builder over the star, in dashboard order. Five datasets scan a gold table.
DATASETS = {
    "customer_count": customer_count_frame,
    "dim_date": lambda star: star.dim_date,
    "dim_phase": lambda star: star.dim_phase,
    "dim_product": lambda star: star.dim_product,
    "dim_sales_rep": lambda star: star.dim_sales_rep,
    "sales_by_month_name": sales_by_month_name_frame,
    "orders_fact": lambda star: star.orders_fact,
    "revenue_by_state": revenue_by_state_frame,
    "revenue_by_rep": revenue_by_rep_frame,
    "opportunity_funnel": opportunity_funnel_frame,
    "top_customers": top_customers_frame,
    "executive_kpis": executive_kpis_frame,
}


# Dashboard widgets: (title, dataset, column with the category or None, columns shown by the name
# of their measure). A measure that re-sums its dataset by category shows the dataset's own values,
# which are already one per category.
WIDGETS = [
    ("Total Revenue by State", "revenue_by_state", "state", {"sum(total_revenue)": "total_revenue"}),
    ("Sales Rep Performance", "revenue_by_rep", "salesrep", {"TopSales": "TopSales"}),
    ("Sales Pipeline Funnel", "opportunity_funnel", "status", {"sum(opps)": "opps"}),
    ("Top Five Customers", "top_customers", "customer_name", {"sum(Top_Customer)": "Top_Customer"}),
    (
        "Executive KPI Cards",
        "executive_kpis",
        None,
        {m: m for m in ("Total_Revenue", "Total_Orders", "Average_Deal_Size", "Pipeline_Value")},
    ),
]


def dashboard_widget_results_frame(star: SalesStar) -> DataFrame:
    """Every charted value in one table: a row per widget, category and measure. Cards have no category."""
    parts = []
    for title, dataset, category, measures in WIDGETS:
        values = [F.struct(F.lit(name).alias("measure"), F.col(column).cast(M.TOTAL).alias("value")) for name, column in measures.items()]
        label = F.col(category) if category else F.lit(None).cast("string")
        parts.append(DATASETS[dataset](star).select(F.lit(title).alias("widget"), label.alias("category"), F.inline(F.array(*values))))
    return reduce(DataFrame.unionByName, parts)


def dashboard_widget_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each chart, table and card of the dashboard shows."""
    return dashboard_widget_results_frame(SalesStar.from_dir(spark, source_dir))
