"""Quality reporting over the silver layer: per-row issue lists and statuses, the issue
dashboard, quarantine, source tracing, date and number checks, sequence warnings, conformance
to the customer table, presentation labels and schema enforcement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.dates import PLACEHOLDER_DATES, strict_date
from tallyloom.functions.hashing import source_hash
from tallyloom.functions.numbers import is_decimal_text, is_whole_number_text, to_bigint, to_money
from tallyloom.functions.text import canonical_name, clean_text, title_words
from tallyloom.operators import metrics as M
from tallyloom.operators.conform import enforce_schema
from tallyloom.operators.quality import (
    FAIL,
    WARN,
    Rule,
    issue_counts,
    outside_domain,
    placeholder_rep,
    quality_status,
    route_by_status,
    spread_join,
    unlisted,
)
from tallyloom.operators.snapshots import latest_load
from tallyloom.plans.analytics import latest_load_date
from tallyloom.plans.gold import SalesStar
from tallyloom.plans.silver import ORDER_COLUMNS, busy_customers, current_rows, lower_headers
from tallyloom.sources.tables import new_warehouse, overwrite_table, read_source, read_table

# Days after today beyond which an order date is treated as a future-dated entry.
FUTURE_HORIZON_DAYS = 90
# Days an order may precede its customer's first opportunity before it is questioned.
SEQUENCE_TOLERANCE_DAYS = 30


ORDER_RULES = [
    Rule("missing_orderid", "orderid_is_null", FAIL),
    Rule("duplicate_orderid", "is_duplicate", FAIL),
    Rule("missing_orderamt", "orderamt_is_null", FAIL),
    Rule("negative_orderamt", "orderamt_invalid", FAIL),
    Rule("missing_quantity", "quantity_is_null", FAIL),
    Rule("invalid_quantity", "quantity_invalid", FAIL),
    Rule("missing_customerid", "customerid_is_null", WARN),
    Rule("orphan_customer", "is_orphan", WARN),
    Rule("large_deal", "is_large_deal_suspicious", WARN),
    Rule("invalid_salesrep", "invalid_salesrep", WARN),
    Rule("missing_productid", "productid_is_null", WARN),
    Rule("missing_orderdate", "orderdate_is_null", WARN),
]

OPPORTUNITY_RULES = [
    Rule("missing_opportunityid", "opportunityid_is_null", FAIL),
    Rule("duplicate_opportunityid", "is_duplicate", FAIL),
    Rule("missing_amount", lambda: F.col("amount").isNull(), FAIL),
    Rule("negative_amount", "amount_invalid", FAIL),
    Rule("missing_customerid", "customerid_is_null", WARN),
    Rule("orphan_customer", "is_orphan", WARN),
    Rule("large_deal", "is_large_deal_suspicious", WARN),
    Rule("invalid_salesrep", "invalid_salesrep", WARN),
    Rule("missing_state", lambda: F.col("state").isNull(), WARN),
    Rule("invalid_state", lambda: F.col("state").isNotNull() & outside_domain(F.upper("state")), WARN),
]

CUSTOMER_RULES = [
    Rule("missing_customerid", "customerid_is_null", FAIL),
    Rule("duplicate_customerid", "is_duplicate", FAIL),
    Rule("missing_customername", "customername_is_null", WARN),
    Rule("missing_state", lambda: F.col("state").isNull(), WARN),
    Rule("invalid_state", "invalid_state", WARN),
]

# The typed order schema that raw order text is conformed to.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("orderid", T.LongType()),
        T.StructField("customerid", T.StringType()),
        T.StructField("productid", T.StringType()),
        T.StructField("orderdate", T.DateType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("orderamt", T.DecimalType(18, 2)),
        T.StructField("salesrep", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)


def orders_quality_status_frame(star: SalesStar) -> DataFrame:
    return quality_status(star.silver_orders, ORDER_RULES).select("orderid", "customerid", "orderamt", "dq_issues", "dq_status")


def opportunities_quality_status_frame(star: SalesStar) -> DataFrame:
    return quality_status(star.silver_opportunities, OPPORTUNITY_RULES).select(
        "opportunityid", "customerid", "amount", "dq_issues", "dq_status"
    )


def customers_quality_status_frame(star: SalesStar) -> DataFrame:
    return quality_status(star.silver_customers, CUSTOMER_RULES).select("customerid", "customername", "state", "dq_issues", "dq_status")


def dq_issue_summary_frame(star: SalesStar) -> DataFrame:
    parts = [
        issue_counts(customers_quality_status_frame(star), CUSTOMER_RULES, "customers"),
        issue_counts(orders_quality_status_frame(star), ORDER_RULES, "orders"),
        issue_counts(opportunities_quality_status_frame(star), OPPORTUNITY_RULES, "opportunities"),
    ]
    return reduce(DataFrame.unionByName, parts)


def split_by_status(graded: DataFrame, path: str) -> DataFrame:
    """Write graded rows to ``path``, FAIL rows in the partition ``route=quarantined`` and all others
    in ``route=accepted``, and return them read back: one pass, and nothing is dropped."""
    routed = route_by_status(graded)
    overwrite_table(routed, path, partition_by=["route"])
    # A table without rows has no partition to take a schema from.
    return routed.sparkSession.read.schema(routed.schema).parquet(path)


def orders_quarantine_frame(star: SalesStar, warehouse: str) -> DataFrame:
    """Accepted orders and quarantined FAIL orders with their issues, as ``<warehouse>/orders``."""
    graded = orders_quality_status_frame(star).select("orderid", "customerid", "orderamt", "dq_status", "dq_issues")
    return split_by_status(graded, f"{warehouse}/orders")


# -- revenue that reports leave out --------------------------------------------------------


def customer_orphans_report_frame(star: SalesStar) -> DataFrame:
    """Orders and revenue per raw customer id that the customer table lacks: what the order fact
    leaves out. Orders are summed per id before the ids are looked up."""
    orders = current_rows(star.bronze_orders, "orderid", ORDER_COLUMNS).where(to_bigint("orderid").isNotNull())
    per_id = orders.groupBy("customerid").agg(M.rows().alias("orders"), M.money_sum(to_money("orderamt")).alias("revenue"))
    known = star.silver_customers.select(F.col("customerid").alias("__known"))
    return per_id.join(known, clean_text("customerid") == F.col("__known"), "left_anti")


def revenue_reconciliation_frame(star: SalesStar) -> DataFrame:
    """Rows and revenue at each stage from the newest load to the charts, and what each stage drops
    of the one before it; the charts are compared with the order fact.

    One pass over the cleansed orders gives all stages but the first. Orders are summed per customer
    before the customer dimension tells which of them the state chart counts."""
    identified = ~F.col("orderid_is_null")
    fact = identified & ~F.col("is_orphan")
    counted = {
        "cleansed": F.lit(True),
        "identified": identified,
        "fact": fact,
        "by_month": fact & F.col("date_key").isNotNull(),
        "by_rep": fact & F.col("salesrep").isNotNull(),
    }
    sums = [F.count_if(rule).alias(f"{stage}_rows") for stage, rule in counted.items()]
    sums += [F.sum(F.when(rule, F.col("orderamt"))).alias(f"{stage}_revenue") for stage, rule in counted.items()]
    listed = star.dim_customer.select(F.col("customer_id").alias("__listed"))
    per_customer = star.silver_orders.groupBy("customerid").agg(*sums).join(listed, F.col("customerid") == F.col("__listed"), "left")
    for figure in ("rows", "revenue"):
        per_customer = per_customer.withColumn(f"by_state_{figure}", F.when(F.col("__listed").isNotNull(), F.col(f"fact_{figure}")))

    raw = latest_load(lower_headers(star.bronze_orders))
    loaded = raw.select(F.struct(M.rows().alias("rows"), F.sum(to_money("orderamt")).alias("revenue"))).scalar()

    def figure(stage: str, name: str) -> F.Column:
        total = loaded[name] if stage == "loaded" else F.sum(f"{stage}_{name}")
        return F.coalesce(total, F.lit(0)).cast("bigint" if name == "rows" else M.TOTAL)

    before = {"loaded": "loaded", "cleansed": "loaded", "identified": "cleansed", "fact": "identified"}
    before |= {chart: "fact" for chart in ("by_month", "by_state", "by_rep")}
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            figure(stage, "rows").alias("rows"),
            figure(stage, "revenue").alias("revenue"),
            (figure(previous, "rows") - figure(stage, "rows")).alias("dropped_rows"),
            (figure(previous, "revenue") - figure(stage, "revenue")).cast(M.TOTAL).alias("dropped_revenue"),
        )
        for stage, previous in before.items()
    ]
    return per_customer.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def silver_source_trace_frame(bronze_orders: DataFrame) -> DataFrame:
    rows = current_rows(bronze_orders, "orderid", ORDER_COLUMNS)
    return rows.select(to_bigint("orderid").alias("orderid"), "ingestion_timestamp", source_hash(ORDER_COLUMNS).alias("source_hash"))


def order_date_checks_frame(bronze_orders: DataFrame, today=None, horizon_days: int = FUTURE_HORIZON_DAYS) -> DataFrame:
    """Current orders whose date text is unreadable, a placeholder, or beyond today + horizon.
    ``today`` defaults to the date of the newest order load."""
    bronze_orders = lower_headers(bronze_orders)
    rows = current_rows(bronze_orders, "orderid", ORDER_COLUMNS)
    today_col = F.lit(today).cast("date") if today is not None else latest_load_date(bronze_orders)
    parsed = strict_date("orderdate")
    placeholder = F.coalesce(parsed.isin(*[F.lit(d).cast("date") for d in PLACEHOLDER_DATES]), F.lit(False))
    flags = rows.select(
        "orderid",
        "orderdate",
        (F.col("orderdate").isNotNull() & parsed.isNull()).alias("date_unparseable"),
        placeholder.alias("date_placeholder"),
        F.coalesce(~placeholder & (parsed > F.date_add(today_col, horizon_days)), F.lit(False)).alias("date_future"),
    )
    return flags.where(F.col("date_unparseable") | F.col("date_placeholder") | F.col("date_future"))


def order_opportunity_sequence_frame(star: SalesStar, tolerance_days: int = SEQUENCE_TOLERANCE_DAYS) -> DataFrame:
    """Orders dated more than ``tolerance_days`` before their customer's first dated opportunity.
    Opportunities are reduced to one row per customer before the join."""
    firsts = (
        star.silver_opportunities.where(F.col("date").isNotNull() & F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.min("date").alias("first_opportunity_date"))
    )
    orders = star.silver_orders.where(F.col("customerid").isNotNull() & F.col("orderdate").isNotNull()).select(
        "orderid", "customerid", "orderdate"
    )
    joined = spread_join(orders, "customerid", firsts.withColumnRenamed("customerid", "id"), "id", busy=star.busy_buyers)
    joined = joined.withColumn("days_before", F.datediff("first_opportunity_date", "orderdate").cast("int"))
    return joined.where(F.col("days_before") > tolerance_days).select(
        "orderid", "customerid", "orderdate", "first_opportunity_date", "days_before"
    )


def numeric_integrity_check_frame(bronze_orders: DataFrame) -> DataFrame:
    rows = current_rows(bronze_orders, "orderid", ORDER_COLUMNS)
    flags = rows.select(
        "orderid",
        "quantity",
        "orderamt",
        (F.col("orderamt").isNotNull() & ~is_decimal_text("orderamt")).alias("amount_not_numeric"),
        (F.col("quantity").isNotNull() & ~is_whole_number_text("quantity")).alias("quantity_not_whole"),
    )
    return flags.where(F.col("amount_not_numeric") | F.col("quantity_not_whole"))


def display_labels_frame(star: SalesStar) -> DataFrame:
    """Title-case labels; placeholder reps become NULL."""
    opp = star.silver_opportunities
    rep = F.when(placeholder_rep("salesrep"), F.lit(None).cast("string")).otherwise(title_words("salesrep"))
    return opp.select("opportunityid", rep.alias("salesrep_label"), title_words("status_clean").alias("stage_label"))


def opportunity_customer_conformance_frame(star: SalesStar) -> DataFrame:
    """Opportunities checked against the customer table (not orders), with upper-cased and
    validated state codes."""
    opp = star.silver_opportunities.select("opportunityid", "customerid", F.upper("state").alias("state_code"))
    checked = unlisted(opp, "customerid", star.silver_customers, "customerid", "is_orphan_customer", busy=busy_customers(star.bronze_opportunities))
    return checked.withColumn("invalid_state", outside_domain("state_code"))


def large_deal_monitor_frame(star: SalesStar) -> DataFrame:
    """Orders and opportunities flagged as suspiciously large, for review. Read from silver,
    because the facts keep the rows but not the flag."""
    orders = star.silver_orders.where(F.col("is_large_deal_suspicious")).select(
        F.lit("order").alias("source"),
        F.col("orderid").cast("string").alias("record_id"),
        "customerid",
        F.col("orderamt").alias("amount"),
        F.col("orderdate").alias("date"),
        "salesrep",
    )
    opportunities = star.silver_opportunities.where(F.col("is_large_deal_suspicious")).select(
        F.lit("opportunity").alias("source"),
        F.col("opportunityid").alias("record_id"),
        "customerid",
        "amount",
        "date",
        "salesrep",
    )
    return orders.unionByName(opportunities)


def rep_spelling_variants_frame(bronze_orders: DataFrame, bronze_opportunities: DataFrame) -> DataFrame:
    """Rep names written in several ways in the latest order and opportunity loads. Raw values
    are counted first, so the grouping by canonical name works on distinct spellings only."""
    raw = latest_load(lower_headers(bronze_orders)).select("salesrep").unionAll(
        latest_load(lower_headers(bronze_opportunities)).select("salesrep")
    )
    spellings = raw.groupBy("salesrep").agg(F.count(F.lit(1)).alias("__rows")).withColumn("canonical", canonical_name("salesrep"))
    spellings = spellings.where(F.col("canonical").isNotNull() & (F.col("canonical") != ""))
    grouped = spellings.groupBy("canonical").agg(
        F.sort_array(F.collect_list("salesrep")).alias("spellings"), F.sum("__rows").cast("bigint").alias("rows")
    )
    return grouped.where(F.size("spellings") >= 2)


def order_schema_enforcement_frame(bronze_orders: DataFrame) -> DataFrame:
    return enforce_schema(lower_headers(bronze_orders), ORDER_SCHEMA)


# -- query functions -----------------------------------------------------------------------


def orders_quality_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleansed order with its fired quality rules and PASS / WARN / FAIL."""
    return orders_quality_status_frame(SalesStar.from_dir(spark, source_dir))


def opportunities_quality_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleansed opportunity with its fired quality rules and status."""
    return opportunities_quality_status_frame(SalesStar.from_dir(spark, source_dir))


def customers_quality_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleansed customer with its fired quality rules and status."""
    return customers_quality_status_frame(SalesStar.from_dir(spark, source_dir))


def dq_issue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows firing each quality rule, per table, with the rule's severity."""
    return dq_issue_summary_frame(SalesStar.from_dir(spark, source_dir))


def orders_quarantine(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Accepted and quarantined orders, written as the two parts of one table."""
    return orders_quarantine_frame(SalesStar.from_dir(spark, source_dir), warehouse or new_warehouse(spark, "quarantine"))


def customer_orphans_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order revenue of customers missing from the customer table, per raw customer id."""
    return customer_orphans_report_frame(SalesStar.from_dir(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where order revenue drops out between the newest load, the order fact and the charts."""
    return revenue_reconciliation_frame(SalesStar.from_dir(spark, source_dir))


def silver_source_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash of the raw values behind each cleansed order."""
    return silver_source_trace_frame(read_source(spark, source_dir, "bronze_orders"))


def order_date_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with unreadable, placeholder or far-future dates."""
    return order_date_checks_frame(read_source(spark, source_dir, "bronze_orders"))


def order_opportunity_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated long before their customer's first opportunity."""
    return order_opportunity_sequence_frame(SalesStar.from_dir(spark, source_dir))


def numeric_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders whose amount is not a number or quantity not whole."""
    return numeric_integrity_check_frame(read_source(spark, source_dir, "bronze_orders"))


def display_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title-case rep and stage labels for opportunities."""
    return display_labels_frame(SalesStar.from_dir(spark, source_dir))


def opportunity_customer_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunities against the customer table, with validated state codes."""
    return opportunity_customer_conformance_frame(SalesStar.from_dir(spark, source_dir))


def large_deal_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and opportunities above the large-deal limit, for review."""
    return large_deal_monitor_frame(SalesStar.from_dir(spark, source_dir))


def rep_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rep names written in several ways in the current orders and opportunities."""
    return rep_spelling_variants_frame(read_source(spark, source_dir, "bronze_orders"), read_source(spark, source_dir, "bronze_opportunities"))


def order_schema_enforcement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole order history conformed to a typed schema, with per-row failures."""
    return order_schema_enforcement_frame(read_source(spark, source_dir, "bronze_orders"))
