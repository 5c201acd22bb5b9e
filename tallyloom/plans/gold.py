"""Gold layer: the star schema over the silver tables.

``SalesStar`` wires the whole lineage from the raw tables to the facts as lazy plans. A report
over it computes only what it reads: flags and lookups whose columns it leaves out drop from its
plan, and nothing is written on the way. Refresh jobs write each layer and read it back instead."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import clean_text
from tallyloom.operators.dimensional import (
    StarTable,
    calendar_dimension,
    conformed_members,
    key_lookup,
    surrogate_keys,
)
from tallyloom.operators.snapshots import keep_first
from tallyloom.plans.silver import busy_customers, build_silver_customers, build_silver_opportunities, build_silver_orders
from tallyloom.sources.tables import new_warehouse, overwrite_table, read_source, read_table

DIMENSIONS = ("dim_customer", "dim_sales_rep", "dim_product", "dim_date", "dim_phase")
FACTS = ("orders_fact", "opportunities_fact")


CUSTOMERS = StarTable(
    "NOT (customerid_is_null OR customername_is_null OR is_duplicate)",
    ("customerid AS customer_id", "customername AS customer_name", "city", "state"),
    members=True,
)
PRODUCTS = StarTable("productid IS NOT NULL", ("productid AS product_id",), members=True)
PHASES = StarTable("opportunityid IS NOT NULL", ("phase", "status_clean AS status"), members=True)
# Facts before their rep key is attached. Reports that don't group by rep read these directly.
ORDER_LINES = StarTable(
    "orderid IS NOT NULL AND NOT is_orphan",
    (
        "customerid AS customer_id",
        "orderid AS order_id",
        "productid AS product_id",
        "date_key",
        "quantity",
        "orderamt AS order_amt",
        "salesrep",
    ),
)
OPPORTUNITY_LINES = StarTable(
    "opportunityid IS NOT NULL AND NOT is_orphan",
    (
        "customerid AS customer_id",
        "opportunityid AS opportunity_id",
        "state",
        "date",
        "amount",
        "phase",
        "status_clean AS status",
        "salesrep",
        "date_key",
    ),
)


def build_dim_sales_rep(silver_orders: DataFrame, silver_opportunities: DataFrame) -> DataFrame:
    """Every rep value of either table, placeholders and NULL included, keyed 1..n ascending.
    Keys are ranks, so a new rep shifts later keys: facts are always rebuilt with this table."""
    members = conformed_members("salesrep", silver_orders, silver_opportunities)
    return surrogate_keys(members, "salesrep", "sales_rep_key")


def build_dim_date(silver_orders: DataFrame, silver_opportunities: DataFrame) -> DataFrame:
    dates = silver_orders.select(F.col("orderdate").alias("date")).union(silver_opportunities.select("date"))
    return calendar_dimension(dates, "date")


ORDER_FACT_COLUMNS = ["customer_id", "order_id", "product_id", "date_key", "quantity", "order_amt", "sales_rep_key"]
OPPORTUNITY_FACT_COLUMNS = ["customer_id", "opportunity_id", "state", "date", "amount", "phase", "status", "sales_rep_key", "date_key"]


def build_orders_fact(order_lines: DataFrame, dim_sales_rep: DataFrame) -> DataFrame:
    """Order lines with the rep key; a NULL rep matches nothing and gets a NULL key."""
    return key_lookup(order_lines, dim_sales_rep, "salesrep", "sales_rep_key").select(*ORDER_FACT_COLUMNS)


def build_opportunities_fact(opportunity_lines: DataFrame, dim_sales_rep: DataFrame) -> DataFrame:
    return key_lookup(opportunity_lines, dim_sales_rep, "salesrep", "sales_rep_key").select(*OPPORTUNITY_FACT_COLUMNS)


def build_dim_product_detail(dim_product: DataFrame, product_master: DataFrame) -> DataFrame:
    """Product name and category from the catalogue. Catalogue ids are matched trimmed and
    lower-cased; of several rows for one id the latest ``updated_at`` wins (NULL earliest), ties
    by name. Names and categories are trimmed, case kept; both NULL without a match."""
    catalogue = product_master.withColumn("__id", clean_text("product_id")).where(F.col("__id").isNotNull())
    best = keep_first(catalogue, ["__id"], [F.col("updated_at").desc_nulls_last(), F.col("product_name").asc_nulls_last()])
    best = best.select(F.col("__id"), F.trim("product_name").alias("product_name"), F.trim("category").alias("category"))
    return dim_product.join(best, dim_product["product_id"] == best["__id"], "left").select("product_id", "product_name", "category")


class SalesStar:
    """The layers of the sales pipeline for one set of raw tables, built lazily."""

    def __init__(
        self,
        bronze_customers: DataFrame,
        bronze_orders: DataFrame,
        bronze_opportunities: DataFrame,
        product_master: DataFrame | None = None,
    ):
        self.bronze_customers = bronze_customers
        self.bronze_orders = bronze_orders
        self.bronze_opportunities = bronze_opportunities
        self.product_master = product_master

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "SalesStar":
        return cls(
            read_source(spark, source_dir, "bronze_customers"),
            read_source(spark, source_dir, "bronze_orders"),
            read_source(spark, source_dir, "bronze_opportunities"),
            read_source(spark, source_dir, "product_master"),
        )

    @cached_property
    def busy_buyers(self) -> DataFrame:
        """Customers with a large share of the orders; lookups by customer spread them."""
        return busy_customers(self.bronze_orders)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return build_silver_customers(self.bronze_customers)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return build_silver_orders(self.bronze_orders, self.silver_customers)

    @cached_property
    def silver_opportunities(self) -> DataFrame:
        return build_silver_opportunities(self.bronze_opportunities, self.silver_orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return CUSTOMERS.over(self.silver_customers)

    @cached_property
    def dim_sales_rep(self) -> DataFrame:
        return build_dim_sales_rep(self.silver_orders, self.silver_opportunities)

    @cached_property
    def dim_product(self) -> DataFrame:
        return PRODUCTS.over(self.silver_orders)

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.silver_orders, self.silver_opportunities)

    @cached_property
    def dim_phase(self) -> DataFrame:
        return PHASES.over(self.silver_opportunities)

    @cached_property
    def order_lines(self) -> DataFrame:
        return ORDER_LINES.over(self.silver_orders)

    @cached_property
    def opportunity_lines(self) -> DataFrame:
        return OPPORTUNITY_LINES.over(self.silver_opportunities)

    @cached_property
    def rep_keys(self) -> DataFrame:
        """The rep dimension as a written table. Its size is then known when a fact is planned,
        so a short list of reps is broadcast and the fact is not shuffled by rep."""
        spark = self.dim_sales_rep.sparkSession
        path = f"{new_warehouse(spark, 'keys')}/dim_sales_rep"
        overwrite_table(self.dim_sales_rep, path)
        return read_table(spark, path)

    @cached_property
    def orders_fact(self) -> DataFrame:
        return build_orders_fact(self.order_lines, self.rep_keys)

    @cached_property
    def opportunities_fact(self) -> DataFrame:
        return build_opportunities_fact(self.opportunity_lines, self.rep_keys)

    @cached_property
    def dim_product_detail(self) -> DataFrame:
        if self.product_master is None:
            raise ValueError("the product catalogue was not given")
        return build_dim_product_detail(self.dim_product, self.product_master)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# Query functions: (spark, source_dir) -> DataFrame.


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest customer snapshot, one row per raw id, cleaned and flagged."""
    return SalesStar.from_dir(spark, source_dir).silver_customers


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order snapshot, one row per raw id, typed and flagged."""
    return SalesStar.from_dir(spark, source_dir).silver_orders


def silver_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest opportunity snapshot, one row per raw id, with a clean stage label and flags."""
    return SalesStar.from_dir(spark, source_dir).silver_opportunities


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with an id and a name that are not flagged duplicates."""
    return SalesStar.from_dir(spark, source_dir).dim_customer


def dim_sales_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rep value of cleansed orders and opportunities, numbered ascending."""
    return SalesStar.from_dir(spark, source_dir).dim_sales_rep


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL product ids of cleansed orders."""
    return SalesStar.from_dir(spark, source_dir).dim_product


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observed order or opportunity date with calendar attributes."""
    return SalesStar.from_dir(spark, source_dir).dim_date


def dim_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (phase, clean status) pairs of opportunities with an id."""
    return SalesStar.from_dir(spark, source_dir).dim_phase


def orders_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with an id and a known customer, carrying the rep key."""
    return SalesStar.from_dir(spark, source_dir).orders_fact


def opportunities_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunities with an id whose customer has orders, carrying the rep key."""
    return SalesStar.from_dir(spark, source_dir).opportunities_fact


def dim_product_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with name and category from the product catalogue."""
    return SalesStar.from_dir(spark, source_dir).dim_product_detail
