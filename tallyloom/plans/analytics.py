"""Revenue, customer, product and pipeline analytics over the star schema.

Every measure comes from ``operators.metrics``. Facts are aggregated to the grain of the
dimension they join (per customer, per product, per rep) before joining, so joins are one-to-one
and a customer holding a large share of the orders is reduced by partial aggregation first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import key_to_date, utc_date
from tallyloom.functions.text import clean_text
from tallyloom.operators import metrics as M
from tallyloom.operators.dimensional import with_calendar
from tallyloom.operators.quality import STATE_CODES, spread_join
from tallyloom.operators.ranking import global_rank
from tallyloom.operators.snapshots import keep_first
from tallyloom.plans.gold import SalesStar

# Business calendar of the sales data: the first month with sales.
BUSINESS_START = dt.date(2021, 1, 1)


def _orders_per_customer(star: SalesStar) -> DataFrame:
    return star.order_lines.groupBy("customer_id").agg(
        M.rows().alias("orders"),
        M.money_sum("order_amt").alias("revenue"),
        F.min("date_key").alias("__first_key"),
        F.max("date_key").alias("__last_key"),
    )


def _opportunities_per_customer(star: SalesStar) -> DataFrame:
    return star.opportunity_lines.groupBy("customer_id").agg(
        M.rows().alias("opportunities"), M.won().alias("won"), M.lost().alias("lost")
    )


# -- customers -----------------------------------------------------------------------------


def customer_revenue_rank_frame(star: SalesStar) -> DataFrame:
    per_customer = _orders_per_customer(star).select("customer_id", "orders", "revenue")
    named = per_customer.join(star.dim_customer.select("customer_id", "customer_name"), "customer_id", "left")
    ranked = global_rank(named, [F.col("revenue").desc_nulls_last(), F.col("customer_id")], ["revenue"], "revenue_rank")
    return ranked.select("customer_id", "customer_name", F.col("orders").cast("bigint"), "revenue", "revenue_rank")


def regional_distribution_frame(star: SalesStar) -> DataFrame:
    per_customer = _orders_per_customer(star).select("customer_id", "orders", "revenue")
    joined = star.dim_customer.join(per_customer, "customer_id", "left")
    return joined.groupBy("state", "city").agg(
        M.rows().alias("customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        M.money_sum("revenue").alias("revenue"),
    )


def state_scorecard_frame(star: SalesStar) -> DataFrame:
    orders = _orders_per_customer(star).select("customer_id", "orders", "revenue")
    opps = _opportunities_per_customer(star)
    joined = star.dim_customer.select("customer_id", "state").join(orders, "customer_id", "left").join(opps, "customer_id", "left")
    out = joined.groupBy("state").agg(
        M.rows().alias("customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        M.money_sum("revenue").alias("revenue"),
        F.coalesce(F.sum("opportunities"), F.lit(0)).cast("bigint").alias("opportunities"),
        F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("won"),
        F.coalesce(F.sum("lost"), F.lit(0)).cast("bigint").alias("lost"),
    )
    return out.withColumn("win_rate", M.ratio("won", F.col("won") + F.col("lost")))


def customer_360_frame(star: SalesStar) -> DataFrame:
    orders = _orders_per_customer(star)
    opps = _opportunities_per_customer(star)
    joined = star.dim_customer.join(orders, "customer_id", "left").join(opps, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        "state",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "revenue",
        key_to_date("__first_key").alias("first_order_date"),
        key_to_date("__last_key").alias("last_order_date"),
        F.coalesce("opportunities", F.lit(0)).cast("bigint").alias("opportunities"),
        F.coalesce("won", F.lit(0)).cast("bigint").alias("won"),
        F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost"),
    )


def latest_load_date(bronze: DataFrame) -> F.Column:
    """The UTC calendar date of the newest load, as a scalar subquery."""
    return bronze.select(utc_date(F.max("ingestion_timestamp"))).scalar()


def _business_orders(star: SalesStar, today: F.Column) -> DataFrame:
    """Order lines of the business period up to ``today``, with their date as ``__date``. NULL,
    placeholder and future dates are left out."""
    dated = star.order_lines.withColumn("__date", key_to_date("date_key"))
    return dated.where((F.col("__date") >= F.lit(BUSINESS_START)) & (F.col("__date") <= today))


def customer_recency_frequency_frame(star: SalesStar, today=None) -> DataFrame:
    """Recency, frequency and value per customer over the business period up to ``today``
    (default: the date of the newest order load)."""
    today_col = F.lit(today) if today is not None else latest_load_date(star.bronze_orders)
    return _business_orders(star, today_col).groupBy("customer_id").agg(
        F.min("__date").alias("first_order_date"),
        F.max("__date").alias("last_order_date"),
        M.rows().alias("orders"),
        M.money_sum("order_amt").alias("revenue"),
    ).withColumn("days_since_last_order", F.datediff(today_col, F.col("last_order_date")).cast("int"))


def customer_cohort_retention_frame(star: SalesStar, today=None) -> DataFrame:
    """Share of each quarter's new customers that order again in every later quarter of the
    business period, quarters without orders included.

    A customer is reduced to the quarters in which it ordered, however many orders it has."""
    today_col = F.lit(today) if today is not None else latest_load_date(star.bronze_orders)
    quarter = F.trunc("__date", "quarter")
    customers = _business_orders(star, today_col).groupBy("customer_id").agg(
        F.min(quarter).alias("cohort_quarter"), F.collect_set(quarter).alias("__quarters")
    )
    active = (
        customers.select("cohort_quarter", F.explode("__quarters").alias("__quarter"))
        .groupBy("cohort_quarter", "__quarter")
        .agg(M.rows().alias("active"))
    )
    # Every customer of a cohort is active in the cohort's own quarter.
    cohorts = active.where(F.col("__quarter") == F.col("cohort_quarter")).select(
        "cohort_quarter",
        F.col("active").alias("customers"),
        F.posexplode(F.sequence("cohort_quarter", F.trunc(today_col, "quarter"), F.expr("INTERVAL 3 MONTH"))).alias("quarters_since", "__quarter"),
    )
    seen = F.coalesce("active", F.lit(0))
    return cohorts.join(active, ["cohort_quarter", "__quarter"], "left").select(
        "cohort_quarter", "quarters_since", "customers", seen.alias("active"), M.ratio(seen, "customers").alias("retention")
    )


def namesake_customers_frame(star: SalesStar) -> DataFrame:
    """Names held by two or more customer ids (exact comparison, no Unicode normalisation)."""
    ids = star.dim_customer.select("customer_name", "customer_id").distinct()
    grouped = ids.groupBy("customer_name").agg(
        M.rows().alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    )
    return grouped.where(F.col("customers") >= 2)


# -- products ------------------------------------------------------------------------------


def product_performance_frame(star: SalesStar) -> DataFrame:
    return star.order_lines.groupBy("product_id").agg(
        M.rows().alias("orders"), F.sum("quantity").alias("units"), M.money_sum("order_amt").alias("revenue")
    )


def revenue_by_category_frame(star: SalesStar) -> DataFrame:
    per_product = star.order_lines.groupBy("product_id").agg(
        M.rows().alias("orders"), F.sum("quantity").alias("units"), F.sum("order_amt").alias("revenue")
    )
    joined = per_product.join(star.dim_product_detail.select("product_id", "category"), "product_id", "left")
    return joined.groupBy("category").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("units").alias("units"), M.money_sum("revenue").alias("revenue")
    )


def orders_unknown_product_frame(star: SalesStar) -> DataFrame:
    known = star.product_master.select(clean_text("product_id").alias("product_id")).where(F.col("product_id").isNotNull()).distinct()
    facts = star.order_lines.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti")
    return facts.groupBy("product_id").agg(M.rows().alias("orders"), M.money_sum("order_amt").alias("revenue"))


def top_products_per_state_frame(star: SalesStar, k: int = 5) -> DataFrame:
    facts = star.order_lines.where(F.col("product_id").isNotNull())
    per_customer_product = facts.groupBy("customer_id", "product_id").agg(F.sum("order_amt").alias("__rev"))
    joined = per_customer_product.join(star.dim_customer.select("customer_id", "state"), "customer_id")
    sums = joined.groupBy("state", "product_id").agg(M.money_sum("__rev").alias("revenue"))
    w = Window.partitionBy("state").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    return (
        sums.withColumn("product_rank", F.row_number().over(w))
        .where(F.col("product_rank") <= k)
        .select("state", F.col("product_rank").cast("int"), "product_id", "revenue")
    )


def category_state_revenue_pivot_frame(star: SalesStar) -> DataFrame:
    """One row per category, one revenue column per state code, other_state for NULL or invalid
    states, and the total. Conditional sums over a pre-aggregate, so no pivot-value discovery."""
    per_cp = star.order_lines.groupBy("customer_id", "product_id").agg(F.sum("order_amt").alias("__rev"))
    with_state = per_cp.join(star.dim_customer.select("customer_id", "state"), "customer_id")
    with_cat = with_state.join(star.dim_product_detail.select("product_id", "category"), "product_id", "left")
    per_cat_state = with_cat.groupBy("category", "state").agg(F.sum("__rev").alias("__rev"))
    zero = F.lit(0).cast(M.TOTAL)
    cols = [F.coalesce(M.money_sum(F.when(F.col("state") == s, F.col("__rev"))), zero).alias(s) for s in STATE_CODES]
    other = F.coalesce(
        M.money_sum(F.when(F.col("state").isNull() | ~F.col("state").isin(*STATE_CODES), F.col("__rev"))), zero
    ).alias("other_state")
    out = per_cat_state.groupBy("category").agg(*cols, other)
    total = sum((F.col(c) for c in [*STATE_CODES, "other_state"]), zero)
    return out.withColumn("total", total.cast(M.TOTAL))


# -- sales reps ----------------------------------------------------------------------------


def win_loss_rates_frame(star: SalesStar) -> DataFrame:
    """Per rep (a rep without a key, i.e. NULL, is its own group). Rep text and rep key identify
    each other, so opportunity lines are grouped by the text without the dimension."""
    out = star.opportunity_lines.groupBy("salesrep").agg(M.won().alias("won"), M.lost().alias("lost"))
    closed = F.col("won") + F.col("lost")
    return out.withColumns({"win_rate": M.ratio("won", closed), "loss_rate": M.ratio("lost", closed)})


def dim_sales_rep_detail_frame(star: SalesStar) -> DataFrame:
    """Per rep key: the state with the largest revenue among the rep's orders of customers with
    a known state, revenue, order count and win rate. Facts are aggregated per rep first and
    joined to the rep dimension by rep text (each rep text has exactly one key)."""
    lines = star.order_lines.where(F.col("salesrep").isNotNull())
    per_rep = lines.groupBy("salesrep").agg(M.money_sum("order_amt").alias("revenue"), M.rows().alias("order_count"))
    per_rep_customer = lines.groupBy("salesrep", "customer_id").agg(F.sum("order_amt").alias("__rev"))
    states = star.dim_customer.where(F.col("state").isNotNull()).select("customer_id", "state")
    per_rep_state = per_rep_customer.join(states, "customer_id").groupBy("salesrep", "state").agg(F.sum("__rev").alias("__rev"))
    region = keep_first(per_rep_state, ["salesrep"], [F.col("__rev").desc_nulls_last(), F.col("state").asc()]).select(
        "salesrep", F.col("state").alias("region")
    )
    rates = star.opportunity_lines.where(F.col("salesrep").isNotNull()).groupBy("salesrep").agg(
        M.won().alias("__won"), M.lost().alias("__lost")
    )
    out = star.dim_sales_rep.join(region, "salesrep", "left").join(per_rep, "salesrep", "left").join(rates, "salesrep", "left")
    return out.select(
        "sales_rep_key",
        "salesrep",
        "region",
        "revenue",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        M.ratio("__won", F.col("__won") + F.col("__lost")).alias("win_rate"),
    )


def rep_quarter_leaderboard_frame(star: SalesStar, k: int = 3) -> DataFrame:
    lines = star.order_lines.where(F.col("salesrep").isNotNull())
    per_rep_date = lines.groupBy("salesrep", "date_key").agg(F.sum("order_amt").alias("__rev"))
    sums = with_calendar(per_rep_date, "year", "quarter").groupBy("year", "quarter", "salesrep").agg(M.money_sum("__rev").alias("revenue"))
    w = Window.partitionBy("year", "quarter").orderBy(F.col("revenue").desc_nulls_last(), F.col("salesrep").asc_nulls_first())
    return (
        sums.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "quarter", F.col("rank").cast("int"), "salesrep", "revenue")
    )


# -- opportunities -------------------------------------------------------------------------


def open_deal_value_frame(star: SalesStar) -> DataFrame:
    opened = star.opportunity_lines.where(M.is_open("status"))
    return opened.groupBy("state").agg(M.rows().alias("open_opportunities"), M.money_sum("amount").alias("open_value"))


def open_pipeline_by_rep_frame(star: SalesStar) -> DataFrame:
    """Open opportunities per sales rep; those without a rep form one row."""
    opened = star.opportunity_lines.where(M.is_open("status"))
    return opened.groupBy("salesrep").agg(M.rows().alias("open_opportunities"), M.money_sum("amount").alias("open_value"))


def stage_distribution_frame(star: SalesStar) -> DataFrame:
    return star.opportunity_lines.groupBy("status").agg(M.rows().alias("opportunities"), M.money_sum("amount").alias("total_amount"))


def quarterly_win_rate_trend_frame(star: SalesStar) -> DataFrame:
    dated = star.opportunity_lines.where(F.col("date").isNotNull())
    out = dated.groupBy(F.year("date").alias("year"), F.quarter("date").alias("quarter")).agg(
        M.rows().alias("opportunities"), M.won().alias("won"), M.lost().alias("lost")
    )
    return out.withColumn("win_rate", M.ratio("won", F.col("won") + F.col("lost"))).orderBy("year", "quarter")


# Width of the order-date buckets used to find the next order of a customer. An opportunity at
# day d needs orders in [d, d + 90], which lie in d's bucket or the next one.
CONVERSION_WINDOW_DAYS = 90


def opportunity_conversion_frame(star: SalesStar, within_days: int = CONVERSION_WINDOW_DAYS) -> DataFrame:
    """Share of dated opportunities followed within ``within_days`` by an order of the same
    customer, and the mean days to the earliest such order.

    A forward range match without a row-by-row join of the facts: distinct order days per
    customer are grouped into buckets ``within_days + 1`` days wide (so a bucket holds at most
    that many days), and each opportunity meets only its own bucket and the next one: two rows
    per opportunity, whatever the number of orders."""
    width = within_days + 1
    epoch = F.lit(dt.date(1970, 1, 1))
    days = star.order_lines.where(F.col("date_key").isNotNull()).select("customer_id", key_to_date("date_key").alias("__day")).distinct()
    buckets = days.groupBy("customer_id", F.floor(F.datediff("__day", epoch) / width).alias("__bucket")).agg(
        F.collect_list("__day").alias("__days")
    )
    # Opportunities of one customer on one day share the answer: match each such pair once.
    opps = star.opportunity_lines.where(F.col("date").isNotNull()).groupBy("customer_id", "date").agg(M.rows().alias("__n"))
    opps = opps.withColumn("__b0", F.floor(F.datediff("date", epoch) / width))
    probes = opps.select("customer_id", "date", "__n", F.explode(F.array(F.col("__b0"), F.col("__b0") + 1)).alias("__bucket"))
    matched = probes.join(buckets, ["customer_id", "__bucket"], "left").withColumn(
        "__next",
        F.array_min(
            F.filter(F.coalesce("__days", F.array()), lambda d: (d >= F.col("date")) & (d <= F.date_add(F.col("date"), within_days)))
        ),
    )
    per_pair = matched.groupBy("customer_id", "date", "__n").agg(F.min("__next").alias("__next"))
    gaps = per_pair.select("__n", F.datediff("__next", "date").alias("__gap"))
    out = gaps.agg(
        F.sum("__n").cast("bigint").alias("opportunities"),
        F.coalesce(F.sum(F.when(F.col("__gap").isNotNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("converted"),
        F.sum(F.col("__gap") * F.col("__n")).alias("__gap_total"),
    )
    return out.select(
        F.coalesce("opportunities", F.lit(0)).cast("bigint").alias("opportunities"),
        "converted",
        M.ratio("converted", "opportunities").alias("conversion_rate"),
        M.ratio("__gap_total", "converted").alias("avg_days_to_order"),
    )


# -- time ----------------------------------------------------------------------------------


def _period_revenue(star: SalesStar, keys, order) -> DataFrame:
    per_day = star.order_lines.groupBy("date_key").agg(M.rows().alias("__n"), F.sum("order_amt").alias("__rev"))
    out = with_calendar(per_day, *keys).groupBy(*keys).agg(F.sum("__n").cast("bigint").alias("orders"), M.money_sum("__rev").alias("revenue"))
    return out.orderBy(*order)


def revenue_by_year_frame(star: SalesStar) -> DataFrame:
    return _period_revenue(star, ["year"], ["year"])


def revenue_by_quarter_frame(star: SalesStar) -> DataFrame:
    return _period_revenue(star, ["year", "quarter"], ["year", "quarter"])


def revenue_by_year_month_frame(star: SalesStar) -> DataFrame:
    return _period_revenue(star, ["year", "month"], ["year", "month"])


def revenue_by_day_of_week_frame(star: SalesStar) -> DataFrame:
    return _period_revenue(star, ["day_of_week", "day_name"], ["day_of_week"])


def running_revenue_ytd_frame(star: SalesStar) -> DataFrame:
    """Daily revenue with a running total that restarts each year. The window holds one row per
    day of one year."""
    per_day = star.order_lines.groupBy("date_key").agg(F.sum("order_amt").alias("__rev"))
    daily = with_calendar(per_day, "date", "year").select(
        "date", "year", F.coalesce(F.col("__rev"), F.lit(0)).cast(M.TOTAL).alias("revenue")
    )
    w = Window.partitionBy("year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("date", "revenue", F.sum("revenue").over(w).cast(M.TOTAL).alias("ytd_revenue"))


def monthly_sales_trend_frame(star: SalesStar, start: dt.date = dt.date(2021, 1, 1), end: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Revenue of every month from ``start`` to ``end`` (inclusive, by month), empty months as
    0, with the change and growth on the previous month. Dates outside the range are left out."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    months = star.order_lines.sparkSession.range(1).select(
        F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    per_day = star.order_lines.groupBy("date_key").agg(F.sum("order_amt").alias("__rev"))
    dated = with_calendar(per_day, "date")
    in_range = dated.where((F.col("date") >= F.trunc(first, "month")) & (F.col("date") <= F.last_day(last)))
    per_month = in_range.groupBy(F.trunc("date", "month").alias("month")).agg(F.sum("__rev").alias("__rev"))
    # The month list is bounded by the parameters, so the ordered window over it is small.
    filled = F.broadcast(months).join(per_month, "month", "left").select(
        "month", F.coalesce("__rev", F.lit(0)).cast(M.TOTAL).alias("revenue")
    )
    w = Window.orderBy("month")
    previous = F.lag("revenue").over(w)
    return filled.select(
        "month",
        "revenue",
        (F.col("revenue") - previous).cast(M.TOTAL).alias("change"),
        M.ratio(F.col("revenue") - previous, previous).alias("growth"),
    )


def revenue_rollup_state_year_frame(star: SalesStar) -> DataFrame:
    """Revenue by (state, year) with state subtotals and a grand total. The rollup runs over the
    (state, year) aggregate, not over the facts."""
    per_customer = with_calendar(star.order_lines, "year").groupBy("customer_id", "year").agg(F.sum("order_amt").alias("__rev"))
    joined = per_customer.join(star.dim_customer.select("customer_id", "state"), "customer_id")
    base = joined.groupBy("state", "year").agg(F.sum("__rev").alias("__rev"))
    rolled = base.rollup("state", "year").agg(M.money_sum("__rev").alias("revenue"), F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, F.lit("state_year")).when(F.col("__g") == 1, F.lit("state")).otherwise(F.lit("total"))
    return rolled.select(level.alias("level"), "state", "year", "revenue")


def sales_fact_detail_frame(star: SalesStar) -> DataFrame:
    states = star.dim_customer.select(F.col("customer_id").alias("id"), "state")
    return spread_join(star.orders_fact, "customer_id", states, "id", "left", busy=star.busy_buyers).select(
        *star.orders_fact.columns, "state", F.col("order_amt").alias("revenue")
    )


# -- approximate ---------------------------------------------------------------------------

# Size of the distinct-count sketches (HLL with 2^14 buckets): about 0.8% relative standard
# error. Small sets are kept as exact lists of hashed values inside the sketch, so counts in the
# tens are exact; the sketches are mergeable, so per-group sketches can be stored and combined.
SKETCH_LG_K = 14


def approx_distinct(c) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("bigint")


def approx_customers_by_state_frame(star: SalesStar) -> DataFrame:
    customers = star.order_lines.select("customer_id").distinct().join(star.dim_customer.select("customer_id", "state"), "customer_id")
    return customers.groupBy("state").agg(approx_distinct("customer_id").alias("approx_customers"))


def approx_distinct_products_by_rep_frame(star: SalesStar) -> DataFrame:
    facts = star.order_lines.where(F.col("salesrep").isNotNull())
    return facts.groupBy("salesrep").agg(approx_distinct("product_id").alias("approx_products"))


def deal_size_quantiles_frame(star: SalesStar, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of order amounts per customer state, from a mergeable
    quantile sketch (rank error 1/accuracy); each value is one of the group's amounts."""
    amounts = star.order_lines.where(F.col("order_amt").isNotNull()).select("customer_id", "order_id", "order_amt")
    facts = spread_join(amounts, "customer_id", star.dim_customer.select(F.col("customer_id").alias("id"), "state"), "id", busy=star.busy_buyers)
    q = F.percentile_approx("order_amt", [0.5, 0.9], accuracy)
    out = facts.groupBy("state").agg(F.count("order_amt").alias("orders"), q.alias("__q"))
    return out.select(
        "state", "orders", F.col("__q")[0].cast("decimal(18,2)").alias("median_amount"), F.col("__q")[1].cast("decimal(18,2)").alias("p90_amount")
    )


# -- query functions -----------------------------------------------------------------------


def _query(frame_fn, doc: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return frame_fn(SalesStar.from_dir(spark, source_dir))

    run.__name__ = frame_fn.__name__.removesuffix("_frame")
    run.__doc__ = doc
    return run


customer_revenue_rank = _query(customer_revenue_rank_frame, "Revenue and order count per customer id, ranked by revenue.")
regional_distribution = _query(regional_distribution_frame, "Customers, orders and revenue per state and city.")
state_scorecard = _query(state_scorecard_frame, "Per customer state: customers, orders, revenue, opportunities, win rate.")
customer_360 = _query(customer_360_frame, "One profile row per customer.")
customer_recency_frequency = _query(customer_recency_frequency_frame, "Recency, frequency and value per customer.")
customer_cohort_retention = _query(customer_cohort_retention_frame, "Share of each quarter's new customers that order again later.")
namesake_customers = _query(namesake_customers_frame, "Customer names shared by several customer ids.")
product_performance = _query(product_performance_frame, "Revenue, units and order count per product.")
revenue_by_category = _query(revenue_by_category_frame, "Revenue, units and order count per product category.")
orders_unknown_product = _query(orders_unknown_product_frame, "Revenue of products the catalogue does not know.")
top_products_per_state = _query(top_products_per_state_frame, "The five highest-revenue products per customer state.")
category_state_revenue_pivot = _query(category_state_revenue_pivot_frame, "Revenue per category and state code.")
win_loss_rates = _query(win_loss_rates_frame, "Win and loss rate of closed opportunities per sales rep.")
dim_sales_rep_detail = _query(dim_sales_rep_detail_frame, "Sales reps with home region, revenue, order count and win rate.")
rep_quarter_leaderboard = _query(rep_quarter_leaderboard_frame, "The three highest-revenue reps per quarter.")
open_deal_value = _query(open_deal_value_frame, "Value and count of open opportunities per deal state.")
open_pipeline_by_rep = _query(open_pipeline_by_rep_frame, "Value and count of open opportunities per sales rep.")
stage_distribution = _query(stage_distribution_frame, "Count and value of opportunities per stage.")
quarterly_win_rate_trend = _query(quarterly_win_rate_trend_frame, "Won, lost and win rate per creation quarter.")
opportunity_conversion = _query(opportunity_conversion_frame, "Share of opportunities followed by an order within 90 days.")
revenue_by_year = _query(revenue_by_year_frame, "Revenue and order count per calendar year.")
revenue_by_quarter = _query(revenue_by_quarter_frame, "Revenue and order count per calendar quarter.")
revenue_by_year_month = _query(revenue_by_year_month_frame, "Revenue and order count per calendar month.")
revenue_by_day_of_week = _query(revenue_by_day_of_week_frame, "Revenue and order count per day of the week.")
running_revenue_ytd = _query(running_revenue_ytd_frame, "Daily revenue with its running year-to-date total.")
monthly_sales_trend = _query(monthly_sales_trend_frame, "Chronological monthly revenue with empty months filled.")
revenue_rollup_state_year = _query(revenue_rollup_state_year_frame, "Revenue by state and year with subtotals.")
sales_fact_detail = _query(sales_fact_detail_frame, "Order fact with customer state and revenue.")
approx_customers_by_state = _query(approx_customers_by_state_frame, "Approximate distinct ordering customers per state.")
approx_distinct_products_by_rep = _query(approx_distinct_products_by_rep_frame, "Approximate distinct products per rep.")
deal_size_quantiles = _query(deal_size_quantiles_frame, "Approximate median and 90th percentile of order amount per state.")
