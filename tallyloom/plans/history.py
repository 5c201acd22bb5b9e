"""Jobs over the bronze load history: version ranks, load monitoring, changes between loads,
type-2 histories, upserts, replay and restatements."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start, strict_date, utc_date
from tallyloom.functions.hashing import source_hash
from tallyloom.functions.numbers import to_bigint, to_money
from tallyloom.functions.ordering import asc_nulls_last
from tallyloom.functions.text import clean_code, clean_text
from tallyloom.operators import metrics as M
from tallyloom.operators.quality import STATE_CODES
from tallyloom.operators.ranking import rank_within_groups
from tallyloom.operators.snapshots import (
    STAMP,
    beside_neighbours,
    first_per_key_and_load,
    keep_first,
    latest_load,
    load_as_of,
    load_calendar,
    snapshot_changes,
    version_history,
)
from tallyloom.plans.dashboard import customer_count_frame, executive_kpis_frame
from tallyloom.plans.gold import SalesStar
from tallyloom.plans.silver import CUSTOMER_COLUMNS, OPPORTUNITY_COLUMNS, ORDER_COLUMNS, lower_headers, stage_status
from tallyloom.sources.keyed import merge_new_loads, read_keyed
from tallyloom.sources.tables import new_warehouse, overwrite_table, read_source, read_table

# The moment whose order snapshot ``replay_as_of`` returns by default.
DEFAULT_AS_OF = dt.datetime(2024, 10, 10, 0, 0, 0, tzinfo=dt.timezone.utc)


def _customers(spark, source_dir) -> DataFrame:
    return lower_headers(read_source(spark, source_dir, "bronze_customers"))


def _orders(spark, source_dir) -> DataFrame:
    return lower_headers(read_source(spark, source_dir, "bronze_orders"))


def _opportunities(spark, source_dir) -> DataFrame:
    return lower_headers(read_source(spark, source_dir, "bronze_opportunities"))


def customers_per_load(bronze_customers: DataFrame) -> DataFrame:
    """Per load, one row per cleaned customer id (NULL ids dropped), smallest raw row first."""
    return first_per_key_and_load(bronze_customers, clean_text("customerid"), CUSTOMER_COLUMNS, key_name="__key")


def orders_per_load(bronze_orders: DataFrame) -> DataFrame:
    """Per load, one row per numeric order id (NULL ids dropped), smallest raw row first."""
    return first_per_key_and_load(bronze_orders, to_bigint("orderid"), ORDER_COLUMNS, key_name="__key")


def opportunities_per_load(bronze_opportunities: DataFrame) -> DataFrame:
    return first_per_key_and_load(bronze_opportunities, clean_text("opportunityid"), OPPORTUNITY_COLUMNS, key_name="__key")


# -- ranks and monitoring ------------------------------------------------------------------


def bronze_version_rank_frame(bronze_orders: DataFrame) -> DataFrame:
    """Every latest-load order row with its rank among rows of the same raw id: newest first,
    then the other raw columns ascending, NULLs last. Rank 1 is the row silver keeps."""
    rows = latest_load(lower_headers(bronze_orders))
    others = [c for c in ORDER_COLUMNS if c != "orderid"]
    order = [F.col(STAMP).desc()] + asc_nulls_last(others)
    ranked = rank_within_groups(rows, ["orderid"], order, "version_rank")
    return ranked.select(*rows.columns, "version_rank")


def batch_load_summary_frame(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table and load: rows, NULL keys, distinct cleaned keys and rows repeating a key."""
    parts = []
    for name, (df, key) in tables.items():
        keyed = df.select(STAMP, clean_text(key).alias("__key"), F.col(key).isNull().alias("__null"))
        per_key = keyed.groupBy(STAMP, "__key").agg(M.rows().alias("__n"), F.count_if("__null").alias("__nulls"))
        parts.append(
            per_key.groupBy(STAMP)
            .agg(
                F.sum("__n").alias("row_count"),
                F.sum("__nulls").alias("null_keys"),
                F.count("__key").alias("distinct_keys"),
                F.sum(F.when(F.col("__key").isNotNull(), F.col("__n"))).alias("__keyed"),
            )
            .select(
                F.lit(name).alias("table_name"),
                STAMP,
                F.col("row_count").cast("bigint"),
                F.col("null_keys").cast("bigint"),
                F.col("distinct_keys").cast("bigint"),
                (F.coalesce("__keyed", F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("repeated_key_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# -- changes and histories -----------------------------------------------------------------


def customer_snapshot_changes_frame(bronze_customers: DataFrame) -> DataFrame:
    per_load = customers_per_load(bronze_customers)
    out = snapshot_changes(per_load, "__key", ["customername", "city", "state", "postcode"], loads=bronze_customers)
    return out.select(F.col("__key").alias("customerid"), STAMP, "change")


def order_snapshot_changes_frame(bronze_orders: DataFrame) -> DataFrame:
    per_load = orders_per_load(bronze_orders)
    out = snapshot_changes(per_load, "__key", [c for c in ORDER_COLUMNS if c != "orderid"], loads=bronze_orders)
    return out.select(F.col("__key").alias("orderid"), STAMP, "change")


def customer_history_frame(bronze_customers: DataFrame) -> DataFrame:
    per_load = customers_per_load(bronze_customers).select(
        "__key", STAMP, clean_text("customername").alias("customername"), clean_text("city").alias("city"), clean_code("state").alias("state")
    )
    out = version_history(per_load, "__key", ["customername", "city", "state"], loads=bronze_customers)
    return out.select(F.col("__key").alias("customerid"), "customername", "city", "state", "valid_from", "valid_to", "is_current")


# Full names of the Australian states and territories, with their codes.
STATE_NAMES = {
    "NEW SOUTH WALES": "NSW",
    "VICTORIA": "VIC",
    "QUEENSLAND": "QLD",
    "WESTERN AUSTRALIA": "WA",
    "SOUTH AUSTRALIA": "SA",
    "TASMANIA": "TAS",
    "AUSTRALIAN CAPITAL TERRITORY": "ACT",
    "NORTHERN TERRITORY": "NT",
}


def customer_state_repair_frame(star: SalesStar) -> DataFrame:
    """A valid state for each customer whose own is missing or invalid, and where it comes from: another
    spelling of it, the customer's newest load with a valid one, or the state that most customers of the same
    city have. Both are NULL if none of them tells."""
    valid = lambda c: F.coalesce(F.col(c).isin(*STATE_CODES), F.lit(False))
    customers = star.dim_customer.select("customer_id", "city", "state")
    plain = F.replace("state", F.lit("."), F.lit(""))
    named = F.create_map(*[F.lit(x) for pair in STATE_NAMES.items() for x in pair])[F.col("state")]
    spelled = F.when(plain.isin(*STATE_CODES), plain).otherwise(named).alias("spelling")
    earlier = customers_per_load(star.bronze_customers).select("__key", STAMP, clean_code("state").alias("__state")).where(valid("__state"))
    earlier = earlier.groupBy("__key").agg(F.max_by("__state", STAMP).alias("history"))
    # A city has one row for each valid state, eight at most.
    held = customers.where(valid("state") & F.col("city").isNotNull()).groupBy("city", "state").agg(F.count("*").alias("n"))
    held = held.groupBy(F.col("city").alias("__city")).agg(F.max_by("state", "n").alias("city_state"), F.sort_array(F.collect_list("n"), False).alias("sizes"))
    held = held.where(~F.col("sizes")[0].eqNullSafe(F.get("sizes", F.lit(1)))).drop("sizes")
    found = customers.where(~valid("state")).select("*", spelled).join(earlier, F.col("customer_id") == F.col("__key"), "left")
    found = found.join(held, F.col("city") == F.col("__city"), "left")
    source = F.when(F.col("spelling").isNotNull(), "spelling").when(F.col("history").isNotNull(), "history").when(F.col("city_state").isNotNull(), "city")
    return found.select("customer_id", "state", F.coalesce("spelling", "history", "city_state").alias("repaired_state"), source.alias("source"))


def opportunity_stage_history_frame(bronze_opportunities: DataFrame) -> DataFrame:
    per_load = opportunities_per_load(bronze_opportunities).select(
        "__key", STAMP, stage_status(clean_text("phase")).alias("status"), to_money("amount").alias("amount")
    )
    out = version_history(per_load, "__key", ["status", "amount"], loads=bronze_opportunities)
    return out.select(F.col("__key").alias("opportunityid"), "status", "amount", "valid_from", "valid_to", "is_current")


def open_deal_waterfall_frame(bronze_opportunities: DataFrame) -> DataFrame:
    """How the value of open deals moved from each load to the next: a row per load after the first.

    Each deal of a load is compared with the same deal one load earlier and later."""
    deals = opportunities_per_load(bronze_opportunities).select(
        "__key",
        STAMP,
        stage_status(clean_text("phase")).alias("__status"),
        F.coalesce(to_money("amount"), F.lit(0)).cast("decimal(18,2)").alias("__amount"),
    )
    deals = deals.withColumn("__open", F.coalesce(M.is_open("__status"), F.lit(False)))
    deals = beside_neighbours(deals, "__key", ["__open", "__amount"], loads=bronze_opportunities)
    now, before, status = F.col("__amount"), F.col("__earlier.__amount"), F.col("__status")
    was_open = F.coalesce("__earlier.__open", F.lit(False))
    present = {
        "opening_value": F.when(was_open, before),
        "added_value": F.when(F.col("__open") & ~was_open, now),
        "revised_value": F.when(was_open & status.isNotNull(), now - before),
        "won_value": F.when(was_open & (status == M.WON), now),
        "lost_value": F.when(was_open & (status == M.LOST), now),
        "removed_value": F.when(was_open & status.isNull(), before),
        "closing_value": F.when(F.col("__open"), now),
    }
    gone = {"opening_value": now, "removed_value": now}

    def moves(at: F.Column, values: dict) -> F.Column:
        return F.struct(at.alias(STAMP), *[values.get(name, F.lit(None)).cast(M.TOTAL).alias(name) for name in present])

    leaves = F.col("__open") & ~F.col("__stays") & F.col("next_stamp").isNotNull()
    each = F.array_compact(F.array(moves(F.col(STAMP), present), F.when(leaves, moves(F.col("next_stamp"), gone))))
    sums = deals.select(F.inline(each)).groupBy(STAMP).agg(*[F.sum(name).alias(name) for name in present])
    later = load_calendar(bronze_opportunities).where(F.col("previous_stamp").isNotNull()).select(STAMP)
    return later.join(sums, STAMP, "left").select(STAMP, *[F.coalesce(name, F.lit(0)).cast(M.TOTAL).alias(name) for name in present])


def open_deal_forecast_frame(bronze_opportunities: DataFrame) -> DataFrame:
    """What the open deals of the newest load will bring, by status: their value times the share of deals
    that were won among those that once had this status and are closed now.

    A deal counts once for each open status it had, however many loads showed it there."""
    deals = opportunities_per_load(bronze_opportunities).select(
        "__key", STAMP, stage_status(clean_text("phase")).alias("status"), to_money("amount").alias("__amount")
    )
    newest = bronze_opportunities.select(F.max(STAMP)).scalar()
    is_open = F.coalesce(M.is_open("status"), F.lit(False))
    now = deals.where(F.col(STAMP) == newest)
    still_open = now.where(is_open).groupBy("status").agg(
        M.rows().alias("open_deals"), F.coalesce(F.sum("__amount"), F.lit(0)).cast(M.TOTAL).alias("open_value")
    )
    closed = now.where(F.col("status").isin(M.WON, M.LOST)).select("__key", (F.col("status") == M.WON).alias("__won"))
    had = deals.where((F.col(STAMP) < newest) & is_open).select("__key", "status").distinct()
    past = had.join(closed, "__key").groupBy("status").agg(M.rows().alias("closed_deals"), F.avg(F.col("__won").cast("int")).alias("win_rate"))
    return still_open.join(past, "status", "left").select(
        "status",
        "open_deals",
        "open_value",
        F.coalesce("closed_deals", F.lit(0)).cast("bigint").alias("closed_deals"),
        "win_rate",
        (F.col("open_value").cast("double") * F.col("win_rate")).alias("expected_value"),
    )


# -- repeated loads ------------------------------------------------------------------------


def repeated_loads(history: DataFrame) -> DataFrame:
    """Per load its row count and whether it repeats the load just before it: the same rows equally
    often, in any order.

    Loads are compared by their row counts and by two sums, each over 64 bits of every row's SHA-256
    digest. So the history is read once, and only one row per load is shuffled."""
    digest = source_hash([c for c in history.columns if c != STAMP])
    halves = {f"__half{i}": F.conv(F.substring(digest, 1 + 16 * i, 16), 16, 10).cast("decimal(28,0)") for i in range(2)}
    loads = history.groupBy(STAMP).agg(M.rows().alias("row_count"), *[F.sum(half).alias(name) for name, half in halves.items()])
    in_order = Window.orderBy(STAMP)
    same = [F.lag(c).over(in_order) == F.col(c) for c in ("row_count", *halves)]
    return loads.select(STAMP, "row_count", F.coalesce(reduce(and_, same), F.lit(False)).alias("repeated"))


def bronze_retry_cleanup_frame(histories: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Write each history anew as ``<warehouse>/bronze_<name>.parquet`` without its repeated loads, so
    that ``warehouse`` can serve as source folder, and return every given load and its fate."""
    reports = []
    for name, history in histories.items():
        path = f"{warehouse}/loads/{name}"
        overwrite_table(repeated_loads(history), path)
        loads = read_table(history.sparkSession, path)
        repeats = F.broadcast(loads.where("repeated").select(STAMP))
        overwrite_table(history.join(repeats, STAMP, "left_anti").select(*history.columns), f"{warehouse}/bronze_{name}.parquet")
        reports.append(loads.select(F.lit(name).alias("table_name"), STAMP, "row_count", "repeated"))
    return reduce(DataFrame.unionByName, reports)


# -- upserts -------------------------------------------------------------------------------


def upsert_loads(bronze: DataFrame, key: Column, columns, warehouse: str) -> DataFrame:
    """Merge the loads of ``bronze`` into the table kept in ``warehouse``: a key has the row of the newest load
    that holds it, the smallest raw row within a load; new keys are inserted, absent keys stay.

    Each run reads only loads that are new or have grown, and rewrites only the parts of the table that
    their keys fall into. ``columns`` begin with the raw id, which the cleaned ``key`` replaces."""
    rows = bronze.select(*columns, STAMP)
    merge_new_loads(rows, warehouse, key, [F.col(STAMP).desc(), *asc_nulls_last(columns)])
    return read_keyed(bronze.sparkSession, warehouse, rows.schema).withColumn(columns[0], key)


def customer_upsert_frame(bronze_customers: DataFrame, warehouse: str) -> DataFrame:
    return upsert_loads(bronze_customers, clean_text("customerid"), CUSTOMER_COLUMNS, warehouse)


def opportunity_upsert_frame(bronze_opportunities: DataFrame, warehouse: str) -> DataFrame:
    return upsert_loads(bronze_opportunities, clean_text("opportunityid"), OPPORTUNITY_COLUMNS, warehouse)


# -- replay and restatements ---------------------------------------------------------------


def late_order_arrivals_frame(bronze_orders: DataFrame) -> DataFrame:
    """Orders first seen in a later load although dated before the previous load's date."""
    calendar = F.broadcast(load_calendar(bronze_orders))
    keyed = bronze_orders.withColumn("__key", to_bigint("orderid")).where(F.col("__key").isNotNull())
    # One order over loads and raw rows finds an order's row in its first load in a single shuffle.
    first_rows = keep_first(keyed, ["__key"], [F.col(STAMP).asc(), *asc_nulls_last(ORDER_COLUMNS)]).select(
        "__key", F.col(STAMP).alias("first_seen"), strict_date("orderdate").alias("orderdate")
    )
    with_prev = first_rows.join(calendar.select(F.col(STAMP).alias("first_seen"), "previous_stamp"), "first_seen")
    prev_day = utc_date("previous_stamp")
    late = with_prev.where(F.col("previous_stamp").isNotNull() & (F.col("orderdate") < prev_day))
    return late.select(
        F.col("__key").alias("orderid"), "orderdate", "first_seen", F.datediff(prev_day, F.col("orderdate")).cast("int").alias("days_late")
    )


def revenue_as_of_load_frame(bronze_orders: DataFrame) -> DataFrame:
    """Monthly revenue as each load reported it."""
    per_load = orders_per_load(bronze_orders)
    typed = per_load.select(STAMP, strict_date("orderdate").alias("__date"), to_money("orderamt").alias("__amt")).where(
        F.col("__date").isNotNull()
    )
    return typed.groupBy(STAMP, month_start("__date").alias("month")).agg(M.rows().alias("orders"), M.money_sum("__amt").alias("revenue"))


KPI_SCHEMA = (
    "load_date date, Customers bigint, Total_Revenue decimal(38,2), Total_Orders bigint, Average_Deal_Size decimal(38,2), Pipeline_Value decimal(38,2)"
)


def kpi_backfill_frame(star: SalesStar) -> DataFrame:
    """The executive figures as each past load day would have reported them.

    Every day is a run of its own over the loads that were current at its end, so the whole history
    is read about once and no plan grows with the number of loads. One row per day comes back."""
    spark = star.bronze_orders.sparkSession
    histories = (star.bronze_customers, star.bronze_orders, star.bronze_opportunities)
    stamps = reduce(DataFrame.union, [h.select(utc_date(STAMP).alias("day")) for h in histories])
    figures = []
    for (day,) in stamps.distinct().orderBy("day").collect():
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        then = SalesStar(*[h.where(F.col(STAMP) < F.lit(end)) for h in histories])
        customers = customer_count_frame(then).scalar()
        figures.append((day, *executive_kpis_frame(then).select(customers.alias("Customers"), "*").first()))
    return spark.createDataFrame(figures, KPI_SCHEMA)


# -- query functions -----------------------------------------------------------------------


def bronze_version_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-load order rows with their rank among rows sharing a raw order id."""
    return bronze_version_rank_frame(_orders(spark, source_dir))


def batch_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load monitoring: rows, distinct keys, NULL keys and repeated-key rows per table and load."""
    return batch_load_summary_frame(
        {
            "customers": (_customers(spark, source_dir), "customerid"),
            "orders": (_orders(spark, source_dir), "orderid"),
            "opportunities": (_opportunities(spark, source_dir), "opportunityid"),
        }
    )


def customer_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers inserted, updated or deleted between consecutive loads."""
    return customer_snapshot_changes_frame(_customers(spark, source_dir))


def order_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders inserted, updated or deleted between consecutive loads."""
    return order_snapshot_changes_frame(_orders(spark, source_dir))


def customer_history_scd2(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Type-2 customer history, written as a table and read back."""
    path = f"{warehouse or new_warehouse(spark, 'history')}/customer_history"
    overwrite_table(customer_history_frame(_customers(spark, source_dir)), path)
    return read_table(spark, path)


def customer_state_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likely states of customers whose state is missing or invalid."""
    return customer_state_repair_frame(SalesStar.from_dir(spark, source_dir))


def opportunity_stage_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of each opportunity's status and amount."""
    return opportunity_stage_history_frame(_opportunities(spark, source_dir))


def customer_upsert(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Customer loads merged in stamp order into a customer table."""
    return customer_upsert_frame(_customers(spark, source_dir), warehouse or new_warehouse(spark, "customer_upsert"))


def opportunity_upsert(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Opportunity loads merged in stamp order into an opportunity table."""
    return opportunity_upsert_frame(_opportunities(spark, source_dir), warehouse or new_warehouse(spark, "opportunity_upsert"))


def replay_as_of(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The order snapshot that was current at ``as_of`` (UTC)."""
    return load_as_of(_orders(spark, source_dir), F.lit(as_of))


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back-dated orders that first arrived in a later load."""
    return late_order_arrivals_frame(_orders(spark, source_dir))


def revenue_as_of_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly order revenue as each load reported it."""
    return revenue_as_of_load_frame(_orders(spark, source_dir))


def open_deal_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the value of open deals moved from each load to the next."""
    return open_deal_waterfall_frame(_opportunities(spark, source_dir))


def open_deal_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected value of the open deals by status, from how often such deals were won."""
    return open_deal_forecast_frame(_opportunities(spark, source_dir))


def bronze_retry_cleanup(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The bronze histories without loads that a retried run appended again."""
    histories = {
        "customers": _customers(spark, source_dir),
        "orders": _orders(spark, source_dir),
        "opportunities": _opportunities(spark, source_dir),
    }
    return bronze_retry_cleanup_frame(histories, warehouse or new_warehouse(spark, "cleanup"))


def kpi_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executive figures as of every past load day."""
    return kpi_backfill_frame(SalesStar.from_dir(spark, source_dir))
