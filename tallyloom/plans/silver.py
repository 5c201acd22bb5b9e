"""Silver layer: the latest snapshot of each source, one row per raw key, normalised and typed,
with quality flags. Bad rows are flagged and kept, never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import date_key, strict_date
from tallyloom.functions.numbers import to_bigint, to_double, to_money
from tallyloom.functions.text import clean_code, clean_text
from tallyloom.operators.quality import (
    above,
    below,
    busy_keys,
    flag_duplicates,
    outside_domain,
    placeholder_rep,
    unlisted,
)
from tallyloom.operators.snapshots import keep_latest, latest_load

CUSTOMER_COLUMNS = ["customerid", "customername", "city", "state", "postcode"]
ORDER_COLUMNS = ["orderid", "customerid", "productid", "orderdate", "quantity", "orderamt", "salesrep"]
OPPORTUNITY_COLUMNS = ["opportunityid", "customerid", "state", "salesrep", "phase", "amount", "date"]

# A stage label such as '2-closed won' loses its leading number, hyphen and the spaces after it.
STAGE_PREFIX = r"^[0-9]+- *"

# Money limit above which a deal is suspiciously large.
LARGE_DEAL_LIMIT = 750000

# Parts that orders whose id is no number are ranked in.
KEYLESS_PARTS = 32


def lower_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def current_rows(bronze: DataFrame, key: str, columns) -> DataFrame:
    """The latest load, one row per raw key (NULL keys are one key), preferring the other source
    columns ascending with NULLs last."""
    bronze = lower_headers(bronze)
    others = [c for c in columns if c != key and c in bronze.columns]
    return keep_latest(latest_load(bronze), [key], others)


def busy_customers(bronze: DataFrame) -> DataFrame:
    """Customers with a large share of the newest load's rows, read from their ids alone."""
    return busy_keys(latest_load(lower_headers(bronze)).select(clean_text("customerid").alias("customerid")))


def stage_status(phase) -> F.Column:
    """Clean status of a cleaned phase: '2- closed won' gives 'CLOSED WON'. A space before the
    hyphen defeats the rule: '2 - closed won' gives '2 - CLOSED WON'."""
    return F.upper(F.trim(F.regexp_replace(phase, STAGE_PREFIX, "")))


def _with_columns_in_place(df: DataFrame, replacements: dict) -> DataFrame:
    """Replace columns keeping the table's column order (extra upstream columns pass through)."""
    return df.select(*[replacements[c].alias(c) if c in replacements else F.col(c) for c in df.columns])


def build_silver_customers(bronze_customers: DataFrame) -> DataFrame:
    rows = current_rows(bronze_customers, "customerid", CUSTOMER_COLUMNS).withColumn("__raw_key", F.col("customerid"))
    cleaned = _with_columns_in_place(
        rows,
        {
            "customerid": clean_text("customerid"),
            "customername": clean_text("customername"),
            "city": clean_text("city"),
            "state": clean_code("state"),
        },
    )
    flagged = cleaned.withColumns(
        {"customerid_is_null": F.col("customerid").isNull(), "customername_is_null": F.col("customername").isNull()}
    )
    flagged = flag_duplicates(flagged, "customerid", ["customername", "city", "state", "postcode"], "__raw_key").drop("__raw_key")
    return flagged.withColumn("invalid_state", outside_domain("state"))


def build_silver_orders(bronze_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    rows = current_rows(bronze_orders, "orderid", ORDER_COLUMNS)
    raw_date_missing = F.col("orderdate").isNull()
    typed = _with_columns_in_place(
        rows.withColumns({"__orderdate_raw_null": raw_date_missing, "__raw_key": F.col("orderid")}),
        {
            "orderid": to_bigint("orderid"),
            "customerid": clean_text("customerid"),
            "productid": clean_text("productid"),
            "orderdate": strict_date("orderdate"),
            "quantity": to_double("quantity"),
            "orderamt": to_money("orderamt"),
            "salesrep": clean_text("salesrep"),
        },
    )
    flagged = typed.withColumns(
        {
            "orderid_is_null": F.col("orderid").isNull(),
            "customerid_is_null": F.col("customerid").isNull(),
            "productid_is_null": F.col("productid").isNull(),
            "orderdate_is_null": F.col("__orderdate_raw_null"),
            "orderamt_is_null": F.col("orderamt").isNull(),
            "quantity_is_null": F.col("quantity").isNull(),
            "salesrep_is_null": F.col("salesrep").isNull(),
        }
    ).drop("__orderdate_raw_null")
    flagged = flag_duplicates(flagged, "orderid", [c for c in ORDER_COLUMNS if c != "orderid"], "__raw_key", keyless_parts=KEYLESS_PARTS)
    flagged = flagged.withColumns({"quantity_invalid": below("quantity", 1), "orderamt_invalid": below("orderamt", 0)})
    flagged = unlisted(flagged, "customerid", silver_customers, "customerid", "is_orphan", "__raw_key", busy_customers(bronze_orders)).drop("__raw_key")
    return flagged.withColumns(
        {
            "is_large_deal_suspicious": above("orderamt", LARGE_DEAL_LIMIT),
            "invalid_salesrep": placeholder_rep("salesrep"),
            "date_key": date_key("orderdate"),
        }
    )


def build_silver_opportunities(bronze_opportunities: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Opportunities are checked against the customers of cleansed orders: a prospect whose
    customer has no order is an orphan here (``opportunity_customer_conformance`` checks against
    the customer table instead). Their state is lower-cased and not validated."""
    rows = current_rows(bronze_opportunities, "opportunityid", OPPORTUNITY_COLUMNS).withColumn("__raw_key", F.col("opportunityid"))
    typed = _with_columns_in_place(
        rows,
        {
            "opportunityid": clean_text("opportunityid"),
            "customerid": clean_text("customerid"),
            "state": clean_text("state"),
            "salesrep": clean_text("salesrep"),
            "phase": clean_text("phase"),
            "amount": to_money("amount"),
            "date": strict_date("date"),
        },
    )
    flagged = typed.withColumn("status_clean", stage_status(F.col("phase"))).withColumns(
        {
            "opportunityid_is_null": F.col("opportunityid").isNull(),
            "customerid_is_null": F.col("customerid").isNull(),
            "salesrep_is_null": F.col("salesrep").isNull(),
        }
    )
    flagged = flag_duplicates(flagged, "opportunityid", [c for c in OPPORTUNITY_COLUMNS if c != "opportunityid"], "__raw_key")
    flagged = flagged.withColumn("amount_invalid", below("amount", 0))
    flagged = unlisted(flagged, "customerid", silver_orders, "customerid", "is_orphan", "__raw_key", busy_customers(bronze_opportunities)).drop("__raw_key")
    return flagged.withColumns(
        {
            "invalid_salesrep": placeholder_rep("salesrep"),
            "is_large_deal_suspicious": above("amount", LARGE_DEAL_LIMIT),
            "date_key": date_key("date"),
        }
    )
