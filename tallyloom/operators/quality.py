"""Data-quality flags, rule sets, statuses and quarantine.

A flag is a BOOLEAN column where true means a problem. Flags add columns and never remove rows.
A rule is a name, a flag expression and a severity; ``quality_status`` turns a rule set into the
list of fired rule names and a PASS / WARN / FAIL status."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.ordering import asc_nulls_last
from tallyloom.functions.text import is_placeholder
from tallyloom.functions.util import as_col

FAIL = "FAIL"
WARN = "WARN"

# The eight Australian state and territory codes.
STATE_CODES = ("NSW", "VIC", "QLD", "WA", "SA", "TAS", "ACT", "NT")

# Values upstream systems put in the sales rep field when nobody owns the record.
REP_PLACEHOLDERS = ("N/A", "TBD")


def below(c, limit) -> Column:
    """True strictly below ``limit``; NULL for NULL input."""
    return as_col(c) < F.lit(limit)


def above(c, limit) -> Column:
    """True strictly above ``limit``; NULL for NULL input."""
    return as_col(c) > F.lit(limit)


def outside_domain(c, values=STATE_CODES) -> Column:
    """True when the value is not one of ``values``; NULL for NULL input."""
    return ~as_col(c).isin(*values)


def placeholder_rep(c, placeholders=REP_PLACEHOLDERS) -> Column:
    """True for a NULL, empty or placeholder value, compared ignoring case and spaces."""
    return is_placeholder(c, placeholders)


# Keys with at least 1 / BUSIEST of the rows are spread; there can't be more than BUSIEST of them.
BUSIEST = 200

# Parts that the rows of such a key are dealt to when they are looked up by it.
SPREAD = 32


def busy_keys(keys: DataFrame) -> DataFrame:
    """The values of a one-column table that at least 1 / ``BUSIEST`` of its rows have, as ``__busy``.

    They come from a frequent-items sketch of fixed size that every partition fills and Spark merges. Its
    counts are estimates, so a key close to that share may be named or not."""
    (name,) = keys.columns
    # With so many keys tracked, estimates are off by less than a thousandth of all rows.
    found = keys.where(F.col(name).isNotNull()).agg(F.expr(f"approx_top_k(`{name}`, {BUSIEST}, 4096)").alias("top"), F.count("*").alias("n"))
    top = found.select(F.explode("top").alias("top"), "n").where(F.col("top.count") * BUSIEST >= F.col("n"))
    return top.groupBy(F.col("top.item").alias("__busy")).agg(F.lit(True).alias("__is_busy"))


def spread_join(
    rows: DataFrame, key: str, lookup: DataFrame, lookup_key: str, how: str = "inner", row_id: str | None = None, busy: DataFrame | None = None
) -> DataFrame:
    """Join ``rows`` to a ``lookup``, adding its other columns. ``lookup`` has one row per key, or equal ones.

    One key can hold a large share of the rows. Such keys, and only those, are spread: their lookup row is
    repeated ``SPREAD`` times, and each of their rows meets the copy that its own hash picks. All other keys
    are joined as they are. ``busy`` names the busy keys (see ``busy_keys``); by default ``rows`` are
    computed once more to find them. The hash is that of ``row_id``, or of the whole row. A left join whose added columns are
    not read costs nothing, as Spark can tell that each row meets one lookup row at most."""
    busy = F.broadcast(busy_keys(rows.select(key)) if busy is None else busy)
    others = [c for c in lookup.columns if c != lookup_key]
    copies = F.when(F.col("__is_busy"), SPREAD).otherwise(1)
    listed = lookup.join(busy, F.col(lookup_key) == F.col("__busy"), "left")
    listed = listed.withColumn("__copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    listed = listed.groupBy(F.col(lookup_key).alias("__listed"), "__copy").agg(*[F.first(c).alias(c) for c in others])
    part = F.when(F.col("__is_busy"), F.pmod(F.xxhash64(*([row_id] if row_id else rows.columns)), F.lit(SPREAD)).cast("int")).otherwise(0)
    dealt = rows.join(busy, F.col(key) == F.col("__busy"), "left").select(*rows.columns, part.alias("__part"))
    met = (F.col(key) == F.col("__listed")) & (F.col("__part") == F.col("__copy"))
    return dealt.join(listed, met, how).drop("__part", "__listed", "__copy")


def unlisted(rows: DataFrame, key: str, listed: DataFrame, listed_key: str, flag: str, row_id: str | None = None, busy: DataFrame | None = None) -> DataFrame:
    """Add ``flag``: true where ``key`` is NULL or not among the values of ``listed_key``.
    ``row_id`` and ``busy`` are as in ``spread_join``. A report that does not read the flag skips the lookup."""
    values = listed.select(F.col(listed_key).alias("__value"), F.lit(False).alias("__absent")).where(F.col("__value").isNotNull())
    looked_up = spread_join(rows, key, values, "__value", "left", row_id, busy)
    return looked_up.select(*rows.columns, F.coalesce("__absent", F.lit(True)).alias(flag))


def flag_duplicates(df: DataFrame, key: str, order_cols, tiebreak: str, name: str = "is_duplicate", keyless_parts: int = 1) -> DataFrame:
    """Add ``name``: true on every row but the first among rows sharing ``key`` (all NULL keys
    share one group), first by ``order_cols`` ascending with NULLs last, then by ``tiebreak``,
    a column unique per row.

    Rows without a key, such as every id that fails to convert, can be a large share of the table. With
    ``keyless_parts`` above 1 they are ranked in two steps: in as many parts first, then only the first
    rows of the parts among each other. Either way the rows are read once, and a report that does not read
    the flag pays for none of it."""
    order = asc_nulls_last([*order_cols, tiebreak])
    if keyless_parts == 1:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order)) > 1)
    part = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(tiebreak), F.lit(keyless_parts)))
    ranked = df.withColumn("__place", F.row_number().over(Window.partitionBy(key, part).orderBy(*order)))
    # Later rows of a part are settled. They keep their part, so that only first rows meet.
    settled = F.when(F.col("__place") > 1, F.coalesce(part, F.lit(0)))
    first = F.row_number().over(Window.partitionBy(key, settled).orderBy(*order)) == 1
    return ranked.withColumn(name, ~(first & (F.col("__place") == 1))).drop("__place")


@dataclass(frozen=True)
class Rule:
    """A quality rule: its name, its flag (a boolean column name, or a function returning the
    flag Column, so rule sets can be declared before a session exists) and its severity."""

    name: str
    flag: object
    severity: str

    def column(self) -> Column:
        return F.col(self.flag) if isinstance(self.flag, str) else self.flag()


def quality_status(df: DataFrame, rules: list[Rule], issues: str = "dq_issues", status: str = "dq_status") -> DataFrame:
    """Add the names of the fired rules, in rule order (a NULL flag has not fired), and a status:
    FAIL if any FAIL rule fired, else WARN if any rule fired, else PASS."""
    fired = F.array_compact(F.array(*[F.when(r.column(), F.lit(r.name)) for r in rules]))
    any_fail = F.lit(False)
    for r in rules:
        if r.severity == FAIL:
            any_fail = any_fail | F.coalesce(r.column(), F.lit(False))
    return df.withColumn(issues, fired).withColumn(
        status, F.when(any_fail, F.lit(FAIL)).when(F.size(issues) > 0, F.lit(WARN)).otherwise(F.lit("PASS"))
    )


def issue_counts(df: DataFrame, rules: list[Rule], table_name: str, issues: str = "dq_issues") -> DataFrame:
    """Rows per fired issue for one table: (table_name, issue, severity, rows).

    Counts are taken with one pass of ``count_if`` per rule (partial aggregation, no explode),
    then unpivoted; rules that never fired are dropped."""
    counts = df.agg(*[F.count_if(F.array_contains(issues, r.name)).alias(r.name) for r in rules])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r.name).alias("issue"), F.lit(r.severity).alias("severity"), F.col(r.name).alias("rows")) for r in rules])
    )
    return (
        counts.select(stacked.alias("x"))
        .select(F.lit(table_name).alias("table_name"), "x.issue", "x.severity", F.col("x.rows").cast("bigint").alias("rows"))
        .where(F.col("rows") > 0)
    )


def route_by_status(df: DataFrame, status: str = "dq_status", route: str = "route") -> DataFrame:
    """Mark FAIL rows 'quarantined' and all others 'accepted'; every row gets exactly one route."""
    return df.withColumn(route, F.when(F.col(status) == FAIL, F.lit("quarantined")).otherwise(F.lit("accepted")))
