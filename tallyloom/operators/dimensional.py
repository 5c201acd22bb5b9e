"""Star-schema building blocks: gated projections, conformed members, surrogate keys, the
calendar dimension and key lookups."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import calendar_columns, key_to_date
from tallyloom.operators.ranking import global_positions


class StarTable(NamedTuple):
    """A star-schema table declared over a cleansed one.

    ``rows`` is the SQL condition for a source row to count (NULL counts as no), ``columns`` are SQL
    expressions with their names, and ``members`` tells whether equal rows are one member, as in a
    dimension, or each an event, as in a fact."""

    rows: str
    columns: tuple[str, ...]
    members: bool = False

    def over(self, source: DataFrame) -> DataFrame:
        table = source.where(self.rows).selectExpr(*self.columns)
        return table.dropDuplicates() if self.members else table


def conformed_members(column: str, *frames: DataFrame) -> DataFrame:
    """Distinct values of one column taken from several tables together, NULL kept as a value."""
    return reduce(DataFrame.union, [f.select(F.col(column)) for f in frames]).distinct()


def surrogate_keys(members: DataFrame, column: str, key: str) -> DataFrame:
    """Number the distinct values of ``column`` 1..n in ascending order, NULL first, text in
    binary (code point) order. The numbering runs across the cluster (see ``global_positions``),
    never through a single task."""
    numbered = global_positions(members, [F.col(column).asc_nulls_first()], key)
    return numbered.select(F.col(key).cast("int").alias(key), column)


def calendar_dimension(dates: DataFrame, column: str = "date") -> DataFrame:
    """One row per distinct date with its key and calendar attributes. A NULL date gives one row
    of NULLs with is_weekend false."""
    distinct = dates.select(F.col(column).alias("date")).distinct()
    return distinct.withColumns(calendar_columns("date"))


def with_calendar(keyed: DataFrame, *columns: str) -> DataFrame:
    """Add calendar attributes (or ``date``) worked out from ``date_key``. Rows without a date go,
    as they would in a join with the calendar dimension, which holds every date of the facts."""
    day = key_to_date("date_key")
    known = {"date": day} | calendar_columns(day)
    return keyed.where(F.col("date_key").isNotNull()).withColumns({c: known[c] for c in columns})


def key_lookup(fact: DataFrame, dim: DataFrame, natural_key: str, key: str, fact_key: str | None = None) -> DataFrame:
    """Attach ``key`` from ``dim`` by equal natural key; NULL matches nothing and gets a NULL key.

    A left join, so the fact never loses rows; the dimension has one row per natural key, so the
    fact never gains rows."""
    fact_key = fact_key or natural_key
    lookup = dim.select(F.col(natural_key).alias("__nk"), F.col(key).alias(key))
    return fact.join(lookup, fact[fact_key] == lookup["__nk"], "left").drop("__nk")
