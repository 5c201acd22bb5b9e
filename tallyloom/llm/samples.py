"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(column: str, divisor: int) -> Column:
    """crc32 of a value's text modulo ``divisor``; null for null."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))


def per_class(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``, or all if it has fewer, chosen by a hash of
    ``key``: the same rows on every run. Rows with a null label are left out."""
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    share = F.create_map(*(F.lit(x) for row in counts for x in (row[0], min(1.0, size / row[1]))))
    place = F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < share[F.col(label)])
