"""Measures, each defined once and reused by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.util import as_col

TOTAL = "decimal(38,2)"

WON = "CLOSED WON"
LOST = "CLOSED LOST"


def money_sum(c="order_amt") -> Column:
    """Exact sum of money; NULLs ignored, NULL when every value is NULL."""
    return F.sum(as_col(c)).cast(TOTAL)


def rows() -> Column:
    return F.count(F.lit(1))


def won(status="status") -> Column:
    return F.count_if(as_col(status) == F.lit(WON))


def lost(status="status") -> Column:
    return F.count_if(as_col(status) == F.lit(LOST))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_col(numerator).cast("double"), F.nullif(as_col(denominator), F.lit(0)).cast("double"))


def is_open(status="status") -> Column:
    """Open: a known status that is neither closed won nor closed lost."""
    s = as_col(status)
    return s.isNotNull() & ~s.isin(WON, LOST)


def exact_mean_rounded(total, count, scale: int = 2) -> Column:
    """Mean of money rounded half up to ``scale`` places, computed in integers so that it is
    never rounded twice. ``total`` is an exact DECIMAL sum, ``count`` the number of values."""
    unit = 10**scale
    units = (as_col(total) * F.lit(unit)).cast("decimal(38,0)")
    n = as_col(count).cast("decimal(38,0)")
    x = F.abs(units) * 2 + n
    y = n * 2
    # Floor division in exact decimals: x - pmod(x, y) is a multiple of y.
    magnitude = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    signed = F.when(units < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / F.lit(unit)).cast(TOTAL))


def round_money(c) -> Column:
    """Round half up to cents."""
    return F.round(as_col(c), 2).cast(TOTAL)
