"""Conversion of raw text to numbers. Every conversion yields NULL for text that is not a number
of the target type instead of failing the job (ANSI-safe ``try_cast``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.util import as_col

# Money is exact: two decimal places, eighteen digits.
MONEY = "decimal(18,2)"

# A decimal number with optional sign, fraction and exponent, surrounded by spaces at most.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def to_bigint(c) -> Column:
    """Whole number text ('007', ' 12 ') to BIGINT; '7.0', '1,234' and words give NULL."""
    return as_col(c).try_cast("bigint")


def to_double(c) -> Column:
    return as_col(c).try_cast("double")


def to_money(c) -> Column:
    """Decimal text to DECIMAL(18,2), rounded half up; '1.2e3' gives 1200.00, '$5' NULL."""
    return as_col(c).try_cast(MONEY)


def is_decimal_text(c) -> Column:
    """True when the text is a plain decimal number (grouping commas, currency signs, words,
    NaN/Infinity and the empty string are not). NULL for NULL input."""
    return as_col(c).rlike(DECIMAL_TEXT)


def is_whole_number_text(c) -> Column:
    """True when the text is a number without a fractional part ('1.0' and ' 3 ' are whole,
    '2.5' and 'abc' are not). NULL for NULL input."""
    col = as_col(c)
    value = col.try_cast("double")
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(is_decimal_text(col) & (value % 1 == 0), F.lit(False))
    )
