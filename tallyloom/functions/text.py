"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.util import as_col


def clean_text(c) -> Column:
    """Trim spaces (not tabs or no-break spaces) and lower-case."""
    return F.lower(F.trim(as_col(c)))


def clean_code(c) -> Column:
    """Trim spaces and upper-case, for short codes such as state abbreviations."""
    return F.upper(F.trim(as_col(c)))


def canonical_name(c) -> Column:
    """Trim spaces, collapse runs of inner spaces into one, lower-case."""
    return F.lower(F.regexp_replace(F.trim(as_col(c)), " {2,}", " "))


def title_words(c) -> Column:
    """Trim, then upper-case the first letter of every space-separated word and lower-case the rest.

    'mary-jane o'brien' becomes 'Mary-jane O'brien'."""
    return F.initcap(F.trim(as_col(c)))


def is_placeholder(c, placeholders) -> Column:
    """True when the value is NULL, empty after trimming, or one of the placeholders in any case."""
    col = as_col(c)
    upper = [p.upper() for p in placeholders]
    return col.isNull() | F.upper(F.trim(col)).isin("", *upper)
