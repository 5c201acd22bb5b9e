"""Sort specifications with explicit NULL placement."""

from __future__ import annotations

from pyspark.sql import Column

from tallyloom.functions.util import as_col


def asc_nulls_last(cols) -> list[Column]:
    return [as_col(c).asc_nulls_last() for c in cols]
