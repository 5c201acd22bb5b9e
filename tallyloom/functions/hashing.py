"""Row fingerprints for tracing cleansed rows back to raw ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.util import as_col


def source_hash(cols) -> Column:
    """Lower-case hex SHA-256 over the raw values, each encoded as 'N' when NULL, else
    'V' + UTF-8 byte length + ':' + value. The length prefix keeps ('ab','c') and ('a','bc')
    apart and the marker keeps NULL apart from the empty string."""
    pieces = []
    for c in cols:
        v = as_col(c).cast("string")
        pieces.append(
            F.when(v.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.octet_length(v).cast("string"), F.lit(":"), v))
        )
    return F.sha2(F.concat(*pieces), 256)
