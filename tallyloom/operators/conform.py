"""Conforming raw text columns to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.dates import strict_date


def convert(c: Column, target: T.DataType) -> Column:
    """Convert one raw value to ``target``; a value that does not convert becomes NULL.
    Dates must be exactly yyyy-MM-dd; numbers may carry surrounding spaces."""
    if isinstance(target, T.DateType):
        return strict_date(c)
    return c.try_cast(target)


def enforce_schema(df: DataFrame, schema: T.StructType, failures: str = "failed_columns") -> DataFrame:
    """Select the schema's columns, converting text columns to their declared types, and list
    per row (in schema order) the columns whose non-NULL value failed to convert. Columns that
    already have the declared type, and declared strings, pass unchanged."""
    out, failed = [], []
    for field in schema.fields:
        raw = F.col(field.name)
        current = df.schema[field.name].dataType
        if current == field.dataType or isinstance(field.dataType, T.StringType):
            out.append(raw.cast(field.dataType).alias(field.name) if current != field.dataType else raw)
            continue
        converted = convert(raw, field.dataType)
        out.append(converted.alias(field.name))
        failed.append(F.when(raw.isNotNull() & converted.isNull(), F.lit(field.name)))
    listing = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return df.select(*out, listing.alias(failures))
