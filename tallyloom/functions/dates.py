"""Date parsing, date keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.util import as_col

ISO_DATE = "yyyy-MM-dd"

# Placeholder dates that upstream systems use for "unknown" and "never".
PLACEHOLDER_DATES = ("1900-01-01", "9999-12-31")


def strict_date(c) -> Column:
    """Parse exactly yyyy-MM-dd into a real date; anything else (other layouts, unpadded parts,
    a time part, impossible days) gives NULL."""
    return F.try_to_date(as_col(c), ISO_DATE)


def date_key(d) -> Column:
    """INT key yyyyMMdd of a date; NULL for NULL."""
    d = as_col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k) -> Column:
    """Inverse of ``date_key``."""
    k = as_col(k)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, (k % 100).cast("int"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(as_col(ts), F.current_timezone()))


def month_start(d) -> Column:
    return F.trunc(as_col(d), "month")


def calendar_columns(d) -> dict[str, Column]:
    """Calendar attributes of a date column, in dimension order.

    week_of_year is the ISO 8601 week (2021-01-01 is week 53), paired with the calendar year;
    day_of_week runs from Sunday 1 to Saturday 7; is_weekend is false for a NULL date."""
    d = as_col(d)
    dow = F.dayofweek(d)
    return {
        "date_key": date_key(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "week_of_year": F.weekofyear(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.coalesce(dow.isin(1, 7), F.lit(False)),
    }
