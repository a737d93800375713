"""Month and year helpers. A row's month is the ``yyyymm`` integer of its source file."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(ym: Column) -> Column:
    """Extract the year from a ``yyyymm`` month."""
    return F.floor(ym / 100).cast("int")


def in_months(months: Iterable[int]) -> Column:
    """Build a predicate for ``ym`` in ``months`` that supports partition and file pruning."""
    months_sql = ", ".join(str(int(month)) for month in months)
    return F.expr(f"ym IN ({months_sql})") if months_sql else F.lit(False)


def to_month_index(ym: Column) -> Column:
    """Convert to months since January of year 0, so that consecutive months differ by one."""
    return year_of(ym) * 12 + ym % 100 - 1


def from_month_index(index: Column) -> Column:
    """Convert a month index back to ``yyyymm``; the inverse of :func:`to_month_index`."""
    return (F.floor(index / 12) * 100 + index % 12 + 1).cast("int")


def format_month(ym: Column) -> Column:
    """Format a month as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", year_of(ym), ym % 100)


def month_in_path(path: Column) -> Column:
    """Extract the first valid ``YYYY-MM`` in a path as ``yyyymm``, or null if there is none."""
    month_text = F.regexp_extract(path, "[0-9]{4}-(0[1-9]|1[0-2])", 0)
    return F.replace(month_text, F.lit("-")).try_cast("int")


def release_year(path: Column) -> Column:
    """Extract the year 20YY from a wage release path ending in ``YYnat.zip``; null otherwise."""
    return F.regexp_extract(path, r"([0-9]{2})nat\.zip\z", 1).try_cast("int") + 2000
