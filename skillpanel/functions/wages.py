"""Column expressions for advertised wages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillpanel.functions.text import known_number


def wage_midpoint(low: Column, high: Column) -> Column:
    """Return the midpoint of a wage range, or its only known bound; null if both are missing."""
    low, high = known_number(low), known_number(high)
    return F.coalesce((low + high) / 2, low, high)


def is_valid_wage(annual: Column, hourly: Column) -> Column:
    """Check that the annual wage is present and neither wage is zero. ``hourly`` may be null."""
    return (annual != 0) & ~hourly.eqNullSafe(0)
