"""Clean raw postings: convert sentinel values to null, cast codes and add derived columns.

The row filters take and return raw postings, so they are composable and apply directly to the scan.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import require_columns
from skillpanel.functions import codes
from skillpanel.functions.employers import is_valid_employer_name, normalize_employer
from skillpanel.functions.periods import year_of
from skillpanel.functions.text import (
    MISSING_NUMBER,
    known_number,
    known_text,
    non_empty,
)
from skillpanel.functions.wages import is_valid_wage, wage_midpoint

# A posting id identifies a posting only within one monthly file.
POSTING_KEY = ("ym", "posting_id")

# Output column -> (transform, raw source columns). Unlisted columns are cleaned as plain text.
_CLEANING_RULES: dict[str, tuple[Callable[..., Column], tuple[str, ...]]] = {
    "posting_id": (known_number, ("posting_id",)),
    "ym": (lambda ym: ym, ("ym",)),
    "t": (year_of, ("ym",)),
    "soc6": (lambda soc: codes.truncate_soc(known_text(soc), 6), ("soc",)),
    "soc4": (lambda soc: codes.truncate_soc(known_text(soc), 4), ("soc",)),
    "soc2": (lambda soc: codes.truncate_soc(known_text(soc), 2), ("soc",)),
    "occ_type": (lambda soc: codes.occupation_type(known_text(soc)), ("soc",)),
    "naics2": (codes.industry_sector, ("naics3",)),
    "naics3": (codes.industry_code, ("naics3",)),
    "naics4": (codes.industry_code, ("naics4",)),
    "naics5": (codes.industry_code, ("naics5",)),
    "naics6": (codes.industry_code, ("naics6",)),
    "fips": (lambda fips: codes.county_code(known_text(fips)), ("fips",)),
    "lat": (known_number, ("lat",)),
    "lon": (known_number, ("lon",)),
    "employer_clean": (lambda name: non_empty(normalize_employer(name)), ("employer",)),
    # The group name is already normalized and is kept even if it matches a sentinel value.
    "employer_group": (lambda _, group: group, ("employer", "employer_group")),
    "wage_a": (wage_midpoint, ("min_salary", "max_salary")),
    "wage_h": (wage_midpoint, ("min_hourly", "max_hourly")),
}


def _get_cleaning_rule(name: str) -> tuple[Callable[..., Column], tuple[str, ...]]:
    return _CLEANING_RULES.get(name, (known_text, (name,)))


def posting_column(name: str) -> Column:
    """Return the expression that computes a cleaned or derived column from raw postings."""
    transform, source_cols = _get_cleaning_rule(name)
    return transform(*map(F.col, source_cols))


def get_source_columns(names: Iterable[str]) -> set[str]:
    """Return the raw columns needed to compute the given cleaned columns."""
    return {source for name in names for source in _get_cleaning_rule(name)[1]}


def filter_with_posting_id(raw_df: DataFrame) -> DataFrame:
    """Keep rows that have a posting id. Works on any raw table."""
    return raw_df.filter(f"posting_id <> {MISSING_NUMBER}")


def filter_non_null(raw_df: DataFrame, *names: str) -> DataFrame:
    """Keep postings where all the given columns are non-null after cleaning."""
    for name in names:
        if name == "posting_id":
            raw_df = filter_with_posting_id(raw_df)
        elif name == "employer_clean":
            raw_df = raw_df.filter(is_valid_employer_name(F.col("employer")))
        elif name not in ("ym", "t"):
            raw_df = raw_df.filter(posting_column(name).isNotNull())
    return raw_df


def exclude_values(raw_df: DataFrame, name: str, values: Collection) -> DataFrame:
    """Drop postings where a cleaned column is null or in ``values``. No-op for empty ``values``."""
    return raw_df.filter(~posting_column(name).isin(*values)) if values else raw_df


def filter_civilian(raw_df: DataFrame) -> DataFrame:
    """Keep postings with a known, non-military occupation."""
    return exclude_values(raw_df, "soc2", [codes.MILITARY_SOC2])


def filter_valid_pay(raw_df: DataFrame) -> DataFrame:
    """Keep postings that have an id and a valid advertised wage."""
    has_valid_wage = is_valid_wage(posting_column("wage_a"), posting_column("wage_h"))
    return filter_with_posting_id(raw_df).filter(has_valid_wage)


def clean_postings(raw_df: DataFrame, *names: str) -> DataFrame:
    """Select the given cleaned columns without filtering any rows."""
    require_columns(raw_df, get_source_columns(names), "the postings")
    return raw_df.select(*[posting_column(name).alias(name) for name in names])


def select_complete_postings(raw_df: DataFrame, *names: str) -> DataFrame:
    """Select the given cleaned columns, keeping only rows where all of them are non-null."""
    require_columns(raw_df, get_source_columns(names), "the postings")
    return clean_postings(filter_non_null(raw_df, *names), *names)


def select_keyed_postings(raw_df: DataFrame, *names: str) -> DataFrame:
    """Select the posting key and the given cleaned columns (nullable) for rows that have an id."""
    require_columns(raw_df, get_source_columns([*POSTING_KEY, *names]), "the postings")
    columns = [posting_column(name).alias(name) for name in names]
    return filter_with_posting_id(raw_df).select(*POSTING_KEY, *columns)
