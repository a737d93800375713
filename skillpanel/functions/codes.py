"""US occupation (SOC), industry (NAICS) and county (FIPS) codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillpanel.functions.text import is_full_match

MILITARY_SOC2 = "55"


def truncate_soc(soc: Column, depth: int) -> Column:
    """Strip hyphens and truncate to depth 4 or 2. Depth 6 keeps the full code, even if malformed."""
    code = F.replace(soc, F.lit("-"))
    return code if depth == 6 else F.substring(code, 1, depth)


def is_well_formed_soc(soc: Column) -> Column:
    """Check whether the code is two digits, a hyphen and four digits."""
    return is_full_match(soc, "[0-9]{2}-[0-9]{4}")


def occupation_type(soc: Column) -> Column:
    """Classify a hyphenated SOC code by management level, preserving nulls.

    Major group 11 is top management and groups 13 to 31 are professional occupations. In groups
    33 to 54, minor group ``-10`` contains the first-line supervisors.
    """
    major_group = F.regexp_extract(soc, "^[0-9]{2}", 0).try_cast("int")
    return (
        F.when(major_group == 11, "is_top_manager")
        .when(major_group.between(13, 31), "is_professional")
        .when(major_group.between(33, 54) & soc.contains("-10"), "is_middle_manager")
        .when(soc.isNotNull(), "other")
    )


def industry_code(naics: Column) -> Column:
    """Parse a NAICS code as a long so that ``511`` and ``511.0`` match; null if unparseable."""
    text = naics.cast("string")
    digits = F.substring_index(text, ".", 1)
    return F.when(is_full_match(text, r"[0-9]{1,9}(?:\.0)?"), digits.try_cast("bigint"))


def industry_sector(naics: Column) -> Column:
    """Return the first two digits of a parseable code as a long. Sectors 31-33 are not merged."""
    return F.substring(industry_code(naics).cast("string"), 1, 2).cast("bigint")


def county_code(fips: Column) -> Column:
    """Zero-pad a four-digit county code to five digits, leaving other values unchanged."""
    return F.when(is_full_match(fips, "[0-9]{4}"), F.lpad(fips, 5, "0")).otherwise(fips)
