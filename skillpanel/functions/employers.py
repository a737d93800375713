"""Employer name normalization and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillpanel.functions.text import clean_name, is_text_marker

# US legal entity suffixes, grouped by whether they may be written with dots (llc vs. l.l.c).
PLAIN_OR_DOTTED_SUFFIXES = (
    "lp",
    "llp",
    "lllp",
    "llc",
    "lc",
    "ltd",
    "co",
    "pllc",
    "rllp",
    "rlllp",
)
PLAIN_SUFFIXES = ("corp", "inc", "incorporated", "chtd")
DOTTED_SUFFIXES = ("pc", "spa")

_SUFFIX_ALTERNATIVES = "|".join(
    [*PLAIN_OR_DOTTED_SUFFIXES, *PLAIN_SUFFIXES]
    + [r"\.".join(suffix) for suffix in (*PLAIN_OR_DOTTED_SUFFIXES, *DOTTED_SUFFIXES)]
)
# The lookbehind and possessive quantifiers avoid rescanning long runs of spaces.
_TRAILING_SUFFIX_PATTERN = (
    rf"(?<![ ,])(?:[ ,]++(?:{_SUFFIX_ALTERNATIVES})\.?(?![^ ,]))++\z"
)


def normalize_employer(name: Column) -> Column:
    """Lowercase and trim a name, removing control characters and all trailing legal suffixes.

    Returns null for a missing-value marker, and an empty string if nothing remains.
    """
    return F.regexp_replace(
        F.trim(F.lower(clean_name(name))), _TRAILING_SUFFIX_PATTERN, ""
    )


def is_valid_employer_name(name: Column) -> Column:
    """Check whether the normalized name is non-empty.

    Most names short-circuit on their first character and skip normalization.
    """
    return ~is_text_marker(name) & (
        name.rlike(r"\A[^\s,]") | (normalize_employer(name) != "")
    )
