"""Helpers for missing-value markers, control character removal and numeric parsing."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that data providers use for missing strings (exact match) and numbers.
MISSING_TEXT = ("-999", "-999.0", "na", "NA", "N/A", "NULL", "nan", "NaN", "")
MISSING_NUMBER = -999

# Tab, line feed, vertical tab, form feed and carriage return.
CONTROL_CHARS = "\t\n\v\f\r"


def is_text_marker(text: Column) -> Column:
    """Check whether a string is a missing-value marker; null for null input."""
    # Unlike IN, this compiles to a short loop, which keeps the generated code of stages with many
    # columns small enough for JIT compilation.
    return F.array_contains(F.expr(f"array{MISSING_TEXT}"), text)


def is_number_marker(number: Column) -> Column:
    """Check whether a number is the missing-value marker or NaN; null for null input."""
    return (number == MISSING_NUMBER) | F.isnan(number)


def known_text(text: Column) -> Column:
    """Replace string missing-value markers with null."""
    return F.when(~is_text_marker(text), text)


def known_number(number: Column) -> Column:
    """Replace numeric missing-value markers with null."""
    return F.when(~is_number_marker(number), number)


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip_controls(text: Column) -> Column:
    """Remove ``CONTROL_CHARS`` from a string. Spaces and U+0085 are preserved."""
    # Few names contain one, and a single-byte search is far cheaper than running translate.
    has_control_char = reduce(
        lambda a, b: a | b, [text.contains(char) for char in CONTROL_CHARS]
    )
    return F.when(has_control_char, F.translate(text, CONTROL_CHARS, "")).otherwise(
        text
    )


def clean_name(text: Column) -> Column:
    """Replace missing-value markers with null and strip control characters from other values.

    Markers are checked before stripping, so the result may be ``na`` or an empty string.
    """
    return F.when(~is_text_marker(text), strip_controls(text))


def lower_array(names: Column) -> Column:
    """Lowercase every name in an array, preserving its length and order."""
    return F.transform(names, lambda name: F.lower(name))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike ``$``, this allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double; anything else is null."""
    return F.when(is_full_match(text, r"-?[0-9]+(\.[0-9]+)?"), text.try_cast("double"))


def parse_digits(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of at most ``max_digits`` digits as a long; anything else is null."""
    return F.when(
        is_full_match(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("bigint")
    )
