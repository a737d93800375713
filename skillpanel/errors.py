"""Errors that a user can fix by changing the inputs or the configuration."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an input table, file or setting is invalid for the job."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Fail fast with :class:`InputError` if ``df`` is missing any required column."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise InputError(f"missing columns in {input_name}: {', '.join(missing)}")
