"""Input validation that makes a job fail fast on invalid input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an input table, file or setting is invalid. The message describes what to fix."""


def require_columns(df: DataFrame, names: Iterable[str], input_name: str) -> None:
    """Raise an `InputError` listing all columns in `names` that are missing from `df`."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise InputError(f"{input_name} lacks required columns: {', '.join(missing)}")
