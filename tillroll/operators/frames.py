"""Table operators that are stricter than their Spark defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop the named columns; a name the frame lacks is an error (``df.drop`` ignores it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)
