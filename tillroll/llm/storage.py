"""Intermediate tables that outlive the executors which wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import scratch_path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared checkpoint folder, and read from there.

    Later steps read the files instead of running the steps before again, and a lost executor
    takes nothing with it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
