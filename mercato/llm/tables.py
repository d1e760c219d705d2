"""Intermediate tables: written once under the shared checkpoint folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercato.config import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table of its own.

    Later steps read the files instead of repeating the work, also after an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
