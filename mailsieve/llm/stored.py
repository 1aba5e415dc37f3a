"""Write an intermediate result once, to the shared work folder, and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailsieve.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder: computed once, and safe when executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
