"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_folder


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    What follows no longer depends on the steps that made ``df``: a lost executor costs a read of
    these files, and steps that use the table twice don't compute it twice."""
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
