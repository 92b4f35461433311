"""Ranks and quantiles from running counts over distinct values.

Rows are first counted by value, so a value that millions of rows share is one row from then on. The
counts are sorted across the cluster; no task ever holds all values of a group, nor all rows of a tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_counts(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Each distinct ``value`` of a group with ``n`` (rows that hold it), ``before`` (rows of the group
    with smaller values) and ``total`` (rows of the group). NULL values and groups are left out.

    The counts are dealt out by ranges of (group, value). What lies in earlier ranges is added up from
    one row per group and range."""
    by, first = list(by), Window.unboundedPreceding
    there = F.col(value).isNotNull()
    for c in by:
        there = there & F.col(c).isNotNull()
    counts = rows.filter(there).groupBy(*by, value).agg(F.count("*").alias("n"))
    # Ranges come from a sample, so they are fixed before anything refers to them.
    ranged = counts.repartitionByRange(*by, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy(*by, "_range").agg(F.sum("n").alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(first, -1)
    starts = sums.select(*by, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
                         F.sum("_n").over(Window.partitionBy(*by)).alias("total"))
    smaller = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(first, -1)
    return (ranged.withColumn("_smaller", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
            .join(starts, [*by, "_range"])
            .select(*by, value, "n", (F.col("_start") + F.col("_smaller")).alias("before"), "total"))


def quantiles(rows: DataFrame, by: Sequence[str], value: str, shares: dict[str, float]) -> DataFrame:
    """One row per group with exact quantiles: for each name in ``shares``, the smallest value that at
    least that share (above 0, up to 1) of the group's rows don't exceed."""
    at = {name: F.lit(float(share)) * F.col("total") for name, share in shares.items()}
    picked = [F.max(F.when((F.col("before") < place) & (F.col("before") + F.col("n") >= place), F.col(value))).alias(name)
              for name, place in at.items()]
    return running_counts(rows, by, value).groupBy(*by).agg(*picked)


def with_mean_ranks(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """The columns ``names`` with each value replaced by its rank among the column's rows, from 1; equal
    values get the mean of their ranks. Rows with a NULL in any of them are left out.

    A rank is looked up by value, one row for each, so the rows of a tie can be split among tasks."""
    rows = rows.select(*names).dropna()
    long = rows.select(F.inline(F.array(*[F.struct(F.lit(i).alias("variable"), F.col(c).cast("double").alias("value"))
                                          for i, c in enumerate(names)])))
    ranks = running_counts(long, ["variable"], "value").select(
        "variable", "value", (F.col("before") + (F.col("n") + 1) / 2).alias("rank")).checkpoint()
    for i, c in enumerate(names):
        mine = ranks.filter(F.col("variable") == i).select("value", F.col("rank").alias("_rank"))
        rows = rows.join(mine, F.col(c).cast("double") == F.col("value")).withColumn(c, F.col("_rank")).drop("value", "_rank")
    return rows
