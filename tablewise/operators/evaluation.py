"""Evaluation of predictions: confusion counts with empty cells, accuracy and error rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str, prediction: str, classes: Sequence) -> DataFrame:
    """(label, prediction, n) for every pair of ``classes``, 0 for pairs that never occur, with
    accuracy and error_rate of the whole table repeated on each row.

    Counting is one aggregation; the class grid is built from the given classes, not the data."""
    counts = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count("*").alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"))
                      for a in classes for b in classes])
    grid = df.sparkSession.range(1).select(F.explode(pairs).alias("p")).select("p.*")
    everything = Window.partitionBy()
    filled = (grid.join(counts, ["label", "prediction"], "left")
              .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).over(everything)
    total = F.sum("n").over(everything)
    return (filled.withColumn("accuracy", F.try_divide(correct.cast("double"), total.cast("double")))
            .withColumn("error_rate", 1.0 - F.col("accuracy")))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, accuracy (share with prediction = label) and error rate."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.count("*").alias("rows"), F.avg(hit).alias("accuracy")) \
        .withColumn("error_rate", 1.0 - F.col("accuracy"))
