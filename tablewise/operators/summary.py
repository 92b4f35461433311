"""Per-feature mean and variance of numeric columns, optionally weighted, optionally per group.

Spark ML's Summarizer keeps a weighted running mean and M2 in each partial aggregate, so the
variance is numerically stable and the whole summary is one aggregation. With weights w the
variance is the reliability-weighted form sum(w (x - mean)^2) / (sum(w) - sum(w^2) / sum(w));
without weights it is the sample variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_summary(df: DataFrame, cols: Sequence[str], weight: str | None = None,
                   by: Sequence[str] = ()) -> DataFrame:
    """One row per (group..., feature): n (rows), weight_sum, mean and variance.

    Rows with a NULL feature or weight are left out; the variance is NULL where its denominator
    is 0 (a single row, or a single row with positive weight)."""
    cols, by = list(cols), list(by)
    complete = F.lit(True)
    for c in cols + ([weight] if weight else []):
        complete = complete & F.col(c).isNotNull()
    rows = df.filter(complete)
    vec = array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    summary = Summarizer.metrics("mean", "variance").summary(vec, w)
    agg = rows.groupBy(*by).agg(
        summary.alias("s"),
        F.count("*").alias("n"),
        F.sum(w).alias("weight_sum"),
        F.count_if(w > 0).alias("_positive"))
    per_feature = F.arrays_zip(F.array(*[F.lit(c) for c in cols]).alias("feature"),
                               vector_to_array("s.mean").alias("mean"),
                               vector_to_array("s.variance").alias("variance"))
    return (agg.select(*by, "n", "weight_sum", "_positive", F.inline(per_feature))
            .withColumn("variance", F.when(F.col("_positive") > 1, F.col("variance")))
            .drop("_positive")
            .select(*by, "feature", "n", "weight_sum", "mean", "variance"))
