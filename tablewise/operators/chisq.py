"""Pearson chi-square tests of independence between categorical features and a label.

The input is long: one row per (feature, value, label) observation, or per non-zero entry of a
sparse vector. Counting cells is a plain aggregation with map-side combining; everything after
it works on the small table of cells, whose size is bounded by the distinct values and labels,
not by the rows.

The statistic uses sum((O - E)^2 / E) = sum(O^2 / E) - n over the full table, so empty cells
never have to be materialised.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _lower_series(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised lower incomplete gamma P(a, x) by its power series (good for x < a + 1)."""
    term = 1.0 / a
    total = term.copy()
    ap = a.copy()
    while True:  # about the root of a terms
        ap = ap + 1.0
        term = term * x / ap
        total = total + term
        if not np.any(np.abs(term) >= np.abs(total) * 1e-17):
            return total * np.exp(-x + a * np.log(x) - _lgamma(a))


def _upper_fraction(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised upper incomplete gamma Q(a, x) by its continued fraction (good for x >= a + 1),
    evaluated with the modified Lentz method."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = np.full_like(x, 1.0 / tiny)
    d = 1.0 / b
    h = d.copy()
    for i in count(1):
        an = -i * (i - a)
        b = b + 2.0
        d = an * d + b
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = b + an / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if not np.any(np.abs(delta - 1.0) >= 1e-15):
            return np.exp(-x + a * np.log(x) - _lgamma(a)) * h


def _lgamma(a: np.ndarray) -> np.ndarray:
    from math import lgamma
    return np.array([lgamma(v) for v in a], dtype=float)


def chi2_upper_tail(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom; 1 when dof is 0."""
    stat = np.asarray(statistic, dtype=float)
    k = np.asarray(dof, dtype=float)
    out = np.ones_like(stat)
    live = (k > 0) & (stat > 0)
    if live.any():
        a, x = k[live] / 2.0, stat[live] / 2.0
        use_series = x < a + 1.0
        q = np.empty_like(x)
        if use_series.any():
            q[use_series] = 1.0 - _lower_series(a[use_series], x[use_series])
        if (~use_series).any():
            q[~use_series] = _upper_fraction(a[~use_series], x[~use_series])
        out[live] = np.clip(q, 0.0, 1.0)
    return out


@F.pandas_udf(T.DoubleType())
def chi2_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Arrow-batched p-value column over a table with one row per test."""
    return pd.Series(chi2_upper_tail(statistic.to_numpy(float), dof.to_numpy(float)))


def tests_from_cells(cells: DataFrame) -> DataFrame:
    """(feature, value, label, observed) cells with observed > 0 -> one test row per feature:
    feature, n, categories, statistic, dof, p_value."""
    by_value = Window.partitionBy("feature", "value")
    by_label = Window.partitionBy("feature", "label")
    expanded = cells.withColumns({
        "_row_total": F.sum("observed").over(by_value),
        "_col_total": F.sum("observed").over(by_label),
        "_total": F.sum("observed").over(Window.partitionBy("feature")),
    }).withColumn("_expected", F.col("_row_total") * (F.col("_col_total") / F.col("_total")))
    per_feature = expanded.groupBy("feature").agg(
        F.sum("observed").alias("n"),
        F.count_distinct("value").alias("categories"),
        F.count_distinct("label").alias("_classes"),
        F.count("*").alias("_cells"),
        F.sum(F.pow(F.col("observed") - F.col("_expected"), 2) / F.col("_expected")).alias("_seen"),
        F.sum("_expected").alias("_covered"),
    )
    dof = ((F.col("categories") - 1) * (F.col("_classes") - 1)).cast("int")
    # An empty cell adds what it was expected to hold: the part of n that no cell seen covers.
    empty = F.when(F.col("_cells") < F.col("categories") * F.col("_classes"),
                   F.greatest(F.col("n") - F.col("_covered"), F.lit(0.0))).otherwise(F.lit(0.0))
    stat = F.when(dof > 0, F.col("_seen") + empty).otherwise(F.lit(0.0))
    return (per_feature
            .withColumn("dof", dof)
            .withColumn("statistic", stat)
            .withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof")))
            .select("feature", "n", F.col("categories").cast("int").alias("categories"),
                    "statistic", "dof", "p_value"))


def chi_square_long(long: DataFrame) -> DataFrame:
    """Tests from observations (feature, value, label); NULL values or labels are left out."""
    cells = (long.filter(F.col("value").isNotNull() & F.col("label").isNotNull())
             .groupBy("feature", "value", "label").agg(F.count("*").alias("observed")))
    return tests_from_cells(cells)


def chi_square_sparse(spark: SparkSession, vectors: DataFrame, width: int,
                      label: str = "label", indices: str = "indices",
                      values: str = "values") -> DataFrame:
    """Tests of every feature 0..width-1 of sparse vectors, absent entries counting as value 0.

    Only non-zero entries are exploded and counted. The zero cell of (feature, label) is the
    label's row count minus that feature's non-zero count, from a table of width x classes rows.
    """
    label_counts = vectors.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("_n_label"))
    entries = (vectors.select(F.col(label).alias("label"),
                              F.explode(F.arrays_zip(F.col(indices).alias("feature"),
                                                     F.col(values).alias("value"))).alias("e"))
               .select("label", "e.feature", "e.value")
               .filter(F.col("value") != 0))
    nonzero = entries.groupBy("feature", "value", "label").agg(F.count("*").alias("observed"))
    per_label = nonzero.groupBy("feature", "label").agg(F.sum("observed").alias("_nonzero"))
    # (feature, label) grid from the class counts: one row per class, so collecting them is
    # bounded by the number of classes, and the feature range is a fixed parameter.
    classes = label_counts.collect()
    per_class = F.array(*[F.struct(F.lit(r["label"]).alias("label"),
                                   F.lit(r["_n_label"]).alias("_n_label")) for r in classes])
    grid = (spark.range(width)
            .select(F.col("id").cast("int").alias("feature"), F.explode(per_class).alias("c"))
            .select("feature", "c.label", "c._n_label"))
    zeros = (grid.join(per_label, ["feature", "label"], "left")
             .select("feature", F.lit(0.0).alias("value"), "label",
                     (F.col("_n_label") - F.coalesce("_nonzero", F.lit(0))).alias("observed"))
             .filter(F.col("observed") > 0))
    return tests_from_cells(nonzero.unionByName(zeros))
