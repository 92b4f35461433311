"""Pearson and Spearman correlation matrices as (method, var_i, var_j, corr) rows.

Spark ML's Correlation computes the matrix distributedly; for Spearman, from the mean ranks of the
values. Only the k x k matrix reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import checkpoint_root
from .ranks import with_mean_ranks

METHODS = ("pearson", "spearman")

MATRIX_SCHEMA = T.StructType([
    T.StructField("method", T.StringType()),
    T.StructField("var_i", T.StringType()),
    T.StructField("var_j", T.StringType()),
    T.StructField("corr", T.DoubleType()),
])


def correlation_rows(spark: SparkSession, df: DataFrame, names: Sequence[str],
                     methods: Sequence[str] = METHODS) -> DataFrame:
    """Matrices over the numeric columns ``names``. Rows with a NULL in any of them are left out; a
    constant variable gives NULL correlations off the diagonal."""
    checkpoint_root(spark)
    names = list(names)
    whole = df.select(*[df[c].cast("double").alias(c) for c in names])
    assembler = VectorAssembler(inputCols=names, outputCol="_vars", handleInvalid="skip")
    rows = []
    for method in methods:
        data = with_mean_ranks(whole, names) if method == "spearman" else whole
        matrix = Correlation.corr(assembler.transform(data).select("_vars"), "_vars").head()[0].toArray()
        for i, a in enumerate(names):
            for j, b in enumerate(names):
                v = float(matrix[i, j])
                rows.append((method, a, b, None if math.isnan(v) else v))
    return spark.createDataFrame(rows, MATRIX_SCHEMA)
