"""Parsing LibSVM text lines ('label index:value ...') into labelled sparse vectors.

Everything runs as Spark SQL expressions over the line column, so parsing is a narrow map with no
shuffle and no Python per row. Malformed lines are kept apart, never dropped silently.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip_ws
from ..session import scratch_folder
from .loading import Loaded, persisted
from .tables import read_table

# Vector width of each data set in the feature_lines table.
DATASET_WIDTHS = {"binary_sparse": 692, "three_class": 4}

NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
# A whole well-formed line: a label, then 'index:value' tokens separated by white space. The
# possessive repeat keeps Java's matcher from recursing once per token, whatever the line's length.
LINE = rf"^{NUMBER}(?:\s+\d+:{NUMBER})*+$"


def _width_column(widths: dict[str, int]) -> F.Column:
    expr = None
    for name, width in widths.items():
        cond = F.col("dataset") == name
        expr = F.when(cond, F.lit(width)) if expr is None else expr.when(cond, F.lit(width))
    return expr


def flag_lines(lines: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Add parse results to (line_id, dataset, line): ``skipped`` for blank and comment lines,
    ``ok`` for well-formed ones, and label, size, indices, values.

    The shape of a line is checked by one regular expression over the whole line and the
    numbers are pulled out with ``regexp_extract_all``: both are generated code, with no
    per-token lambda."""
    widths = widths or DATASET_WIDTHS
    text = strip_ws("line")
    parsed = lines.withColumns({"_text": text, "size": _width_column(widths)}).withColumns({
        "_shape": F.col("_text").rlike(LINE),
        "label": F.regexp_extract("_text", r"^(\S+)", 1).try_cast("double"),
        "indices": F.transform(
            F.regexp_extract_all("_text", F.lit(r"\s(\d+):"), F.lit(1)).try_cast("array<int>"),
            lambda i: i - 1),
        "values": F.regexp_extract_all("_text", F.lit(r":(\S+)"), F.lit(1)).try_cast("array<double>"),
    })
    idx, vals = F.col("indices"), F.col("values")
    ok = (F.col("_shape") & F.col("size").isNotNull()
          & F.col("label").isNotNull() & (F.abs("label") < float("inf"))
          & (F.size(F.array_compact(idx)) == F.size(idx))
          & (F.coalesce(F.array_min(idx), F.lit(0)) >= 0)
          & (F.coalesce(F.array_max(idx), F.lit(-1)) < F.col("size"))
          & (idx == F.array_sort(F.array_distinct(idx)))
          & (F.size(F.array_compact(vals)) == F.size(vals))
          & ~F.array_contains(vals, float("inf")) & ~F.array_contains(vals, float("-inf")))
    skipped = (F.length("_text") == 0) | F.col("_text").startswith("#")
    return parsed.withColumns({"skipped": skipped, "ok": ~skipped & F.coalesce(ok, F.lit(False))})


def split_lines(lines: DataFrame, widths: dict[str, int] | None = None) -> Loaded:
    return _split_flagged(flag_lines(lines, widths))


def _split_flagged(flagged: DataFrame) -> Loaded:
    clean = flagged.filter("ok").select(
        "line_id", "dataset", "label", F.col("size").cast("int").alias("size"), "indices", "values")
    rejected = (flagged.filter(~F.col("ok") & ~F.col("skipped"))
                .select("line_id", "dataset", "line", F.lit("malformed line").alias("reason")))
    return Loaded(clean=clean, rejected=rejected)


def parse_lines(lines: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Parsed vectors: line_id, dataset, label, size, 0-based indices, values."""
    return split_lines(lines, widths).clean


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _scatter(size: pd.Series, indices: pd.Series, values: pd.Series) -> pd.Series:
    out = []
    for n, idx, vals in zip(size.to_numpy(), indices, values):
        row = np.zeros(int(n))
        row[np.asarray(idx, dtype=np.int64)] = vals
        out.append(row)
    return pd.Series(out)


def dense_array(size="size", indices="indices", values="values") -> F.Column:
    """Dense array of length ``size``: listed values at their indices, 0.0 elsewhere.

    An Arrow-batched numpy scatter: Spark evaluates higher-order lambdas row by row without code
    generation, and an element-wise lookup over a 692-wide vector measured about five times
    slower than this per batch."""
    return _scatter(F.col(size), F.col(indices), F.col(values))


def sparse_vectors(spark: SparkSession, parsed: DataFrame, name: str = "features") -> DataFrame:
    """Parsed vectors with size, indices and values as one sparse ML vector column.

    The rows are written once to the shared checkpoint folder, in the layout that ML vectors are stored
    in, and read back as such: vectors never pass through Python, and the fits and scorings that follow
    don't parse the lines again."""
    parts = F.struct(F.lit(0).cast("tinyint").alias("type"), "size", "indices", "values")  # type 0 is sparse
    rows, path = parsed.withColumn(name, parts).drop("size", "indices", "values"), scratch_folder(spark, "vectors")
    rows.write.parquet(path)
    kept = [f for f in rows.schema.fields if f.name != name]
    return spark.read.schema(T.StructType([*kept, T.StructField(name, VectorUDT())])).parquet(path)


def load_feature_lines(spark: SparkSession, source_folder: str, out_folder: str) -> dict[str, str]:
    """Job: write parsed vectors and the malformed lines as tables."""
    flagged = persisted(flag_lines(read_table(spark, source_folder, "feature_lines")))
    try:
        out = out_folder.rstrip("/")
        loaded = _split_flagged(flagged)
        loaded.clean.write.mode("overwrite").parquet(f"{out}/feature_vectors")
        loaded.rejected.write.mode("overwrite").parquet(f"{out}/feature_vectors_quarantine")
        return {"clean": f"{out}/feature_vectors", "quarantine": f"{out}/feature_vectors_quarantine"}
    finally:
        flagged.unpersist()
