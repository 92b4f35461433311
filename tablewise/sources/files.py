"""Readers for delimited text and LibSVM files, and a schema listing of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             **options) -> DataFrame:
    """Read CSV files with a header row.

    Pass ``schema`` in production: without it Spark runs an extra pass over the data to infer
    types. CRLF line endings, a missing final newline and spaces in column names are accepted."""
    reader = spark.read.option("header", True).options(**options)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LibSVM files into (label double, features vector) with Spark's built-in source.

    1-based indices in the file become 0-based vector positions. Giving ``num_features`` skips the
    extra pass that finds the width."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def schema_rows(df: DataFrame) -> list[tuple[int, str, str, bool]]:
    """(1-based position, name, lower-case type name, nullable) of every column."""
    return [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
