"""The schemas of the six source tables, and what became of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import schema_rows
from ..sources.reconciliation import reconcile_loads
from ..sources.tables import SCHEMAS, read_stored

LISTING_SCHEMA = ("table_name string, position int, column_name string, data_type string, "
                  "nullable boolean")


def table_schema_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and nullability of every column of each source table as stored, and
    the table's row count (every stored row, copies included) on each of its rows.

    Schemas come from file footers; the counts are one aggregation over the union of the tables,
    which Parquet answers from row-group metadata."""
    listing, counts = [], None
    for name in SCHEMAS:
        df = read_stored(spark, folder, name)
        listing += [(name, *r) for r in schema_rows(df)]
        n = df.select(F.lit(name).alias("table_name"))
        counts = n if counts is None else counts.unionByName(n)
    totals = counts.groupBy("table_name").agg(F.count("*").alias("n_rows"))
    return spark.createDataFrame(listing, LISTING_SCHEMA).join(totals, "table_name", "left")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table, how many rows were delivered and how many of them are repeated copies, set aside,
    rejected and accepted by its load."""
    return reconcile_loads(spark, folder)


TABLE_SCHEMA_LISTING_SQL = """
WITH counts AS (
  SELECT 'daily_quotes' AS table_name, count(*) AS n_rows FROM daily_quotes UNION ALL
  SELECT 'ad_visits', count(*) FROM ad_visits UNION ALL
  SELECT 'staff_sales', count(*) FROM staff_sales UNION ALL
  SELECT 'spend_accounts', count(*) FROM spend_accounts UNION ALL
  SELECT 'feature_lines', count(*) FROM feature_lines UNION ALL
  SELECT 'game_scores', count(*) FROM game_scores)
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        ELSE lower(c.data_type) END AS data_type,
       c.is_nullable = 'YES' AS nullable, n.n_rows
FROM information_schema.columns c JOIN counts n ON n.table_name = c.table_name
"""
