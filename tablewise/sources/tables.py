"""Declared schemas of the six source tables and a reader that uses them.

Reading with a declared schema skips footer inference and pins column types, so a file that drifts
fails loudly instead of silently changing a query's output type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_QUOTES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("adj_close", T.DoubleType()),
])

AD_VISITS = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("daily_time_spent", T.DoubleType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("area_income", T.DoubleType()),
    T.StructField("daily_internet_usage", T.DoubleType()),
    T.StructField("ad_topic_line", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("male", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("visited_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("clicked_on_ad", T.IntegerType()),
])

STAFF_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("person", T.StringType()),
    T.StructField("amount", T.LongType()),
])

SPEND_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("region", T.IntegerType()),
    T.StructField("fresh", T.LongType()),
    T.StructField("milk", T.LongType()),
    T.StructField("grocery", T.LongType()),
    T.StructField("frozen", T.LongType()),
    T.StructField("detergents_paper", T.LongType()),
    T.StructField("delicassen", T.LongType()),
])

FEATURE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("line", T.StringType()),
])

GAME_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("game_no", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("played_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "daily_quotes": DAILY_QUOTES,
    "ad_visits": AD_VISITS,
    "staff_sales": STAFF_SALES,
    "spend_accounts": SPEND_ACCOUNTS,
    "feature_lines": FEATURE_LINES,
    "game_scores": GAME_SCORES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files, as a user exploring it would."""
    return spark.read.parquet(table_path(folder, name))
