"""Daily price bars: copies counted once, invalid bars quarantined with the first failed check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .loading import Loaded, persisted, write_loaded
from .tables import read_table

PRICES = ["open", "high", "low", "close"]


def bar_reject_reason() -> F.Column:
    """Why a bar is invalid, naming the first failed check, or NULL for a valid bar."""
    o, h, l, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    missing = o.isNull() | h.isNull() | l.isNull() | c.isNull()
    non_positive = (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)
    inconsistent = ~((l <= o) & (l <= c) & (h >= o) & (h >= c))
    bad_volume = v.isNull() | (v < 0)
    return (F.when(missing, "missing price")
            .when(non_positive, "non-positive price")
            .when(inconsistent, "inconsistent range")
            .when(bad_volume, "missing or negative volume"))


def distinct_bars(raw: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date); repeated deliveries of a bar are exact copies."""
    return raw.dropDuplicates(["symbol", "trade_date"])


def is_valid_bar() -> F.Column:
    return bar_reject_reason().isNull()


def split_bars(raw: DataFrame) -> Loaded:
    flagged = distinct_bars(raw).withColumn("reason", bar_reject_reason())
    return Loaded(clean=flagged.filter(F.col("reason").isNull()).drop("reason"),
                  rejected=flagged.filter(F.col("reason").isNotNull()))


def valid_bars(raw: DataFrame) -> DataFrame:
    """The valid bars, one per (symbol, trade_date).

    Copies are equal, so invalid bars are left out before the de-duplicating shuffle."""
    return distinct_bars(raw.filter(is_valid_bar()))


def valid_bar_rows(raw: DataFrame) -> DataFrame:
    """Valid bars without removing copies, for aggregates that repeats cannot change (max, min,
    distinct counts): saves the de-duplicating shuffle."""
    return raw.filter(is_valid_bar())


def load_quotes(spark: SparkSession, source_folder: str, out_folder: str) -> dict[str, str]:
    """Job: read raw bars with the declared schema, write valid bars partitioned by year and the
    quarantine with its reasons."""
    flagged = persisted(distinct_bars(read_table(spark, source_folder, "daily_quotes"))
                        .withColumn("reason", bar_reject_reason()))
    try:
        loaded = Loaded(
            clean=flagged.filter(F.col("reason").isNull()).drop("reason")
                         .withColumn("year", F.year("trade_date")),
            rejected=flagged.filter(F.col("reason").isNotNull()))
        return write_loaded(loaded, out_folder, "daily_quotes", partition_by=["year"])
    finally:
        flagged.unpersist()
