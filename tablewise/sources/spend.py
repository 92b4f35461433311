"""Wholesale spend accounts: invalid codes and missing or negative spend quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .loading import Loaded, persisted, write_loaded
from .tables import SPEND_ACCOUNTS, read_table

SPEND = ["fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen"]
COLUMNS = [f.name for f in SPEND_ACCOUNTS.fields]


def account_reject_reason() -> F.Column:
    spend_missing = F.lit(False)
    spend_negative = F.lit(False)
    for c in SPEND:
        spend_missing = spend_missing | F.col(c).isNull()
        spend_negative = spend_negative | (F.col(c) < 0)
    return (F.when(F.col("_versions") > 1, "conflicting rows for account_id")
            .when(F.col("channel").isNull() | ~F.col("channel").isin(1, 2), "invalid channel")
            .when(F.col("region").isNull() | ~F.col("region").isin(1, 2, 3), "invalid region")
            .when(spend_missing, "missing spend")
            .when(spend_negative, "negative spend"))


def flag_accounts(raw: DataFrame) -> DataFrame:
    """Identical rows of one account_id collapse to one; differing rows are all flagged.

    One hash partitioning on account_id serves both the version count and the de-duplication."""
    by_id = Window.partitionBy("account_id")
    first = Window.partitionBy("account_id").orderBy(*COLUMNS)
    whole = F.struct(*COLUMNS)
    return (raw.withColumn("_versions", F.size(F.collect_set(whole).over(by_id)))
            .withColumn("_rn", F.row_number().over(first))
            .filter((F.col("_versions") > 1) | (F.col("_rn") == 1))
            .withColumn("reason", account_reject_reason())
            .drop("_rn", "_versions"))


def split_accounts(raw: DataFrame) -> Loaded:
    flagged = flag_accounts(raw)
    return Loaded(clean=flagged.filter(F.col("reason").isNull()).select(*COLUMNS),
                  rejected=flagged.filter(F.col("reason").isNotNull()))


def valid_accounts(raw: DataFrame) -> DataFrame:
    return split_accounts(raw).clean


def load_accounts(spark: SparkSession, source_folder: str, out_folder: str) -> dict[str, str]:
    flagged = persisted(flag_accounts(read_table(spark, source_folder, "spend_accounts")))
    try:
        loaded = Loaded(clean=flagged.filter(F.col("reason").isNull()).select(*COLUMNS),
                        rejected=flagged.filter(F.col("reason").isNotNull()))
        return write_loaded(loaded, out_folder, "spend_accounts")
    finally:
        flagged.unpersist()
