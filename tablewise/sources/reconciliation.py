"""Accounts for every delivered row of a load: accepted, repeated copy, set aside or rejected."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .libsvm import flag_lines
from .quotes import bar_reject_reason, distinct_bars
from .sales import normalise_sales
from .spend import flag_accounts
from .tables import read_table
from .visits import tidy_visits, visit_reject_reason

ACCEPTED, SET_ASIDE, REJECTED = "accepted", "set_aside", "rejected"


def _checked(reason) -> F.Column:
    return F.when(reason.isNull(), ACCEPTED).otherwise(REJECTED)


def score_records(raw: DataFrame) -> DataFrame:
    """Game scores without copies; re-entered games set their earlier scores aside."""
    latest = F.max("score_id").over(Window.partitionBy("player", "game_no"))
    distinct = raw.select("score_id", "player", "game_no").dropDuplicates(["score_id"])
    return distinct.select(F.when(F.col("score_id") == latest, ACCEPTED).otherwise(SET_ASIDE).alias("outcome"))


def line_records(raw: DataFrame) -> DataFrame:
    """Feature lines; blank ones and comments are set aside."""
    return flag_lines(raw).select(F.when(F.col("skipped"), SET_ASIDE).when(F.col("ok"), ACCEPTED).otherwise(REJECTED).alias("outcome"))


#: For each source table, the records that are left of its rows without copies, as its load takes them,
#: with the ``outcome`` of each.
LOADS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_quotes": lambda raw: distinct_bars(raw).select(_checked(bar_reject_reason()).alias("outcome")),
    "ad_visits": lambda raw: tidy_visits(raw).select(_checked(visit_reject_reason()).alias("outcome")),
    "staff_sales": lambda raw: normalise_sales(raw).select(F.lit(ACCEPTED).alias("outcome")),
    "spend_accounts": lambda raw: flag_accounts(raw).select(_checked(F.col("reason")).alias("outcome")),
    "feature_lines": line_records,
    "game_scores": score_records,
}
#: Tables whose rows can be delivered twice; elsewhere, rows that go missing are no copies but an error.
WITH_COPIES = {"daily_quotes", "ad_visits", "game_scores"}


def reconcile(raw: DataFrame, table: str) -> tuple[str, int, int, int, int, int]:
    """(table, delivered, copies, set aside, rejected, accepted) of one load.

    The load's own steps run once over the rows. The number of rows as stored comes from the files' footers,
    so that rows which a step loses show up."""
    found = {r["outcome"]: r["count"] for r in LOADS[table](raw).groupBy("outcome").count().collect()}
    delivered = raw.count()
    copies = delivered - sum(found.values()) if table in WITH_COPIES else 0
    return table, delivered, copies, found.get(SET_ASIDE, 0), found.get(REJECTED, 0), found.get(ACCEPTED, 0)


def reconcile_loads(spark: SparkSession, source_folder: str) -> DataFrame:
    """One row of counts per source table. Tables whose counts don't add up are reported as a warning."""
    rows = [reconcile(read_table(spark, source_folder, table), table) for table in LOADS]
    for table, delivered, *parts in rows:
        if delivered != sum(parts):
            logging.getLogger(__name__).warning("%s: %d rows were delivered, but %d are accounted for", table, delivered, sum(parts))
    return spark.createDataFrame(rows, "table_name string, delivered bigint, copies bigint, set_aside bigint, rejected bigint, accepted bigint")
