"""Ad visits: re-sent copies counted once, text tidied, impossible values quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import capitalize_first, strip_to_null
from ..functions.time import utc_date
from .loading import Loaded, persisted, write_loaded
from .tables import AD_VISITS, read_table

COLUMNS = [f.name for f in AD_VISITS.fields]


def visit_reject_reason() -> F.Column:
    age, male, clicked = F.col("age"), F.col("male"), F.col("clicked_on_ad")
    return (F.when(age.isNotNull() & ((age < 10) | (age > 120)), "age out of range")
            .when(male.isNotNull() & ~male.isin(0, 1), "male not 0 or 1")
            .when(clicked.isNull() | ~clicked.isin(0, 1), "clicked_on_ad not 0 or 1"))


def tidy_text(rows: DataFrame) -> DataFrame:
    """Trimmed text (empty -> NULL) and canonical country spelling of the text columns that are there."""
    tidied = {
        "ad_topic_line": strip_to_null("ad_topic_line"),
        "city": strip_to_null("city"),
        "country": capitalize_first(strip_to_null("country")),
    }
    return rows.withColumns({c: text for c, text in tidied.items() if c in rows.columns})


def tidy_visits(raw: DataFrame) -> DataFrame:
    """One row per visit_id with trimmed text and canonical country spelling.

    De-duplicating on the key (rows sharing a visit_id are exact copies) lets Spark prune the
    columns a query does not use before the shuffle; headlines can be thousands of characters."""
    return tidy_text(raw.dropDuplicates(["visit_id"]))


def split_visits(raw: DataFrame) -> Loaded:
    flagged = tidy_visits(raw).withColumn("reason", visit_reject_reason())
    return Loaded(clean=flagged.filter(F.col("reason").isNull()).select(*COLUMNS),
                  rejected=flagged.filter(F.col("reason").isNotNull()))


def clean_visits(raw: DataFrame, *columns: str) -> DataFrame:
    """The valid visits, one per visit_id; invalid ones are left out before the shuffle.

    With ``columns``, only visit_id and these are returned. As copies are equal in every column, distinct
    rows then do: they are hashed, where taking one row per visit_id would sort the text columns."""
    valid = raw.filter(visit_reject_reason().isNull())
    if columns:
        return tidy_text(valid.select("visit_id", *columns).distinct())
    return tidy_visits(valid).select(*COLUMNS)


def load_visits(spark: SparkSession, source_folder: str, out_folder: str) -> dict[str, str]:
    """Job: write clean visits partitioned by UTC date of visit, and the quarantine."""
    flagged = persisted(tidy_visits(read_table(spark, source_folder, "ad_visits"))
                        .withColumn("reason", visit_reject_reason()))
    try:
        loaded = Loaded(
            clean=flagged.filter(F.col("reason").isNull()).select(*COLUMNS)
                         .withColumn("visit_date", utc_date("visited_at")),
            rejected=flagged.filter(F.col("reason").isNotNull()))
        return write_loaded(loaded, out_folder, "ad_visits", partition_by=["visit_date"])
    finally:
        flagged.unpersist()
