"""Staff sales: tickers and seller names normalised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_to_null, strip_ws
from .tables import read_table


def normalise_sales(raw: DataFrame) -> DataFrame:
    """Ticker trimmed and upper-cased, seller trimmed (empty -> NULL, case kept), amount unchanged.

    sale_id is unique in the source, so identical repeats cannot occur and no shuffle is needed."""
    return raw.select(
        "sale_id",
        F.upper(strip_ws("company")).alias("company"),
        strip_to_null("person").alias("person"),
        "amount",
    )


def load_sales(spark: SparkSession, source_folder: str, out_folder: str) -> dict[str, str]:
    """Job: write normalised sales as a table."""
    path = f"{out_folder.rstrip('/')}/staff_sales"
    normalise_sales(read_table(spark, source_folder, "staff_sales")).write.mode("overwrite").parquet(path)
    return {"clean": path}
