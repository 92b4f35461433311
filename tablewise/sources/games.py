"""Game scores: copies and re-entries resolved to one row per (player, game_no)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import GAME_SCORES, read_table

COLUMNS = [f.name for f in GAME_SCORES.fields]


def resolve_series(raw: DataFrame) -> DataFrame:
    """Per (player, game_no), the row with the largest score_id, whatever its score.

    Copies share a score_id and are identical, so one aggregation handles both copies and
    re-entries; partial aggregation keeps the shuffle to one row per key and map task. Each
    column is taken by its own max_by over the fixed-width score_id, which keeps the aggregation
    hash-based (a struct-valued max_by would force a sort-based one)."""
    sid = F.col("score_id")
    return (raw.groupBy("player", "game_no")
            .agg(F.max(sid).alias("score_id"), F.max_by("score", sid).alias("score"),
                 F.max_by("played_at", sid).alias("played_at"))
            .select(*COLUMNS))


def load_games(spark: SparkSession, source_folder: str, out_folder: str) -> dict[str, str]:
    """Job: write the resolved series as a table."""
    path = f"{out_folder.rstrip('/')}/game_scores"
    resolve_series(read_table(spark, source_folder, "game_scores")).write.mode("overwrite").parquet(path)
    return {"clean": path}
