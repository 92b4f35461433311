"""Queries over game scores (resolved series: one row per player and game number)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import share
from ..functions.time import utc_date
from ..operators.series import DEFAULT_BUCKET_WIDTH, gap_runs, order_bucket, record_breaks
from ..sources.games import COLUMNS, resolve_series
from ..sources.tables import read_table


def series(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_series(read_table(spark, folder, "game_scores"))


def game_score_load(spark: SparkSession, folder: str) -> DataFrame:
    return series(spark, folder).select(*COLUMNS)


def score_record_breaks(spark: SparkSession, folder: str,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per player: scored games and how often a score set a new personal high or low, walking
    games in game_no order. Long series are cut into game-number buckets of ``bucket_width``."""
    return record_breaks(series(spark, folder), value="score", order="game_no", by=["player"],
                         bucket=order_bucket("game_no", bucket_width), count_name="games")


def player_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per player: scores in game order, sorted distinct scores, best, worst, first and last game."""
    pairs = F.collect_list(F.when(F.col("score").isNotNull(), F.struct("game_no", "score")))
    return (series(spark, folder).groupBy("player").agg(
        F.count("*").alias("games"), pairs.alias("_pairs"), F.collect_set("score").alias("_set"),
        F.max("score").alias("best"), F.min("score").alias("worst"),
        F.min("game_no").alias("first_game"), F.max("game_no").alias("last_game"))
        .select("player", "games",
                F.transform(F.array_sort("_pairs"), lambda p: p["score"]).alias("scores"),
                F.array_sort("_set").alias("distinct_scores"),
                "best", "worst", "first_game", "last_game"))


def player_game_gaps(spark: SparkSession, folder: str,
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Runs of missing game numbers inside each player's series."""
    return gap_runs(series(spark, folder), order="game_no", by=["player"], bucket_width=bucket_width)


def top_players(spark: SparkSession, folder: str, n: int = 100, min_games: int = 20,
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The ``n`` players with the best mean score among those with at least ``min_games`` scored
    games, with their record breaks.

    The ranking is a top-n (no full sort); record breaks are then computed only for the kept
    players, whose list is bounded by ``n`` and broadcast to filter the series."""
    scored = series(spark, folder).filter(F.col("score").isNotNull())
    stats = (scored.groupBy("player").agg(
        F.count("*").alias("games"), F.avg("score").alias("mean_score"), F.max("score").alias("best"))
        .filter(F.col("games") >= min_games))
    ranked = (stats.orderBy(F.col("mean_score").desc(), F.col("player").asc()).limit(n)
              .withColumn("place", F.row_number().over(
                  Window.orderBy(F.col("mean_score").desc(), F.col("player").asc()))))
    kept = F.broadcast(ranked.select("player"))
    breaks = record_breaks(scored.join(kept, "player", "left_semi"), value="score",
                           order="game_no", by=["player"],
                           bucket=order_bucket("game_no", bucket_width), count_name="_games")
    return (ranked.join(breaks, "player", "left")
            .select(F.col("place").cast("int").alias("place"), "player", "games", "mean_score",
                    "best", "new_highs", "new_lows"))


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Players grouped by the month of their first game, and how many of each group play in every month from
    then to the latest of all games, months without players included.

    Games are counted by player and month first, so a player with millions of games is a few rows from then on."""
    month = F.trunc(utc_date("played_at"), "month").alias("active_month")
    monthly = series(spark, folder).groupBy("player", month).agg(F.count("*").alias("games"))
    cohort = F.min("active_month").over(Window.partitionBy("player"))
    active = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "active_month").agg(
        F.count("*").alias("active_players"), F.sum("games").alias("games"))
    # From here on there is one row per pair of months.
    latest = F.max("active_month").over(Window.partitionBy())
    months = F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)"))
    grid = (active.withColumn("latest", latest).filter("cohort_month = active_month")
            .select("cohort_month", F.col("active_players").alias("cohort_players"), months.alias("active_month")))
    return grid.join(active, ["cohort_month", "active_month"], "left").select(
        "cohort_month", "active_month",
        F.months_between("active_month", "cohort_month").cast("int").alias("months_since"), "cohort_players",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("active_players", "games")],
        share(F.coalesce("active_players", F.lit(0)), "cohort_players").alias("retained"))


# Reference SQL (DuckDB) for the queries above, over a view named game_scores.

RESOLVED_SERIES_SQL = """
SELECT score_id, player, game_no, score, played_at
FROM (SELECT *, row_number() OVER (PARTITION BY player, game_no ORDER BY score_id DESC) AS rn
      FROM game_scores) t
WHERE rn = 1
"""

GAME_SCORE_LOAD_SQL = RESOLVED_SERIES_SQL

_BREAKS_SQL = f"""
SELECT player, count(*) AS games,
       count(*) FILTER (WHERE score > prev_max) AS new_highs,
       count(*) FILTER (WHERE score < prev_min) AS new_lows
FROM (SELECT player, score,
             max(score) OVER (PARTITION BY player ORDER BY game_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
             min(score) OVER (PARTITION BY player ORDER BY game_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
      FROM ({RESOLVED_SERIES_SQL}) r WHERE score IS NOT NULL) t
GROUP BY player
"""

SCORE_RECORD_BREAKS_SQL = _BREAKS_SQL

PLAYER_SCORE_PROFILE_SQL = f"""
SELECT player, count(*) AS games,
       coalesce(list(score ORDER BY game_no) FILTER (WHERE score IS NOT NULL), []) AS scores,
       coalesce(list(DISTINCT score ORDER BY score) FILTER (WHERE score IS NOT NULL), [])
         AS distinct_scores,
       max(score) AS best, min(score) AS worst, min(game_no) AS first_game, max(game_no) AS last_game
FROM ({RESOLVED_SERIES_SQL}) r GROUP BY player
"""

PLAYER_GAME_GAPS_SQL = f"""
SELECT player, game_no + 1 AS gap_start, nxt - 1 AS gap_end, nxt - game_no - 1 AS missing
FROM (SELECT player, game_no, lead(game_no) OVER (PARTITION BY player ORDER BY game_no) AS nxt
      FROM ({RESOLVED_SERIES_SQL}) r) t
WHERE nxt - game_no > 1
"""

TOP_PLAYERS_SQL = f"""
WITH s AS (SELECT player, count(*) AS games, avg(score) AS mean_score, max(score) AS best
           FROM ({RESOLVED_SERIES_SQL}) r WHERE score IS NOT NULL GROUP BY player
           HAVING count(*) >= 20),
     k AS (SELECT *, row_number() OVER (ORDER BY mean_score DESC, player) AS place FROM s)
SELECT CAST(k.place AS INTEGER) AS place, k.player, k.games, k.mean_score, k.best,
       b.new_highs, b.new_lows
FROM k JOIN ({_BREAKS_SQL}) b USING (player)
WHERE k.place <= 100
"""

PLAYER_RETENTION_SQL = f"""
WITH g AS (SELECT player, CAST(date_trunc('month', timezone('UTC', played_at)) AS DATE) AS m FROM ({GAME_SCORE_LOAD_SQL}) s),
     c AS (SELECT player, min(m) AS cohort FROM g GROUP BY 1),
     n AS (SELECT cohort, count(*) AS players FROM c GROUP BY 1),
     a AS (SELECT cohort, m, count(DISTINCT player) AS players, count(*) AS games FROM g JOIN c USING (player) GROUP BY 1, 2),
     t AS (SELECT cohort, players, CAST(unnest(generate_series(cohort, (SELECT max(m) FROM g), INTERVAL 1 MONTH)) AS DATE) AS m FROM n)
SELECT t.cohort AS cohort_month, t.m AS active_month, CAST(date_diff('month', t.cohort, t.m) AS INTEGER) AS months_since,
       t.players AS cohort_players, coalesce(a.players, 0) AS active_players, coalesce(a.games, 0) AS games,
       coalesce(a.players, 0) / t.players AS retained
FROM t LEFT JOIN a ON a.cohort = t.cohort AND a.m = t.m
"""
