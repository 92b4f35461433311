"""Queries for choosing which symbols to hold: a trend rule against plain holding, and symbols that move alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import top_per_group
from ..session import scratch_folder
from ..sources.quotes import valid_bars
from ..sources.tables import read_table
from .quotes import VALID_BARS_SQL, bar_returns

SHORT, LONG = 50, 200
PEERS, SHARED_DAYS = 10, 250


def trend_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What each symbol would have gained if held only while its 50-day mean close lies above its 200-day
    mean, against holding it all the time from its 200th bar on.

    All windows share one partitioning by symbol, whose series spans a fixed calendar. Means are rounded to
    six decimals, so the order in which closes are added up can't decide a comparison."""
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    mean = lambda bars: F.round(F.avg("close").over(by_day.rowsBetween(1 - bars, 0)), 6)
    bars = valid_bars(read_table(spark, folder, "daily_quotes")).select("symbol", "trade_date", "close")
    steps = (bars.select("*", F.row_number().over(by_day).alias("bar"), F.lead("close").over(by_day).alias("next"),
                         (mean(SHORT) > mean(LONG)).alias("held"))
             .filter((F.col("bar") >= LONG) & F.col("next").isNotNull())
             .withColumn("entry", F.col("held") & ~F.lag("held", 1, False).over(by_day)))
    growth = F.product(F.when(F.col("held"), F.col("next") / F.col("close")))
    return steps.groupBy("symbol").agg(
        F.count("*").alias("steps"), F.count_if("held").alias("held_steps"), F.count_if("entry").alias("entries"),
        F.coalesce(growth, F.lit(1.0)).alias("rule_growth"),
        (F.max_by("next", "trade_date") / F.min_by("close", "trade_date")).alias("hold_growth"))


def _correlations(mine: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``mine`` with each of ``other`` over the columns where both have a value
    (NaN where one doesn't vary there), and the number of these columns."""
    a, b = ~np.isnan(mine), ~np.isnan(other)
    x, y, a, b = np.where(a, mine, 0.0), np.where(b, other, 0.0), a.astype(float), b.astype(float)
    n, sum_x, sum_y = a @ b.T, x @ b.T, a @ y.T
    squares_x, squares_y = n * ((x * x) @ b.T), n * (a @ (y * y).T)
    var_x, var_y = squares_x - sum_x ** 2, squares_y - sum_y ** 2
    # What equal values leave over is rounding.
    varies = (var_x > 1e-12 * squares_x) & (var_y > 1e-12 * squares_y)
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(var_x * var_y)
    return np.where(varies, np.clip(found, -1.0, 1.0), np.nan), n


def return_peers(returns: DataFrame, peers: int = PEERS, min_days: int = SHARED_DAYS, block: int = 500) -> DataFrame:
    """For each symbol the ``peers`` others whose returns correlate most with its own, among those that share
    at least ``min_days`` dates with it: (symbol, peer, correlation, shared_days, rank).

    Symbols are dealt into blocks of about ``block``. A task compares two blocks by matrix products and keeps
    each symbol's best there, so every pair is compared once and none is moved. Work grows with the square of
    the number of symbols; memory per task doesn't."""
    day = F.struct(F.unix_date("trade_date").alias("day"), "ret")
    # Written once: counting the symbols and comparing them both start from here.
    path = scratch_folder(returns.sparkSession, "returns")
    returns.filter("ret IS NOT NULL").groupBy("symbol").agg(F.collect_list(day).alias("days")) \
        .select("symbol", "days.day", "days.ret").write.parquet(path)
    series = returns.sparkSession.read.parquet(path)
    blocks = -(-series.count() // block) or 1
    own, partner = F.pmod(F.xxhash64("symbol"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = series.withColumn("own", own.cast("int")).withColumn("partner", partner).select(
        "symbol", "day", "ret", "own", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"))

    def best(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol", ignore_index=True)  # ties go to the first symbol
        days, place = np.unique(np.concatenate(rows["day"].to_numpy()), return_inverse=True)
        table = np.full((len(rows), len(days)), np.nan)
        table[np.repeat(np.arange(len(rows)), rows["day"].str.len()), place] = np.concatenate(rows["ret"].to_numpy())
        names, in_low = rows["symbol"].to_numpy(), (rows["own"] == key[0]).to_numpy()
        sides = [(in_low, in_low)] if key[0] == key[1] else [(in_low, ~in_low), (~in_low, in_low)]
        found = [row for mine, other in sides for row in best_of(table, names, mine, other)]
        return pd.DataFrame(found, columns=["symbol", "peer", "correlation", "shared_days"])

    def best_of(table: np.ndarray, names: np.ndarray, mine: np.ndarray, other: np.ndarray) -> Iterator[tuple]:
        found, shared = _correlations(table[mine], table[other])
        rounded = np.where(shared >= min_days, np.round(found, 6), np.nan)
        theirs = names[other]
        for name, row, days in zip(names[mine], rounded, shared):
            row = np.where(theirs == name, np.nan, row)
            for i in np.argsort(-row, kind="stable")[:peers]:
                if not np.isnan(row[i]):
                    yield name, theirs[i], row[i], int(days[i])

    near = pairs.groupBy("low", "high").applyInPandas(best, "symbol string, peer string, correlation double, shared_days bigint")
    return top_per_group(near, ["symbol"], [F.col("correlation").desc(), F.col("peer").asc()], peers, rank_name="rank")


def symbol_return_peers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols whose daily returns move most like each symbol's own, as stand-ins or to spread risk."""
    bars = valid_bars(read_table(spark, folder, "daily_quotes"))
    return return_peers(bar_returns(bars)).select("symbol", F.col("rank").cast("int").alias("rank"), "peer", "correlation", "shared_days")


# Reference SQL (DuckDB) for the queries above, over a view named daily_quotes.

TREND_RULE_BACKTEST_SQL = f"""
WITH m AS (SELECT symbol, trade_date, close, row_number() OVER d AS bar, lead(close) OVER d AS next,
                  round(avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING), 6)
                  > round(avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 199 PRECEDING), 6) AS held
           FROM ({VALID_BARS_SQL}) b WINDOW d AS (PARTITION BY symbol ORDER BY trade_date)),
     s AS (SELECT *, lag(held, 1, false) OVER (PARTITION BY symbol ORDER BY trade_date) AS before
           FROM m WHERE bar >= 200 AND next IS NOT NULL)
SELECT symbol, count(*) AS steps, count(*) FILTER (WHERE held) AS held_steps,
       count(*) FILTER (WHERE held AND NOT before) AS entries,
       coalesce(product(next / close) FILTER (WHERE held), 1.0) AS rule_growth,
       arg_max(next, trade_date) / arg_min(close, trade_date) AS hold_growth
FROM s GROUP BY symbol
"""

SYMBOL_RETURN_PEERS_SQL = f"""
WITH r AS (SELECT symbol, trade_date,
                  close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1.0 AS ret
           FROM ({VALID_BARS_SQL}) b),
     p AS (SELECT a.symbol, b.symbol AS peer, round(corr(a.ret, b.ret), 6) AS correlation, count(*) AS shared_days
           FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
           WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL GROUP BY 1, 2
           HAVING count(*) >= 250 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)),
     n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS rank FROM p)
SELECT symbol, CAST(rank AS INTEGER) AS rank, peer, correlation, shared_days FROM n WHERE rank <= 10
"""
