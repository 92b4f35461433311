"""Queries over daily price bars.

Most queries start from the valid bars (one per symbol and day). Aggregates that repeated rows
cannot change (maxima, arg-max, distinct counts) skip the de-duplicating shuffle and read the
valid rows directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import safe_corr, share
from ..functions.time import calendar_parts
from ..operators.ordering import global_positions, top_per_group
from ..operators.series import record_breaks, record_flags
from ..operators.summary import vector_summary
from ..sources.quotes import distinct_bars, valid_bar_rows, valid_bars
from ..sources.tables import read_table

BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "adj_close"]
NUMERIC = ["open", "high", "low", "close", "volume", "adj_close"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_quotes")


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return valid_bars(_raw(spark, folder))


def quote_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bars, one per (symbol, trade_date), columns as delivered."""
    return _bars(spark, folder).select(*BAR_COLUMNS)


def quote_yearly_max(spark: SparkSession, folder: str) -> DataFrame:
    """Highest value of each numeric column per symbol and calendar year."""
    rows = valid_bar_rows(_raw(spark, folder))
    return rows.groupBy("symbol", F.year("trade_date").alias("year")).agg(
        *[F.max(c).alias(f"max_{c}") for c in NUMERIC])


def quote_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each numeric column per symbol and month of the year, years pooled."""
    return _bars(spark, folder).groupBy("symbol", F.month("trade_date").alias("month")).agg(
        F.count("*").alias("n_days"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in NUMERIC])


def quote_csv_exploration(spark: SparkSession, folder: str, threshold: float = 480.0) -> DataFrame:
    """Per symbol: threshold matches (close and high both strictly below) and the first one, date
    range, and extremes and mean of the high price."""
    below = (F.col("close") < threshold) & (F.col("high") < threshold)
    below_date = F.when(below, F.col("trade_date"))
    # Fixed-width aggregates only, so the aggregation stays hash-based.
    return _bars(spark, folder).groupBy("symbol").agg(
        F.count("*").alias("n_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_if(below).alias("below_days"),
        F.min(below_date).alias("first_below_date"),
        F.min_by("close", below_date).alias("first_below_close"),
        F.min("high").alias("min_high"),
        F.max("high").alias("max_high"),
        F.avg("high").alias("mean_high"),
        F.min_by("open", "trade_date").alias("first_open"))


def quote_exam_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: volume extremes, closes under 600, highs over 500 and their percentage, and the
    correlation of high price with volume."""
    return (_bars(spark, folder).groupBy("symbol").agg(
        F.count("*").alias("n_days"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
        F.count_if(F.col("close") < 600).alias("close_below_600"),
        F.count_if(F.col("high") > 500).alias("high_above_500"),
        safe_corr("high", "volume").alias("corr_high_volume"))
        .select("symbol", "n_days", "max_volume", "min_volume", "close_below_600",
                "high_above_500",
                (100.0 * share("high_above_500", "n_days")).alias("pct_high_above_500"),
                "corr_high_volume"))


def quote_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample standard deviation, min and max of every numeric column per symbol
    (copies once, invalid bars included), one row per (symbol, column). All columns are profiled
    in one aggregation and then unpivoted."""
    bars = distinct_bars(_raw(spark, folder))
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = bars.groupBy("symbol").agg(*aggs)
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                    F.col(f"{c}__n").alias("n"),
                                    F.col(f"{c}__mean").alias("mean"),
                                    F.col(f"{c}__stddev").alias("stddev"),
                                    F.col(f"{c}__min").alias("min_value"),
                                    F.col(f"{c}__max").alias("max_value")) for c in NUMERIC])
    return wide.select("symbol", F.inline(per_column))


def quote_hv_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per bar: high * volume and high / volume (NULL for zero volume), in double precision."""
    high, volume = F.col("high"), F.col("volume").cast("double")
    return _bars(spark, folder).select(
        "symbol", "trade_date", "high", "volume",
        (high * volume).alias("hv_product"),
        F.try_divide(high, volume).alias("hv_ratio"))


def trade_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trading dates with calendar parts and the number of symbols that traded."""
    days = _raw(spark, folder).groupBy("trade_date").agg(
        F.count_distinct("symbol").alias("symbols"))
    parts = calendar_parts("trade_date")
    return days.select("trade_date", *[v.alias(k) for k, v in parts.items()], "symbols")


def quote_record_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """How often each symbol's close sets a new record high or low over its history.

    Windows run per (symbol, year) with earlier years' extremes joined in, so no task holds a
    whole long series."""
    return record_breaks(_bars(spark, folder), value="close", order="trade_date", by=["symbol"],
                         bucket=F.year("trade_date").cast("bigint"), count_name="n_days") \
        .select("symbol", "n_days", "new_highs", "new_lows")


def quote_peak_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the day with the highest high (ties to the earliest day) and that bar.

    A top-1 per symbol: Spark limits each map task to its best row per symbol before the
    shuffle. Repeated deliveries of a bar are identical, so either copy is the answer."""
    best = top_per_group(valid_bar_rows(_raw(spark, folder)), ["symbol"],
                         [F.col("high").desc(), F.col("trade_date").asc()], 1)
    return best.select("symbol", F.col("trade_date").alias("peak_date"),
                       F.col("high").alias("peak_high"), "open", "close", "volume")


def quote_latest_bars(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent bars of every symbol, numbered by recency."""
    ranked = top_per_group(_bars(spark, folder), ["symbol"], [F.col("trade_date").desc()], n,
                           rank_name="recency")
    return ranked.select("symbol", "trade_date", "recency", "open", "high", "low", "close",
                         "volume", "adj_close")


def sorted_export_order() -> list[F.Column]:
    return [F.col("high").asc(), F.col("symbol").asc(), F.col("trade_date").asc()]


def quote_sorted_positions(spark: SparkSession, folder: str) -> DataFrame:
    """All valid bars in one global order (high, symbol, trade_date) with 1-based positions; the
    partitions of the result are that order, so writing it gives ordered files."""
    bars = _bars(spark, folder).select("symbol", "trade_date", "high")
    return global_positions(spark, bars, sorted_export_order())


def quote_sorted_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Ordered bars with positions; with ``out_path``, also written there so that files in name
    order and rows in file order give the global order."""
    positioned = quote_sorted_positions(spark, folder)
    if out_path is not None:
        positioned.write.mode("overwrite").parquet(out_path)
    return positioned


def volume_weighted_close(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted mean and weighted (reliability) variance of the close per symbol, in one
    numerically stable aggregation (see ``operators.summary``); NULL variance for one bar."""
    bars = _bars(spark, folder).filter(F.col("volume") > 0)
    summary = vector_summary(bars, ["close"], weight="volume", by=["symbol"])
    return summary.select("symbol", F.col("n").alias("bars"),
                          F.col("weight_sum").cast("bigint").alias("total_volume"),
                          F.col("mean").alias("vw_mean_close"),
                          F.col("variance").alias("vw_var_close"))


def symbol_year_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and year: open and close of the year, range, mean close, record breaks of the
    close restarting each year, and the high-volume correlation, in one aggregation."""
    bars = _bars(spark, folder).withColumn("year", F.year("trade_date"))
    flagged = record_flags(bars, value="close", order="trade_date", by=["symbol", "year"])
    return flagged.groupBy("symbol", "year").agg(
        F.count("*").alias("n_days"),
        F.min_by("open", "trade_date").alias("first_open"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.avg("close").alias("mean_close"),
        F.count_if("new_high").alias("new_highs"),
        F.count_if("new_low").alias("new_lows"),
        safe_corr("high", "volume").alias("corr_high_volume"))


def quote_return_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily close-to-close returns per symbol: count, mean, sample volatility, and the best and
    worst day (ties to the earliest).

    A return compares a bar's close with the symbol's previous bar, whatever the gap in days.
    Each symbol's series spans a fixed calendar (the table grows by adding symbols), so one
    window per symbol stays bounded; the per-symbol aggregation then runs on that partitioning."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    returns = (_bars(spark, folder)
               .withColumn("ret", F.col("close") / F.lag("close").over(w) - 1.0)
               .filter(F.col("ret").isNotNull()))
    day = -F.unix_date("trade_date")
    return returns.groupBy("symbol").agg(
        F.count("*").alias("n_returns"),
        F.avg("ret").alias("mean_return"),
        F.stddev_samp("ret").alias("volatility"),
        F.max("ret").alias("best_return"),
        F.max_by("trade_date", F.struct("ret", day)).alias("best_day"),
        F.min("ret").alias("worst_return"),
        F.min_by("trade_date", F.struct("ret", -day)).alias("worst_day"))


def quote_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's deepest fall of the close from an earlier peak, and the first bar that made up for it.

    Equal falls go to the earliest trough, equal peaks to the earliest bar. All steps share one
    partitioning by symbol; a symbol's series spans a fixed calendar, so its window stays bounded."""
    so_far = Window.partitionBy("symbol").orderBy("trade_date")
    bars = _bars(spark, folder).select("symbol", "trade_date", "close").withColumn(
        "peak", F.max(F.struct("close", (-F.unix_date("trade_date")).alias("day"))).over(so_far))
    fall = F.struct((F.col("close") / F.col("peak.close") - 1.0).alias("drawdown"), "trade_date", "close", "peak")
    worst = bars.withColumn("worst", F.min(fall).over(Window.partitionBy("symbol")))
    made_up = (F.col("trade_date") > F.col("worst.trade_date")) & (F.col("close") >= F.col("worst.peak.close"))
    found = worst.groupBy("symbol").agg(F.first("worst").alias("worst"),
                                        F.min(F.when(made_up, F.col("trade_date"))).alias("recovered"))
    fell = lambda value: F.when(F.col("worst.drawdown") < 0, value)
    return found.select(
        "symbol", F.col("worst.drawdown").alias("max_drawdown"),
        fell(F.date_from_unix_date(-F.col("worst.peak.day"))).alias("peak_date"),
        fell(F.col("worst.peak.close")).alias("peak_close"),
        fell(F.col("worst.trade_date")).alias("trough_date"),
        fell(F.col("worst.close")).alias("trough_close"), fell(F.col("recovered")).alias("recovered_date"))


def bar_returns(bars: DataFrame) -> DataFrame:
    """(symbol, trade_date, ret): change of the close since the symbol's previous bar, NULL for its first."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return bars.select("symbol", "trade_date", (F.col("close") / F.lag("close").over(w) - 1.0).alias("ret"))


def market_returns(returns: DataFrame) -> DataFrame:
    """(trade_date, market): mean return of all symbols on each date, every symbol weighing the same."""
    return returns.filter("ret IS NOT NULL").groupBy("trade_date").agg(F.avg("ret").alias("market"))


def market_return_beta(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """How strongly each symbol moves with the market: slope and correlation of its daily returns on the
    market's. With ``out_path``, the market's returns are also written there as a table."""
    returns = bar_returns(_bars(spark, folder))
    market = market_returns(returns)
    if out_path is not None:
        market.write.mode("overwrite").parquet(out_path)
        market = spark.read.parquet(out_path)
    both = returns.join(market, "trade_date", "left").withColumn("market", F.when(F.col("ret").isNotNull(), F.col("market")))
    varies = lambda c: F.min(c) < F.max(c)
    return both.groupBy("symbol").agg(
        F.count("ret").alias("returns"),
        F.when(varies("market"), F.try_divide(F.covar_pop("ret", "market"), F.var_pop("market"))).alias("beta"),
        F.when(varies("market") & varies("ret"), F.corr("ret", "market")).alias("market_corr"))


# Reference SQL (DuckDB) for the queries above, over a view named daily_quotes.

VALID_BARS_SQL = """
SELECT DISTINCT symbol, trade_date, open, high, low, close, volume, adj_close
FROM daily_quotes
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND open > 0 AND high > 0 AND low > 0 AND close > 0
  AND low <= open AND low <= close AND high >= open AND high >= close
  AND volume IS NOT NULL AND volume >= 0
"""

QUOTE_FILE_LOAD_SQL = VALID_BARS_SQL

QUOTE_YEARLY_MAX_SQL = f"""
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year,
       max(open) AS max_open, max(high) AS max_high, max(low) AS max_low, max(close) AS max_close,
       max(volume) AS max_volume, max(adj_close) AS max_adj_close
FROM ({VALID_BARS_SQL}) b GROUP BY 1, 2
"""

QUOTE_MONTHLY_MEAN_SQL = f"""
SELECT symbol, CAST(month(trade_date) AS INTEGER) AS month, count(*) AS n_days,
       avg(open) AS avg_open, avg(high) AS avg_high, avg(low) AS avg_low, avg(close) AS avg_close,
       avg(CAST(volume AS DOUBLE)) AS avg_volume, avg(adj_close) AS avg_adj_close
FROM ({VALID_BARS_SQL}) b GROUP BY 1, 2
"""

QUOTE_CSV_EXPLORATION_SQL = f"""
SELECT symbol, count(*) AS n_days, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) FILTER (WHERE close < 480 AND high < 480) AS below_days,
       min(trade_date) FILTER (WHERE close < 480 AND high < 480) AS first_below_date,
       arg_min(close, trade_date) FILTER (WHERE close < 480 AND high < 480) AS first_below_close,
       min(high) AS min_high, max(high) AS max_high, avg(high) AS mean_high,
       arg_min(open, trade_date) AS first_open
FROM ({VALID_BARS_SQL}) b GROUP BY 1
"""

QUOTE_EXAM_SUMMARY_SQL = f"""
SELECT symbol, count(*) AS n_days, max(volume) AS max_volume, min(volume) AS min_volume,
       count(*) FILTER (WHERE close < 600) AS close_below_600,
       count(*) FILTER (WHERE high > 500) AS high_above_500,
       100.0 * count(*) FILTER (WHERE high > 500) / count(*) AS pct_high_above_500,
       CASE WHEN count(*) >= 2 AND stddev_pop(high) > 0 AND stddev_pop(CAST(volume AS DOUBLE)) > 0
            THEN covar_pop(high, CAST(volume AS DOUBLE))
                 / (stddev_pop(high) * stddev_pop(CAST(volume AS DOUBLE))) END AS corr_high_volume
FROM ({VALID_BARS_SQL}) b GROUP BY 1
"""

QUOTE_DESCRIBE_SQL = " UNION ALL ".join(
    f"""
SELECT symbol, '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min_value,
       CAST(max({c}) AS DOUBLE) AS max_value
FROM (SELECT DISTINCT * FROM daily_quotes) q GROUP BY symbol"""
    for c in NUMERIC)

QUOTE_HV_COLUMNS_SQL = f"""
SELECT symbol, trade_date, high, volume, high * CAST(volume AS DOUBLE) AS hv_product,
       CASE WHEN volume <> 0 THEN high / CAST(volume AS DOUBLE) END AS hv_ratio
FROM ({VALID_BARS_SQL}) b
"""

TRADE_CALENDAR_SQL = """
SELECT trade_date, CAST(dayofweek(trade_date) + 1 AS INTEGER) AS day_of_week,
       CAST(dayofmonth(trade_date) AS INTEGER) AS day_of_month,
       CAST(dayofyear(trade_date) AS INTEGER) AS day_of_year,
       CAST(weekofyear(trade_date) AS INTEGER) AS iso_week, last_day(trade_date) AS month_end,
       CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
       count(DISTINCT symbol) AS symbols
FROM daily_quotes GROUP BY trade_date
"""

# Record breaks in SQL: a value is a new high when it exceeds the maximum of all earlier values.
QUOTE_RECORD_BREAKS_SQL = f"""
SELECT symbol, count(*) AS n_days,
       count(*) FILTER (WHERE close > prev_max) AS new_highs,
       count(*) FILTER (WHERE close < prev_min) AS new_lows
FROM (SELECT symbol, close,
             max(close) OVER (PARTITION BY symbol ORDER BY trade_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
             min(close) OVER (PARTITION BY symbol ORDER BY trade_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
      FROM ({VALID_BARS_SQL}) b) t
GROUP BY symbol
"""

QUOTE_PEAK_DAY_SQL = f"""
SELECT symbol, trade_date AS peak_date, high AS peak_high, open, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY high DESC, trade_date) AS rn
      FROM ({VALID_BARS_SQL}) b) t
WHERE rn = 1
"""

QUOTE_LATEST_BARS_SQL = f"""
SELECT symbol, trade_date, CAST(recency AS INTEGER) AS recency, open, high, low, close, volume,
       adj_close
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS recency
      FROM ({VALID_BARS_SQL}) b) t
WHERE recency <= 5
"""

QUOTE_SORTED_EXPORT_SQL = f"""
SELECT symbol, trade_date, high,
       row_number() OVER (ORDER BY high, symbol, trade_date) AS position
FROM ({VALID_BARS_SQL}) b
"""

VOLUME_WEIGHTED_CLOSE_SQL = f"""
WITH b AS (SELECT * FROM ({VALID_BARS_SQL}) v WHERE volume > 0),
     m AS (SELECT symbol, count(*) AS bars, sum(volume) AS total_volume,
                  sum(CAST(volume AS DOUBLE) * close) / sum(CAST(volume AS DOUBLE)) AS vw_mean_close,
                  sum(CAST(volume AS DOUBLE)) AS w1, sum(CAST(volume AS DOUBLE) * volume) AS w2
           FROM b GROUP BY symbol)
SELECT m.symbol, m.bars, CAST(m.total_volume AS BIGINT) AS total_volume, m.vw_mean_close,
       CASE WHEN m.bars > 1 THEN sum(b.volume * (b.close - m.vw_mean_close) * (b.close - m.vw_mean_close))
                                 / (m.w1 - m.w2 / m.w1) END AS vw_var_close
FROM m JOIN b ON b.symbol = m.symbol
GROUP BY m.symbol, m.bars, m.total_volume, m.vw_mean_close, m.w1, m.w2
"""

SYMBOL_YEAR_DASHBOARD_SQL = f"""
SELECT symbol, CAST(year AS INTEGER) AS year, count(*) AS n_days,
       arg_min(open, trade_date) AS first_open, arg_max(close, trade_date) AS last_close,
       max(high) AS max_high, min(low) AS min_low, avg(close) AS mean_close,
       count(*) FILTER (WHERE close > prev_max) AS new_highs,
       count(*) FILTER (WHERE close < prev_min) AS new_lows,
       CASE WHEN count(*) >= 2 AND stddev_pop(high) > 0 AND stddev_pop(CAST(volume AS DOUBLE)) > 0
            THEN covar_pop(high, CAST(volume AS DOUBLE))
                 / (stddev_pop(high) * stddev_pop(CAST(volume AS DOUBLE))) END AS corr_high_volume
FROM (SELECT *, year(trade_date) AS year,
             max(close) OVER (PARTITION BY symbol, year(trade_date) ORDER BY trade_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
             min(close) OVER (PARTITION BY symbol, year(trade_date) ORDER BY trade_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
      FROM ({VALID_BARS_SQL}) b) t
GROUP BY symbol, year
"""

QUOTE_RETURN_PROFILE_SQL = f"""
SELECT symbol, count(*) AS n_returns, avg(ret) AS mean_return, stddev_samp(ret) AS volatility,
       max(ret) AS best_return, arg_max(trade_date, (ret, -epoch(trade_date))) AS best_day,
       min(ret) AS worst_return, arg_min(trade_date, (ret, epoch(trade_date))) AS worst_day
FROM (SELECT symbol, trade_date,
             close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1.0 AS ret
      FROM ({VALID_BARS_SQL}) b) r
WHERE ret IS NOT NULL
GROUP BY symbol
"""

QUOTE_DRAWDOWNS_SQL = f"""
WITH b AS ({VALID_BARS_SQL}),
     p AS (SELECT symbol, trade_date, close,
                  max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM b),
     t AS (SELECT *, close / peak - 1.0 AS fall,
                  row_number() OVER (PARTITION BY symbol ORDER BY close / peak - 1.0, trade_date) AS rn FROM p)
SELECT symbol, fall AS max_drawdown,
       CASE WHEN fall < 0 THEN (SELECT min(trade_date) FROM b WHERE b.symbol = t.symbol AND b.close = t.peak) END AS peak_date,
       CASE WHEN fall < 0 THEN peak END AS peak_close,
       CASE WHEN fall < 0 THEN trade_date END AS trough_date,
       CASE WHEN fall < 0 THEN close END AS trough_close,
       CASE WHEN fall < 0 THEN (SELECT min(trade_date) FROM b WHERE b.symbol = t.symbol
                                AND b.trade_date > t.trade_date AND b.close >= t.peak) END AS recovered_date
FROM t WHERE rn = 1
"""

MARKET_RETURN_BETA_SQL = f"""
WITH r AS (SELECT symbol, trade_date,
                  close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1.0 AS ret
           FROM ({VALID_BARS_SQL}) b),
     m AS (SELECT trade_date, avg(ret) AS market FROM r WHERE ret IS NOT NULL GROUP BY 1)
SELECT symbol, count(ret) AS returns,
       CASE WHEN min(market) < max(market) THEN covar_pop(ret, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(ret) < max(ret) THEN corr(ret, market) END AS market_corr
FROM (SELECT r.symbol, r.ret, CASE WHEN r.ret IS NOT NULL THEN m.market END AS market
      FROM r LEFT JOIN m USING (trade_date)) j
GROUP BY symbol
"""
