"""The streaming jobs. Each ``start_*`` function starts a query over Parquet files arriving in
``source``, keeping state in ``checkpoint`` and writing a changelog to ``sink``; ``available_now``
processes what has arrived and stops (a scheduled run), otherwise it keeps running. By default a
micro-batch takes every file that has arrived; ``files_per_batch`` caps it."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import classify
from ..operators.series import DEFAULT_BUCKET_WIDTH, order_bucket, record_flags
from ..sources.games import resolve_series
from ..sources.quotes import is_valid_bar
from ..sources.sales import normalise_sales
from ..sources.tables import AD_VISITS, DAILY_QUOTES, GAME_SCORES, STAFF_SALES
from ..sources.visits import COLUMNS as VISIT_COLUMNS
from ..sources.visits import tidy_text, visit_reject_reason
from .changelog import changelog_writer, parquet_arrivals

# Visits arrive up to ten days after they happen, and a delivery covers up to a month. Its files may
# be read in several micro-batches in any order, so the watermark trails the latest event time by
# both: the first file's latest visit must not shut out the last file's earliest.
VISIT_LATENESS = "41 days"


def _start(df: DataFrame, name: str, sink: str, checkpoint: str, available_now: bool,
           output_mode: str = "update", prepare=None, keys: list[str] | None = None) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(sink, prepare, keys)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_quote_yearly_max(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Yearly maxima per symbol over valid bars. State: one row per (symbol, year); repeated
    deliveries cannot change a maximum, so they need no de-duplication."""
    bars = parquet_arrivals(spark, source, DAILY_QUOTES, files_per_batch).filter(is_valid_bar())
    maxima = bars.groupBy("symbol", F.year("trade_date").alias("year")).agg(
        F.max("high").alias("max_high"), F.max("close").alias("max_close"),
        F.max("volume").alias("max_volume"))
    return _start(maxima, "quote_yearly_max", sink, checkpoint, available_now, keys=["symbol", "year"])


def start_company_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Running sale counts, totals and latest sale id per normalised company."""
    sales = normalise_sales(parquet_arrivals(spark, source, STAFF_SALES, files_per_batch))
    totals = sales.groupBy("company").agg(
        F.count("*").alias("n_rows"), F.coalesce(F.sum("amount"), F.lit(0)).alias("sum_amount"),
        F.max("sale_id").alias("max_sale_id"))
    return _start(totals, "company_totals", sink, checkpoint, available_now, keys=["company"])


def clean_visit_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                       lateness: str = VISIT_LATENESS) -> DataFrame:
    """Arriving visits cleaned as in the batch load, each visit_id once (copies are dropped while
    the watermark still covers them; a copy older than the watermark is itself too late)."""
    raw = parquet_arrivals(spark, source, AD_VISITS, files_per_batch)
    return (tidy_text(raw).filter(visit_reject_reason().isNull())
            .withWatermark("visited_at", lateness)
            .dropDuplicatesWithinWatermark(["visit_id"])
            .select(*VISIT_COLUMNS))


def start_hourly_clicks(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None,
                        lateness: str = VISIT_LATENESS) -> StreamingQuery:
    """Visits and clicks per event-time hour; late rows within ``lateness`` update their hour."""
    visits = clean_visit_stream(spark, source, files_per_batch, lateness)
    hourly = (visits.groupBy(F.window("visited_at", "1 hour").alias("w"))
              .agg(F.count("*").alias("visits"),
                   F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"))
              .select(F.col("w.start").alias("window_start"), "visits", "clicks"))
    return _start(hourly, "hourly_clicks", sink, checkpoint, available_now, keys=["window_start"])


def start_click_scoring(spark: SparkSession, source: str, model_path: str, sink: str,
                        checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None,
                        lateness: str = VISIT_LATENESS) -> StreamingQuery:
    """Score each arriving clean visit with complete features once with the saved click model.

    The model and its feature order are loaded once when the job starts and stay fixed for the
    run."""
    from ..plans.clicks import load_click_model
    from ..plans.visits import feature_columns

    model, feature_order = load_click_model(spark, model_path)
    visits = clean_visit_stream(spark, source, files_per_batch, lateness)
    features, complete = feature_columns(feature_order)
    vectors = visits.filter(complete).select("visit_id", array_to_vector(features).alias("features"))
    scored = model.transform(vectors).select(
        "visit_id", classify.positive_probability().alias("probability"), "prediction")
    return _start(scored, "click_scoring", sink, checkpoint, available_now, output_mode="append")


def start_score_record_breaks(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              available_now: bool = True, files_per_batch: int | None = None,
                              bucket_width: int = DEFAULT_BUCKET_WIDTH) -> StreamingQuery:
    """Per-player record breaks while scores arrive out of game order.

    A late game changes the counts of every later game of its player, so the job keeps, beside
    the streaming checkpoint, every received row (``<checkpoint>/series``) and a summary per
    (player, game-number bucket): games, highs, lows and the bucket's extremes
    (``<checkpoint>/buckets``). A micro-batch recomputes a touched player only from the first
    bucket it touched, seeded with the extremes of the earlier buckets, so appending to a long
    series costs one bucket, not the whole series. Copies and re-entries resolve as in the
    batch load. Each batch writes to folders named by its id, overwritten if it is retried, and
    reads only folders of earlier batches plus its own.
    """
    base = checkpoint.rstrip("/")
    series_path, buckets_path = f"{base}/series", f"{base}/buckets"
    logged = T.StructType(GAME_SCORES.fields + [T.StructField("batch_id", T.LongType()),
                                                T.StructField("shard", T.IntegerType())])
    bucket = order_bucket("game_no", bucket_width)
    shard = F.pmod(F.xxhash64("player"), F.lit(HISTORY_SHARDS)).cast("int")

    def recompute(batch: DataFrame, batch_id: int) -> DataFrame:
        # Received rows are kept by batch and player shard. The shards a batch touched (at most
        # HISTORY_SHARDS numbers) prune the history read to the files of those shards.
        # One file per shard and batch: the micro-batch is grouped by shard before writing.
        (batch.withColumn("shard", shard).repartition("shard").write.mode("overwrite")
         .partitionBy("shard").parquet(f"{series_path}/batch_id={batch_id}"))
        arrived = spark.read.parquet(f"{series_path}/batch_id={batch_id}")
        touched_shards = [r[0] for r in arrived.select("shard").distinct().collect()]
        starts = arrived.groupBy("player").agg(F.min(bucket).alias("_from"))
        received = (spark.read.schema(logged).parquet(series_path)
                    .filter(F.col("shard").isin(touched_shards) & (F.col("batch_id") <= batch_id))
                    .drop("batch_id", "shard"))
        affected = (received.join(starts, "player", "inner")
                    .filter(bucket >= F.col("_from")).drop("_from"))
        earlier = (stored_buckets(spark, buckets_path, batch_id).join(starts, "player", "inner")
                   .filter(F.col("bucket") < F.col("_from")).drop("_from"))
        prior = earlier.groupBy("player").agg(F.max("bmax").alias("prior_max"),
                                              F.min("bmin").alias("prior_min"))
        flags = record_flags(resolve_series(affected), value="score", order="game_no",
                             by=["player"], bucket=bucket, prior=prior)
        redone = flags.groupBy("player", bucket.alias("bucket")).agg(
            F.count("*").alias("games"), F.count_if("new_high").alias("new_highs"),
            F.count_if("new_low").alias("new_lows"), F.max("score").alias("bmax"),
            F.min("score").alias("bmin"))
        # The full bucket set of every touched player replaces its stored one.
        folder = f"{buckets_path}/batch_id={batch_id}"
        earlier.unionByName(redone).write.mode("overwrite").parquet(folder)
        current = spark.read.schema(BUCKET_SUMMARY).parquet(folder)
        totals = current.groupBy("player").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("games", "new_highs", "new_lows")])
        # A touched player left without scored games gets games = 0.
        return (starts.select("player").join(totals, "player", "left")
                .select("player", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("games", "new_highs", "new_lows")]))

    scores = parquet_arrivals(spark, source, GAME_SCORES, files_per_batch)
    return _start(scores, "score_record_breaks", sink, checkpoint, available_now,
                  output_mode="append", prepare=recompute, keys=["player"])


# Shards of the received-row history of the record-break stream.
HISTORY_SHARDS = 16

# Stored per-(player, bucket) summaries of the record-break stream.
BUCKET_SUMMARY = T.StructType([
    T.StructField("player", T.StringType()), T.StructField("bucket", T.LongType()),
    T.StructField("games", T.LongType()), T.StructField("new_highs", T.LongType()),
    T.StructField("new_lows", T.LongType()), T.StructField("bmax", T.IntegerType()),
    T.StructField("bmin", T.IntegerType()),
])


def stored_buckets(spark: SparkSession, path: str, before_batch: int) -> DataFrame:
    """Each player's bucket summaries as written by the last batch before ``before_batch`` that
    touched the player (a table of one row per bucket, far smaller than the series)."""
    logged = T.StructType(BUCKET_SUMMARY.fields + [T.StructField("batch_id", T.LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], BUCKET_SUMMARY)
    stored = spark.read.schema(logged).parquet(path).filter(F.col("batch_id") < before_batch)
    latest = stored.groupBy("player").agg(F.max("batch_id").alias("_latest"))
    return (stored.join(latest, "player").filter(F.col("batch_id") == F.col("_latest"))
            .drop("_latest", "batch_id"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
