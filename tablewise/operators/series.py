"""Operators over ordered series (many series at once, keyed by ``by``).

A single very long series must not become a single task. Each series is cut into buckets of its
order key; windows run per (series, bucket), and what a bucket needs from earlier buckets (the
running record, the next key) comes from a small per-bucket table, joined back on the same
(series, bucket) keys so the large side keeps its partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def order_bucket(order: str, width: int | None) -> Column:
    """Bucket number of a numeric order key (one bucket when ``width`` is None)."""
    if width is None:
        return F.lit(0).cast("bigint")
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def _join_on_buckets(rows: DataFrame, buckets: DataFrame, part: list[str]) -> DataFrame:
    """Join the per-bucket table back to the rows on the (series, bucket) keys.

    Null-safe equality keeps Spark from inferring an extra not-null filter on one side only;
    with both sides built from identical plans Spark then reuses one scan and shuffle of the
    input for the rows and for the bucket table."""
    renamed = buckets.select(*[F.col(c).alias(f"_key_{c}") for c in part],
                             *[c for c in buckets.columns if c not in part])
    cond = None
    for c in part:
        eq = F.col(c).eqNullSafe(F.col(f"_key_{c}"))
        cond = eq if cond is None else cond & eq
    return rows.join(renamed, cond, "inner").drop(*[f"_key_{c}" for c in part])


def record_flags(df: DataFrame, value: str, order: str, by: Sequence[str],
                 bucket: Column | None = None, prior: DataFrame | None = None) -> DataFrame:
    """Flag each row that sets a new record high or low of ``value`` within its series.

    Rows are walked in ``order`` per ``by`` key. The first value sets both records and counts as
    neither; a later value strictly above every earlier one is a new high, strictly below every
    earlier one a new low; ties count as nothing. NULL values are skipped. ``bucket`` is a Column
    that grows with ``order`` inside a series (for example the year of a date) and bounds the
    work of one window task. Order keys must be unique within a series.

    ``prior`` optionally gives, per series, the extremes of values that come before every row of
    ``df`` (columns by..., prior_max, prior_min), so a series can be continued from a summary of
    its earlier part instead of from all its rows.
    """
    by = list(by)
    rows = df.filter(F.col(value).isNotNull()).withColumn(
        "_bucket", bucket if bucket is not None else F.lit(0).cast("bigint"))
    part = by + ["_bucket"]
    before = (Window.partitionBy(*part).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    windowed = rows.withColumns({
        "_run_max": F.max(value).over(before),
        "_run_min": F.min(value).over(before),
    })
    if bucket is None and prior is None:
        return (windowed.withColumn("new_high", F.coalesce(F.col(value) > F.col("_run_max"), F.lit(False)))
                .withColumn("new_low", F.coalesce(F.col(value) < F.col("_run_min"), F.lit(False)))
                .drop("_bucket", "_run_max", "_run_min"))
    # Extremes of all earlier buckets of the series: a partial aggregation per bucket, then a
    # window over the small table of buckets.
    earlier = (Window.partitionBy(*by).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    buckets = (rows.groupBy(*part).agg(F.max(value).alias("_bmax"), F.min(value).alias("_bmin"))
               .select(*part,
                       F.max("_bmax").over(earlier).alias("_prev_max"),
                       F.min("_bmin").over(earlier).alias("_prev_min")))
    if prior is not None:
        buckets = (buckets.join(prior.select(*by, "prior_max", "prior_min"), by, "left")
                   .withColumn("_prev_max", F.greatest("_prev_max", "prior_max"))
                   .withColumn("_prev_min", F.least("_prev_min", "prior_min"))
                   .drop("prior_max", "prior_min"))
    joined = _join_on_buckets(windowed, buckets, part)
    high_before = F.greatest("_prev_max", "_run_max")
    low_before = F.least("_prev_min", "_run_min")
    return (joined
            .withColumn("new_high", F.coalesce(F.col(value) > high_before, F.lit(False)))
            .withColumn("new_low", F.coalesce(F.col(value) < low_before, F.lit(False)))
            .drop("_bucket", "_run_max", "_run_min", "_prev_max", "_prev_min"))


def record_breaks(df: DataFrame, value: str, order: str, by: Sequence[str],
                  bucket: Column | None = None, count_name: str = "n") -> DataFrame:
    """Per series: number of values, new highs and new lows (see ``record_flags``)."""
    flags = record_flags(df, value, order, by, bucket)
    return flags.groupBy(*by).agg(
        F.count("*").alias(count_name),
        F.count_if("new_high").alias("new_highs"),
        F.count_if("new_low").alias("new_lows"),
    )


def gap_runs(df: DataFrame, order: str, by: Sequence[str],
             bucket_width: int | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Runs of missing integers strictly inside each series' range of ``order``.

    One row per run: by..., gap_start, gap_end (inclusive), missing."""
    by = list(by)
    keys = df.select(*by, order).distinct().withColumn("_bucket", order_bucket(order, bucket_width))
    part = by + ["_bucket"]
    with_next = keys.withColumn("_next", F.lead(order).over(Window.partitionBy(*part).orderBy(order)))
    later = Window.partitionBy(*by).orderBy("_bucket")
    buckets = (keys.groupBy(*part).agg(F.min(order).alias("_bfirst"))
               .select(*part, F.lead("_bfirst").over(later).alias("_next_bucket_first")))
    nxt = F.coalesce(F.col("_next"), F.col("_next_bucket_first"))
    return (_join_on_buckets(with_next, buckets, part)
            .withColumn("_nxt", nxt)
            .filter(F.col("_nxt") - F.col(order) > 1)
            .select(*by,
                    (F.col(order) + 1).alias("gap_start"),
                    (F.col("_nxt") - 1).alias("gap_end"),
                    (F.col("_nxt") - F.col(order) - 1).alias("missing")))
