"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component), from links (a, b).

    Alternates two steps until nothing changes: every node hands the smallest node it sees to its
    larger neighbours, then to its smaller ones. The number of links never grows and the number of
    rounds is logarithmic. Smallest neighbours are aggregates, so a node with a third of all links
    ships one row per map task, and the joins back can be split by adaptive execution. Links to
    itself or to null are ignored, repeated links count once; no links give no rows."""
    now = stored(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .filter("u <> v").distinct(), "links")
    state = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))).filter("u <> v").distinct())
        now = stored(spark, small, "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = seen
