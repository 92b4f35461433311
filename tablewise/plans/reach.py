"""How many cities the ads reached, from one stored summary per country and day.

A summary holds the number of visits and a sketch of the cities (a few kilobytes at most). Sketches of
several days can be united without counting a city twice, so the reach of any range of dates follows
from the summaries, whose number depends on countries and days but not on visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date
from .visits import visits

#: Base-2 logarithm of a sketch's registers; 12 keeps the standard error at 1.6 %.
SKETCH_SIZE = 12


def daily_reach(clean: DataFrame) -> DataFrame:
    """(country, visit_date, visits, cities) of clean visits; ``cities`` is a sketch, and late visits count
    on the UTC day they happened."""
    return clean.groupBy("country", utc_date("visited_at").alias("visit_date")).agg(
        F.count("*").alias("visits"), F.hll_sketch_agg("city", SKETCH_SIZE).alias("cities"))


def reach_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """(country, visits, approx_cities) over the days from ``first`` to ``last``, both included."""
    return summaries.filter(F.col("visit_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))) \
        .groupBy("country").agg(F.sum("visits").alias("visits"),
                                F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("approx_cities"))


def rolling_reach(summaries: DataFrame, days: int) -> DataFrame:
    """(country, visit_date, visits, approx_cities) over the ``days`` calendar days up to each date on which
    the country has visits. A window task holds one summary per day of a country, never its visits."""
    upto = Window.partitionBy("country").orderBy(F.unix_date("visit_date")).rangeBetween(1 - days, 0)
    return summaries.select("country", "visit_date", F.sum("visits").over(upto).alias("visits"),
                            F.hll_sketch_estimate(F.hll_union_agg("cities").over(upto)).alias("approx_cities"))


def country_reach_windows(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Visits and estimated distinct cities per country in the 28 days up to each date.

    The daily summaries are kept in ``out_path``, by default ``country_daily_reach`` in the session's
    warehouse folder; earlier ones there are replaced."""
    path = out_path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/country_daily_reach"
    daily_reach(visits(spark, folder, "country", "city", "visited_at")).write.mode("overwrite").parquet(path)
    return rolling_reach(spark.read.parquet(path), 28).withColumnsRenamed(
        {"visits": "visits_28d", "approx_cities": "approx_cities_28d"})
