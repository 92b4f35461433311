"""Queries over wholesale spend accounts (valid accounts) and their k-means segments."""

from __future__ import annotations

import logging

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import keyed_uniform
from ..operators import classify
from ..operators.correlation import correlation_rows
from ..operators.kmeans import assign, cluster_summary, k_sweep, kmeans_clusters, point_array
from ..operators.ranks import quantiles
from ..session import checkpoint_root
from ..sources.spend import COLUMNS, SPEND, flag_accounts, valid_accounts
from ..sources.tables import read_table

CATEGORY_LIMIT = 4
SEGMENT_K = 3
CHANNEL_SEED, CHANNEL_TRAIN_SHARE = 5, 0.7
SEED = 1

# Centres given for the fixed-centre cost, in the order fresh, milk, grocery, frozen,
# detergents_paper, delicassen.
FIXED_CENTRES = [
    [12000, 3000, 3500, 3000, 700, 1100],
    [5000, 9500, 15000, 1400, 6800, 1500],
    [35000, 5000, 6000, 9000, 900, 2500],
]


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return valid_accounts(read_table(spark, folder, "spend_accounts"))


def spend_account_load(spark: SparkSession, folder: str) -> DataFrame:
    return accounts(spark, folder).select(*COLUMNS)


def category_codes(df: DataFrame, columns: list[str], limit: int = CATEGORY_LIMIT) -> DataFrame:
    """For each column with at most ``limit`` distinct values: (column_name, raw_value, code, n),
    value 0 coded 0 and the others following in ascending order.

    Values are counted per (column, value) with partial aggregation; the per-column distinct
    count and the coding window then run on that small table, after dropping wide columns."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("raw_value"))
        for c in columns])))
    counts = long.filter(F.col("raw_value").isNotNull()) \
        .groupBy("column_name", "raw_value").agg(F.count("*").alias("n"))
    small = counts.groupBy("column_name").agg(F.count("*").alias("_k")) \
        .filter(F.col("_k") <= limit)
    coded = counts.join(small, "column_name", "inner")
    w = Window.partitionBy("column_name").orderBy((F.col("raw_value") != 0), F.col("raw_value"))
    return coded.select("column_name", "raw_value",
                        (F.row_number().over(w) - 1).cast("int").alias("code"), "n")


def spend_category_indexing(spark: SparkSession, folder: str) -> DataFrame:
    """Category codes of the low-cardinality account columns (channel, region, spend)."""
    return category_codes(accounts(spark, folder), ["channel", "region"] + SPEND)


def spend_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample variance of each spend category per channel, one aggregation."""
    aggs = []
    for c in SPEND:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.var_samp(x).alias(f"{c}__var")]
    wide = accounts(spark, folder).groupBy("channel").agg(F.count("*").alias("n"), *aggs)
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"),
                                    F.col(f"{c}__var").alias("variance")) for c in SPEND])
    return wide.select("channel", F.inline(per_column), "n") \
        .select("channel", "column_name", "n", "mean", "variance")


def feature_correlation_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman matrices over the six spend categories."""
    rows = correlation_rows(spark, accounts(spark, folder), SPEND)
    return rows.withColumnsRenamed({"var_i": "feature_i", "var_j": "feature_j"})


def segment_accounts(spark: SparkSession, folder: str, k: int = SEGMENT_K, seed: int = SEED
                     ) -> tuple[DataFrame, list[list[float]]]:
    """Valid accounts with their k-means cluster and squared distance, and the centres."""
    return kmeans_clusters(accounts(spark, folder), SPEND, k, seed)


def wholesale_kmeans_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster 0..2 of every valid account by k-means over its six unscaled spend columns."""
    assigned, _ = segment_accounts(spark, folder)
    return assigned.select("account_id", "cluster")


def segment_centres(spark: SparkSession, centres: list[list[float]]) -> DataFrame:
    """Centres as (cluster, feature, value) rows."""
    rows = [(i, SPEND[j], float(v)) for i, c in enumerate(centres) for j, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, feature string, value double")


def segment_cost(assigned: DataFrame) -> DataFrame:
    """Total within-cluster sum of squared distances, one row."""
    return assigned.agg(F.sum("sq_distance").alias("cost"))


def spend_segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: size, mean spend per category, share of channel 1 and of region 3."""
    assigned, _ = segment_accounts(spark, folder)
    return assigned.groupBy("cluster").agg(
        F.count("*").alias("accounts"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in SPEND],
        F.avg((F.col("channel") == 1).cast("double")).alias("channel1_share"),
        F.avg((F.col("region") == 3).cast("double")).alias("region3_share"))


def kmeans_fixed_centre_cost(spark: SparkSession, folder: str,
                             centres: list[list[float]] | None = None) -> DataFrame:
    """Accounts, cost and share per given centre (nearest centre, ties to the lower number)."""
    centres = centres or FIXED_CENTRES
    assigned = assign(accounts(spark, folder), point_array(SPEND), centres)
    summary = cluster_summary(assigned, len(centres))
    total = Window.partitionBy()
    return summary.select("cluster", F.col("size").alias("accounts"), "cost",
                          F.try_divide(F.col("size").cast("double"),
                                       F.sum("size").over(total).cast("double")).alias("share"))


SWEEP_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("cluster", T.IntegerType()),
    T.StructField("size", T.LongType()), T.StructField("centre", T.ArrayType(T.DoubleType())),
    T.StructField("cost", T.DoubleType()),
])


def kmeans_k_sweep(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(2, 9)),
                   seed: int = SEED) -> DataFrame:
    """One k-means run per k with per-cluster size, centre and cost, to choose k."""
    rows = k_sweep(accounts(spark, folder), SPEND, ks, seed)
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def spend_outlier_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose spend in a category lies beyond 1.5 interquartile ranges of their channel, measured
    on a logarithmic scale; one row per account and category.

    Quartiles are exact, from running counts of the amounts, so no task holds those of a whole channel."""
    checkpoint_root(spark)
    spends = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spend")) for c in SPEND]))
    long = accounts(spark, folder).select("account_id", "channel", spends)
    quartiles = quantiles(long, ["channel", "column_name"], "spend", {"q1": 0.25, "q3": 0.75})
    spread = F.pow((1 + F.col("q3")) / (1 + F.col("q1")), 1.5)
    limits = quartiles.select("channel", "column_name", ((1 + F.col("q1")) / spread - 1).alias("lower_limit"),
                              ((1 + F.col("q3")) * spread - 1).alias("upper_limit"))
    outside = (F.col("spend") > F.col("upper_limit")) | (F.col("spend") < F.col("lower_limit"))
    return long.join(limits, ["channel", "column_name"]).filter(outside).select(
        "account_id", "column_name", "channel", "spend", "lower_limit", "upper_limit")


def channel_vectors(rows: DataFrame) -> DataFrame:
    """The rows with ``features``, the logarithms of their six spends, and ``label``, 1 for channel 2."""
    logs = array_to_vector(F.array(*[F.log1p(F.col(c).cast("double")) for c in SPEND]))
    return rows.withColumn("features", logs).withColumn("label", (F.col("channel") == 2).cast("double"))


def learn_channels(valid: DataFrame) -> tuple[Model, float | None]:
    """A model of the sales channel, fitted on about 70 % of the valid accounts chosen by id, and the share of
    the other accounts whose channel it gets right (None without any)."""
    rows = channel_vectors(valid).withColumn("u", keyed_uniform("account_id", CHANNEL_SEED))
    model = classify.fit_persisted(classify.logistic(), rows.filter(F.col("u") < CHANNEL_TRAIN_SHARE), ["label", "features"])
    right = (F.col("prediction") == F.col("label")).cast("double")
    return model, model.transform(rows.filter(F.col("u") >= CHANNEL_TRAIN_SHARE)).select(F.avg(right)).first()[0]


def account_channel_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The likely sales channel of accounts that are set aside only because theirs is missing or invalid, with
    its probability.

    The accuracy on held-out valid accounts is logged. Without valid accounts there is nothing to learn from,
    and no account is repaired."""
    flagged = flag_accounts(read_table(spark, folder, "spend_accounts"))
    sound = F.col("region").isin(1, 2, 3)
    for c in SPEND:
        sound = sound & (F.col(c) >= 0)
    broken = channel_vectors(flagged.filter((F.col("reason") == "invalid channel") & sound))
    valid = flagged.filter(F.col("reason").isNull())
    if valid.isEmpty():
        return spark.createDataFrame([], "account_id bigint, delivered_channel int, predicted_channel int, probability double")
    model, accuracy = learn_channels(valid)
    logging.getLogger(__name__).info("Channel of held-out accounts: %s right", accuracy)
    return model.transform(broken).select(
        "account_id", F.col("channel").alias("delivered_channel"),
        (F.col("prediction") + 1).cast("int").alias("predicted_channel"), classify.top_probability().alias("probability"))


# Reference SQL (DuckDB) for the queries above, over a view named spend_accounts.

VALID_ACCOUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM spend_accounts),
     v AS (SELECT account_id FROM d GROUP BY account_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN v USING (account_id)
WHERE channel IN (1, 2) AND region IN (1, 2, 3)
  AND fresh >= 0 AND milk >= 0 AND grocery >= 0 AND frozen >= 0 AND detergents_paper >= 0
  AND delicassen >= 0
"""

SPEND_ACCOUNT_LOAD_SQL = VALID_ACCOUNTS_SQL

SPEND_CATEGORY_INDEXING_SQL = f"""
WITH a AS ({VALID_ACCOUNTS_SQL}),
     l AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, CAST({c} AS BIGINT) AS raw_value FROM a"
                               for c in ["channel", "region"] + SPEND)}),
     c AS (SELECT column_name, raw_value, count(*) AS n FROM l GROUP BY 1, 2),
     s AS (SELECT column_name FROM c GROUP BY 1 HAVING count(*) <= 4)
SELECT column_name, raw_value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY raw_value <> 0, raw_value) - 1
            AS INTEGER) AS code, n
FROM c JOIN s USING (column_name)
"""

SPEND_FEATURE_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT channel, '{c}' AS column_name, count(*) AS n, avg(CAST({c} AS DOUBLE)) AS mean,
       var_samp(CAST({c} AS DOUBLE)) AS variance
FROM ({VALID_ACCOUNTS_SQL}) a GROUP BY channel""" for c in SPEND)

_DIST = [" + ".join(f"power({c} - {float(v)}, 2)" for c, v in zip(SPEND, centre))
         for centre in FIXED_CENTRES]

KMEANS_FIXED_CENTRE_COST_SQL = f"""
WITH a AS (SELECT {_DIST[0]} AS d0, {_DIST[1]} AS d1, {_DIST[2]} AS d2 FROM ({VALID_ACCOUNTS_SQL}) v),
     c AS (SELECT CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster,
                  least(d0, d1, d2) AS d FROM a),
     g AS (SELECT * FROM (VALUES (0), (1), (2)) t(cluster))
SELECT CAST(g.cluster AS INTEGER) AS cluster, count(c.d) AS accounts, coalesce(sum(c.d), 0.0) AS cost,
       count(c.d) / sum(count(c.d)) OVER () AS share
FROM g LEFT JOIN c USING (cluster) GROUP BY g.cluster
"""

SPEND_OUTLIER_ACCOUNTS_SQL = f"""
WITH a AS ({VALID_ACCOUNTS_SQL}),
     l AS ({' UNION ALL '.join(f"SELECT account_id, channel, '{c}' AS column_name, {c} AS spend FROM a" for c in SPEND)}),
     s AS (SELECT channel, column_name, spend, cume_dist() OVER (PARTITION BY channel, column_name ORDER BY spend) AS upto FROM l),
     q AS (SELECT channel, column_name, min(spend) FILTER (WHERE upto >= 0.25) AS q1,
                  min(spend) FILTER (WHERE upto >= 0.75) AS q3 FROM s GROUP BY 1, 2),
     f AS (SELECT channel, column_name, (1.0 + q1) / power((1.0 + q3) / (1.0 + q1), 1.5) - 1 AS lower_limit,
                  (1.0 + q3) * power((1.0 + q3) / (1.0 + q1), 1.5) - 1 AS upper_limit FROM q)
SELECT account_id, column_name, channel, spend, lower_limit, upper_limit
FROM l JOIN f USING (channel, column_name) WHERE spend > upper_limit OR spend < lower_limit
"""
