"""Queries over ad visits (clean visits: one per visit_id, text tidied, impossible values out)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import keyed_split_label, keyed_uniform, share
from ..functions.text import collapse_ws, shorten
from ..functions.time import utc_hour, utc_text
from ..operators.chisq import chi2_p_value, chi_square_long
from ..operators.correlation import correlation_rows
from ..operators.evaluation import confusion
from ..sources.tables import AD_VISITS, read_table
from ..sources.visits import COLUMNS, clean_visits

CLICK_FEATURES = ["daily_time_spent", "age", "area_income", "daily_internet_usage", "hour", "male"]
SPLIT_SEED = 12345
TRAIN_SHARE = 0.7


def visits(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return clean_visits(read_table(spark, folder, "ad_visits"), *columns)


def ad_visit_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean visits with all input columns."""
    return visits(spark, folder).select(*COLUMNS)


def visit_keyed_split(spark: SparkSession, folder: str, seed: int = SPLIT_SEED,
                      train_share: float = TRAIN_SHARE) -> DataFrame:
    """Train or test for every clean visit, fixed by its id (md5 of 'seed:id')."""
    u = keyed_uniform("visit_id", seed)
    return (visits(spark, folder).select("visit_id", u.alias("u"))
            .withColumn("split", keyed_split_label("u", train_share)))


def feature_columns(names: list[str] | None = None) -> tuple[F.Column, F.Column]:
    """The click-model features of a visit, in ``names`` order (default CLICK_FEATURES), as a
    double array, and a condition that holds when none of them is NULL. ``hour`` is the UTC hour
    of visited_at; every other name is a visit column."""
    names = names or CLICK_FEATURES
    feats = [utc_hour("visited_at").cast("double") if c == "hour" else F.col(c).cast("double")
             for c in names]
    complete = F.lit(True)
    for f in feats:
        complete = complete & f.isNotNull()
    return F.array(*feats), complete


def feature_vectors(clean: DataFrame) -> DataFrame:
    """visit_id, the six click-model features as an ordered double array, label; visits with a
    NULL feature are left out."""
    features, complete = feature_columns()
    return clean.filter(complete).select(
        "visit_id", features.alias("features"), F.col("clicked_on_ad").cast("double").alias("label"))


def visit_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return feature_vectors(visits(spark, folder))


def visit_field_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One (visit_id, position, field, value-as-text) row per column other than visit_id."""
    texts = []
    for pos, field in enumerate(AD_VISITS.fields, start=1):
        if field.name == "visit_id":
            continue
        c = F.col(field.name)
        text = utc_text(c) if field.dataType.typeName() == "timestamp" else c.cast("string")
        texts.append(F.struct(F.lit(pos).alias("position"), F.lit(field.name).alias("field"),
                              text.alias("value")))
    return visits(spark, folder).select("visit_id", F.inline(F.array(*texts)))


def hourly_click_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, clicks and click-through rate per UTC hour of the day."""
    return (visits(spark, folder, "visited_at", "clicked_on_ad").groupBy(utc_hour("visited_at").alias("hour"))
            .agg(F.count("*").alias("visits"), F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"))
            .withColumn("click_rate", share("clicks", "visits")))


def country_click_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per country (NULL is its own group): visits, clicks, rate, mean time on site and age,
    distinct cities. Map-side partial aggregation absorbs a country holding many rows."""
    columns = ["country", "clicked_on_ad", "daily_time_spent", "age", "city"]
    return (visits(spark, folder, *columns).groupBy("country").agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"),
        F.avg("daily_time_spent").alias("mean_time_spent"),
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.count_distinct("city").alias("cities"))
        .select("country", "visits", "clicks", share("clicks", "visits").alias("click_rate"),
                "mean_time_spent", "mean_age", "cities"))


def country_approx_cities(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Per country: exact visits and HyperLogLog++ estimates of distinct cities and headlines,
    all in one aggregation pass."""
    return visits(spark, folder, "country", "city", "ad_topic_line").groupBy("country").agg(
        F.count("*").alias("visits"),
        F.approx_count_distinct("city", rsd).alias("approx_cities"),
        F.approx_count_distinct("ad_topic_line", rsd).alias("approx_headlines"))


def visit_chi_square_test(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square independence of click outcome and each of age, male and UTC hour."""
    clean = visits(spark, folder, "age", "male", "visited_at", "clicked_on_ad")
    observations = F.array(
        F.struct(F.lit("age").alias("feature"), F.col("age").cast("double").alias("value")),
        F.struct(F.lit("male").alias("feature"), F.col("male").cast("double").alias("value")),
        F.struct(F.lit("hour").alias("feature"), utc_hour("visited_at").cast("double").alias("value")))
    long = clean.select(F.col("clicked_on_ad").alias("label"), F.inline(observations))
    return chi_square_long(long).select("feature", "n", "statistic", "dof", "p_value")


def visit_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman matrices of the six click features and the label."""
    vectors = visit_feature_vectors(spark, folder)
    names = CLICK_FEATURES + ["label"]
    wide = vectors.select(*[F.col("features")[i].alias(c) for i, c in enumerate(CLICK_FEATURES)],
                          "label")
    return correlation_rows(spark, wide, names)


def visit_profile_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit as nested visitor and behaviour records."""
    return visits(spark, folder).select(
        "visit_id",
        F.struct("age", "male", "area_income", "city", "country").alias("visitor"),
        F.struct("daily_time_spent", "daily_internet_usage",
                 utc_hour("visited_at").alias("hour")).alias("behaviour"),
        (F.col("clicked_on_ad") == 1).alias("clicked"))


def headline_click_rates(spark: SparkSession, folder: str, label_width: int = 32) -> DataFrame:
    """Click-through rate per headline (inner white space collapsed), with a short label."""
    keyed = visits(spark, folder, "ad_topic_line", "clicked_on_ad").filter(F.col("ad_topic_line").isNotNull()) \
        .withColumn("headline", collapse_ws("ad_topic_line"))
    return (keyed.groupBy("headline").agg(
        F.count("*").alias("visits"), F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"))
        .select("headline", "visits", "clicks", share("clicks", "visits").alias("click_rate"),
                F.length("headline").alias("chars"),
                shorten("headline", label_width).alias("short_label")))


def rule_prediction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, accuracy and error rate of a fixed rule: predict a click when time on
    site is under 60 or internet usage under 150."""
    scored = (visits(spark, folder, "daily_time_spent", "daily_internet_usage", "clicked_on_ad")
              .filter(F.col("daily_time_spent").isNotNull() & F.col("daily_internet_usage").isNotNull())
              .select(F.col("clicked_on_ad").alias("label"),
                      F.when((F.col("daily_time_spent") < 60) | (F.col("daily_internet_usage") < 150), 1)
                      .otherwise(0).alias("prediction")))
    return confusion(scored, "label", "prediction", [0, 1])


#: Hours that an hourly count could wait for late visits.
WAITING_HOURS = [0, 1, 6, 24, 72, 240]


def visit_watermark_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and clicks that an hourly streaming count would lose at different waiting times, and the hours
    it would get wrong.

    A visit is lost when one from after its hour and the wait was received before it. It is enough to know,
    for each hour, when the first visit from that hour or a later one came in: one small row per hour."""
    hour = F.floor(F.unix_micros("visited_at") / F.lit(3_600_000_000)).alias("hour")
    clean = visits(spark, folder, "visited_at", "received_at", "clicked_on_ad").select(hour, "received_at", "clicked_on_ad")
    # From the last hour back, so that each minimum is carried on instead of being sought anew.
    after = lambda wait: Window.partitionBy().orderBy(-F.col("hour")).rangeBetween(Window.unboundedPreceding, -1 - wait)
    closed = clean.groupBy("hour").agg(F.min("received_at").alias("first")).select(
        "hour", *[F.min("first").over(after(w)).alias(f"closed{w}") for w in WAITING_HOURS])
    lost = {w: F.coalesce(F.col("received_at") > F.col(f"closed{w}"), F.lit(False)) for w in WAITING_HOURS}
    hourly = clean.join(closed, "hour").groupBy("hour").agg(
        F.count("*").alias("visits"), *[F.count_if(c).alias(f"lost{w}") for w, c in lost.items()],
        *[F.count_if(c & (F.col("clicked_on_ad") == 1)).alias(f"clicks{w}") for w, c in lost.items()])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    rows = F.array(*[F.struct(F.lit(w).alias("wait_hours"), total(f"lost{w}").alias("lost_visits"),
                              total(f"clicks{w}").alias("lost_clicks"), F.count_if(F.col(f"lost{w}") > 0).alias("damaged_hours"))
                     for w in WAITING_HOURS])
    return hourly.agg(rows.alias("rows"), total("visits").alias("visits")).select(F.inline("rows"), "visits") \
        .withColumn("lost_share", share("lost_visits", "visits")).drop("visits")


def headline_word_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate of the visits whose headline has a word against that of the others, for every word, with a
    chi-square test corrected for the number of words.

    Words are runs of letters, marks, numbers and hyphens, lower-cased, and count once per visit."""
    clean = visits(spark, folder, "ad_topic_line", "clicked_on_ad").filter("ad_topic_line IS NOT NULL")
    clicked = F.count_if(F.col("clicked_on_ad") == 1)
    found = F.array_distinct(F.regexp_extract_all(F.lower("ad_topic_line"), F.lit(r"([\p{L}\p{M}\p{N}-]+)")))
    words = clean.select("clicked_on_ad", F.explode(found).alias("word")).filter(F.col("word").rlike("[^-]")) \
        .groupBy("word").agg(F.count("*").alias("visits"), clicked.alias("clicks"))
    # Both sides are single rows: all visits, and the number of words.
    totals = clean.agg(F.count("*").alias("all_visits"), clicked.alias("all_clicks")).crossJoin(words.agg(F.count("*").alias("tests")))
    n, k, v, c = (F.col(name).cast("double") for name in ("all_visits", "all_clicks", "visits", "clicks"))
    statistic = F.try_divide(n * F.pow(c * (n - k) - (v - c) * k, F.lit(2.0)), v * (n - v) * k * (n - k))
    tested = words.crossJoin(F.broadcast(totals)).withColumn("statistic", statistic)
    return tested.select(
        "word", "visits", "clicks", share("clicks", "visits").alias("click_rate"), F.try_divide(k - c, n - v).alias("other_click_rate"),
        "statistic", F.when(F.col("statistic").isNotNull(), F.least(F.lit(1.0), chi2_p_value(F.col("statistic"), F.lit(1)) * F.col("tests"))).alias("adjusted_p"))


# Reference SQL (DuckDB) for the queries above, over a view named ad_visits.

CLEAN_VISITS_SQL = r"""
SELECT * EXCLUDE (country_t),
       CASE WHEN country_t IS NOT NULL THEN upper(left(country_t, 1)) || lower(substr(country_t, 2)) END AS country
FROM (
  SELECT visit_id, daily_time_spent, age, area_income, daily_internet_usage,
         nullif(regexp_replace(ad_topic_line, '^\s+|\s+$', '', 'g'), '') AS ad_topic_line,
         nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city,
         male,
         nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') AS country_t,
         visited_at, received_at, clicked_on_ad
  FROM (SELECT DISTINCT * FROM ad_visits) d
  WHERE NOT (age IS NOT NULL AND (age < 10 OR age > 120))
    AND NOT (male IS NOT NULL AND male NOT IN (0, 1))
    AND clicked_on_ad IN (0, 1)
) t
"""

AD_VISIT_LOAD_SQL = f"""
SELECT visit_id, daily_time_spent, age, area_income, daily_internet_usage, ad_topic_line, city,
       male, country, visited_at, received_at, clicked_on_ad
FROM ({CLEAN_VISITS_SQL}) v
"""

VISIT_KEYED_SPLIT_SQL = f"""
SELECT visit_id, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split
FROM (SELECT visit_id,
             CAST(('0x' || substr(md5('{SPLIT_SEED}:' || CAST(visit_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE)
               / 4294967296.0 AS u
      FROM ({CLEAN_VISITS_SQL}) v) t
"""

_UTC_HOUR = "hour(timezone('UTC', visited_at))"

VISIT_FEATURE_VECTORS_SQL = f"""
SELECT visit_id,
       [CAST(daily_time_spent AS DOUBLE), CAST(age AS DOUBLE), area_income, daily_internet_usage,
        CAST({_UTC_HOUR} AS DOUBLE), CAST(male AS DOUBLE)] AS features,
       CAST(clicked_on_ad AS DOUBLE) AS label
FROM ({CLEAN_VISITS_SQL}) v
WHERE daily_time_spent IS NOT NULL AND age IS NOT NULL AND area_income IS NOT NULL
  AND daily_internet_usage IS NOT NULL AND male IS NOT NULL
"""

VISIT_FIELD_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT visit_id, {pos} AS position, '{name}' AS field, {expr} AS value FROM ({CLEAN_VISITS_SQL}) v"
    for pos, name, expr in [
        (2, "daily_time_spent", "CAST(daily_time_spent AS VARCHAR)"),
        (3, "age", "CAST(age AS VARCHAR)"),
        (4, "area_income", "CAST(area_income AS VARCHAR)"),
        (5, "daily_internet_usage", "CAST(daily_internet_usage AS VARCHAR)"),
        (6, "ad_topic_line", "ad_topic_line"),
        (7, "city", "city"),
        (8, "male", "CAST(male AS VARCHAR)"),
        (9, "country", "country"),
        (10, "visited_at", "strftime(timezone('UTC', visited_at), '%Y-%m-%d %H:%M:%S.%f')"),
        (11, "received_at", "strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S.%f')"),
        (12, "clicked_on_ad", "CAST(clicked_on_ad AS VARCHAR)"),
    ])

HOURLY_CLICK_RATES_SQL = f"""
SELECT CAST({_UTC_HOUR} AS INTEGER) AS hour, count(*) AS visits,
       count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       count(*) FILTER (WHERE clicked_on_ad = 1) / count(*) AS click_rate
FROM ({CLEAN_VISITS_SQL}) v GROUP BY 1
"""

COUNTRY_CLICK_REPORT_SQL = f"""
SELECT country, count(*) AS visits, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       count(*) FILTER (WHERE clicked_on_ad = 1) / count(*) AS click_rate,
       avg(daily_time_spent) AS mean_time_spent, avg(age) AS mean_age,
       count(DISTINCT city) AS cities
FROM ({CLEAN_VISITS_SQL}) v GROUP BY 1
"""

VISIT_PROFILE_STRUCTS_SQL = f"""
SELECT visit_id,
       struct_pack(age := age, male := male, area_income := area_income, city := city,
                   country := country) AS visitor,
       struct_pack(daily_time_spent := daily_time_spent,
                   daily_internet_usage := daily_internet_usage,
                   hour := CAST({_UTC_HOUR} AS INTEGER)) AS behaviour,
       clicked_on_ad = 1 AS clicked
FROM ({CLEAN_VISITS_SQL}) v
"""

HEADLINE_CLICK_RATES_SQL = rf"""
SELECT headline, count(*) AS visits, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       count(*) FILTER (WHERE clicked_on_ad = 1) / count(*) AS click_rate,
       CAST(length(headline) AS INTEGER) AS chars,
       CASE WHEN length(headline) > 32 THEN substring(headline, 1, 32) || '...' ELSE headline END
         AS short_label
FROM (SELECT regexp_replace(ad_topic_line, '\s+', ' ', 'g') AS headline, clicked_on_ad
      FROM ({CLEAN_VISITS_SQL}) v WHERE ad_topic_line IS NOT NULL) h
GROUP BY headline
"""

RULE_PREDICTION_METRICS_SQL = f"""
WITH s AS (SELECT clicked_on_ad AS label,
                  CASE WHEN daily_time_spent < 60 OR daily_internet_usage < 150 THEN 1 ELSE 0 END
                    AS prediction
           FROM ({CLEAN_VISITS_SQL}) v
           WHERE daily_time_spent IS NOT NULL AND daily_internet_usage IS NOT NULL),
     g AS (SELECT l.label, p.prediction FROM (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction)),
     c AS (SELECT g.label, g.prediction, count(s.label) AS n
           FROM g LEFT JOIN s ON s.label = g.label AND s.prediction = g.prediction
           GROUP BY g.label, g.prediction)
SELECT CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction, n,
       sum(CASE WHEN label = prediction THEN n ELSE 0 END) OVER () / sum(n) OVER () AS accuracy,
       1 - sum(CASE WHEN label = prediction THEN n ELSE 0 END) OVER () / sum(n) OVER () AS error_rate
FROM c
"""

VISIT_WATERMARK_LOSSES_SQL = f"""
WITH v AS (SELECT date_trunc('hour', timezone('UTC', visited_at)) AS h, clicked_on_ad,
                  timezone('UTC', max(visited_at) OVER (ORDER BY received_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS latest
           FROM ({CLEAN_VISITS_SQL}) c),
     w AS (SELECT unnest([{', '.join(map(str, WAITING_HOURS))}]) AS wait_hours),
     l AS (SELECT w.wait_hours, v.* FROM w LEFT JOIN v ON v.h + to_hours(w.wait_hours + 1) <= v.latest)
SELECT wait_hours, count(h) AS lost_visits, count(*) FILTER (WHERE clicked_on_ad = 1) AS lost_clicks,
       count(DISTINCT h) AS damaged_hours, count(h) / nullif((SELECT count(*) FROM v), 0) AS lost_share
FROM l GROUP BY wait_hours
"""
