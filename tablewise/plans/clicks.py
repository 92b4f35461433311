"""The ad-click model: logistic regression on six visit features, held-out scoring, confusion
counts and the exported weights."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import keyed_split_label, keyed_uniform
from ..functions.time import utc_date
from ..operators import classify
from ..operators.evaluation import confusion
from .visits import CLICK_FEATURES, SPLIT_SEED, TRAIN_SHARE, feature_columns, feature_vectors, visits


def click_vectors(spark: SparkSession, folder: str, seed: int = SPLIT_SEED,
                  train_share: float = TRAIN_SHARE) -> DataFrame:
    """Feature vectors of clean visits as ML vectors, with their keyed train/test split."""
    return (feature_vectors(visits(spark, folder))
            .withColumn("features", array_to_vector("features"))
            .withColumn("split", keyed_split_label(keyed_uniform("visit_id", seed), train_share)))


def fit_click_model(spark: SparkSession, folder: str) -> tuple[LogisticRegressionModel, DataFrame]:
    """Fit on the training visits (intercept, no regularisation, up to 100 iterations); returns the
    model, whose weights follow CLICK_FEATURES, and the test rows."""
    data = click_vectors(spark, folder)
    model = classify.fit_persisted(classify.logistic(), data.filter(F.col("split") == "train"),
                                   ["label", "features"])
    return model, data.filter(F.col("split") == "test")


def score_visits(model: LogisticRegressionModel, vectors: DataFrame) -> DataFrame:
    """visit_id, label, probability of a click and 0/1 prediction."""
    return model.transform(vectors).select(
        "visit_id", "label", classify.positive_probability().alias("probability"), "prediction")


def ad_click_logistic_training(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the click model."""
    model, test = fit_click_model(spark, folder)
    return score_visits(model, test)


def click_confusion(scored: DataFrame) -> DataFrame:
    """Confusion counts per (label, prediction), empty cells 0, with accuracy and error rate."""
    return confusion(scored, "label", "prediction", [0.0, 1.0])


def threshold_metrics(scored: DataFrame, thresholds: list[float], label: str = "label",
                      probability: str = "probability") -> DataFrame:
    """Per threshold t (predict a click when probability > t): true and false positives and
    negatives, accuracy, precision and recall (NULL when undefined).

    All thresholds are counted in one aggregation over the scored rows, four counters each, and
    the one-row result is then unpivoted, so the rows are read once whatever the grid size."""
    p, y = F.col(probability), F.col(label)
    counters = []
    for i, t in enumerate(thresholds):
        hit = p > F.lit(t)
        counters += [F.count_if(hit & (y == 1)).alias(f"tp{i}"), F.count_if(hit & (y == 0)).alias(f"fp{i}"),
                     F.count_if(~hit & (y == 1)).alias(f"fn{i}"), F.count_if(~hit & (y == 0)).alias(f"tn{i}")]
    wide = scored.filter(p.isNotNull() & y.isNotNull()).agg(*counters)
    per_threshold = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                                       *[F.col(f"{c}{i}").alias(c) for c in ("tp", "fp", "fn", "tn")])
                              for i, t in enumerate(thresholds)])
    rows = wide.select(F.inline(per_threshold))
    return rows.select(
        "threshold", "tp", "fp", "fn", "tn",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                     (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("double")).alias("accuracy"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"))


THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def click_model_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision and recall of the click model on held-out visits for probability
    thresholds 0.05, 0.10, ..., 0.95, to choose an operating point."""
    return threshold_metrics(ad_click_logistic_training(spark, folder), THRESHOLDS)


def click_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the fitted click model by feature name, then the intercept."""
    model, _ = fit_click_model(spark, folder)
    return classify.linear_terms(spark, model.coefficients.toArray(), model.intercept, CLICK_FEATURES)


#: Kinds of click model to choose from. Trees number the labels themselves.
CANDIDATES = {"boosted_trees": classify.boosted_trees, "forest": classify.random_forest,
              "linear_svm": classify.linear_svm, "logistic": classify.logistic, "tree": classify.decision_tree}
TREES = {"boosted_trees", "forest", "tree"}
FOLDS, FOLD_SEED = 3, 97
#: Rows that one task of a fit reads.
PORTION = 250_000


def fit_candidate(kind: str, train: DataFrame) -> Model:
    """Fit a click model of one of the CANDIDATES to persisted (label, features)."""
    estimator = CANDIDATES[kind]()
    return classify.indexed_tree_model(train, estimator) if kind in TREES else estimator.fit(train)


def candidate_accuracy(kind: str, model: Model, rows: DataFrame) -> float | None:
    """Share of rows whose label the model predicts; None without rows."""
    prediction = F.col("predicted_text").cast("double") if kind in TREES else F.col("prediction")
    return model.transform(rows).select(F.avg((prediction == F.col("label")).cast("double"))).first()[0]


def portioned(rows: DataFrame, size: int = PORTION) -> DataFrame:
    """Persisted ``rows`` in fewer partitions: about ``size`` rows in each, but three partitions for each core.

    Training reads its rows hundreds of times and starts one task per partition each time; after a shuffle
    most of these would hold next to nothing."""
    parts = max(3 * rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // size))
    return rows.coalesce(parts) if rows.rdd.getNumPartitions() > parts else rows


def select_click_model(vectors: DataFrame) -> tuple[list[tuple], Model]:
    """Rows of ``click_model_selection`` from ``click_vectors``, and the chosen model.

    A visit's fold follows from its id, so it is the same in every run and for all candidates. The vectors
    are read once and kept for all fits."""
    folds = vectors.withColumn("fold", F.floor(keyed_uniform("visit_id", FOLD_SEED) * FOLDS).cast("int"))
    data = folds.select("label", "features", "fold", "split").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dealt = portioned(data)
        train, test = dealt.filter("split = 'train'"), dealt.filter("split = 'test'")
        means = {}
        for kind in CANDIDATES:
            scores = [candidate_accuracy(kind, fit_candidate(kind, train.filter(F.col("fold") != fold)), train.filter(F.col("fold") == fold))
                      for fold in range(FOLDS)]
            means[kind] = sum(scores) / FOLDS
        best = max(sorted(means), key=means.get)
        model, n_train, n_test = fit_candidate(best, train), train.count(), test.count()
        reached = candidate_accuracy(best, model, test)
        return [(kind, mean, kind == best, n_train, n_test, reached if kind == best else None) for kind, mean in means.items()], model
    finally:
        data.unpersist()


def click_model_selection(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Mean accuracy of five kinds of click model over three folds of the training visits, and the accuracy
    on held-out visits of the best one, refitted to all training visits.

    The refitted model is kept with its feature order in ``model_path``, by default ``click_model`` in the
    session's warehouse folder; an earlier one there is replaced."""
    rows, model = select_click_model(click_vectors(spark, folder))
    save_click_model(model, model_path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/click_model")
    return spark.createDataFrame(rows, "model string, cv_accuracy double, chosen boolean, train_visits bigint, test_visits bigint, test_accuracy double")


def backtest_clicks(vectors: DataFrame) -> list[tuple]:
    """Rows of ``click_model_backtest`` from persisted (month, known, features, label), where ``known`` is the
    month in which a visit had both happened and been received."""
    counts = vectors.groupBy("month", "known", "label").count().collect()  # at most two for each pair of months
    rows, frozen = [], None
    for month in sorted({r["month"] for r in counts}):
        seen = {label: sum(r["count"] for r in counts if r["known"] < month and r["label"] == label) for label in (0.0, 1.0)}
        if not all(seen.values()):
            continue
        test = vectors.filter(F.col("month") == F.lit(month))
        model = classify.logistic().fit(vectors.filter(F.col("known") < F.lit(month)))
        frozen = frozen or model
        usual = 1.0 if seen[1.0] > seen[0.0] else 0.0
        tested = sum(r["count"] for r in counts if r["month"] == month)
        as_usual = sum(r["count"] for r in counts if r["month"] == month and r["label"] == usual)
        accuracies = [candidate_accuracy("logistic", m, test) for m in (model, frozen)]
        rows.append((month, sum(seen.values()), tested, *accuracies, as_usual / tested))
    return rows


def click_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How the click model ages: its accuracy in each month when trained on all visits known before, when kept
    as it was first trained, and that of always predicting the more frequent outcome.

    Vectors are built once and kept for all fits, one a month."""
    features, complete = feature_columns()
    month = lambda at: F.trunc(utc_date(at), "month")
    vectors = visits(spark, folder).filter(complete).select(
        month("visited_at").alias("month"), month(F.greatest("visited_at", "received_at")).alias("known"),
        array_to_vector(features).alias("features"), F.col("clicked_on_ad").cast("double").alias("label"))
    vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = backtest_clicks(portioned(vectors))
    finally:
        vectors.unpersist()
    return spark.createDataFrame(rows, "month date, train_visits bigint, test_visits bigint, retrained_accuracy double, frozen_accuracy double, baseline_accuracy double")


def save_click_model(model: Model, path: str) -> str:
    """Persist the fitted model (Spark ML format) and, beside it in ``<path>/feature_order``,
    the names of its weights in order, so a scorer can assemble vectors the same way."""
    model.write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame(list(enumerate(CLICK_FEATURES)), "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/feature_order")
    return path


def load_click_model(spark: SparkSession, path: str) -> tuple[LogisticRegressionModel, list[str]]:
    """The saved click model and its feature names in weight order."""
    order = spark.read.parquet(f"{path.rstrip('/')}/feature_order").orderBy("position").collect()
    return LogisticRegressionModel.load(path), [r["feature"] for r in order]
