"""Classifier training with Spark ML, scoring helpers and model export as rows.

Preparation stages (label and feature indexers) are fitted on training rows only, so no test
row influences the model; unseen test values are kept in an extra bucket instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_folder


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(F.col(col))[1]


def top_probability(col: str = "probability") -> Column:
    """Probability of the predicted (most probable) class."""
    return F.array_max(vector_to_array(F.col(col)))


def indexed_tree_pipeline(estimator, label: str = "label", features: str = "features",
                          max_categories: int = 4) -> Pipeline:
    """Label indexer, categorical-feature indexer, tree estimator and label decoder."""
    label_indexer = StringIndexer(inputCol=label, outputCol="indexed_label", handleInvalid="keep")
    feature_indexer = VectorIndexer(inputCol=features, outputCol="indexed_features",
                                    maxCategories=max_categories, handleInvalid="keep")
    estimator = estimator.setLabelCol("indexed_label").setFeaturesCol("indexed_features")
    return Pipeline(stages=[label_indexer, feature_indexer, estimator])


def fit_persisted(estimator, train: DataFrame, columns: Sequence[str] | None = None):
    """Fit ``estimator`` (or a pipeline) with its input persisted for the fit's passes only.

    Every indexer fit and every tree level or solver iteration reads the training rows again;
    without this each pass would re-read and re-parse the source."""
    data = train.select(*columns) if columns else train
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def indexed_tree_model(train: DataFrame, estimator, label: str = "label",
                       features: str = "features", max_categories: int = 4) -> PipelineModel:
    """Fit indexers and a tree model on persisted rows, then append the index-to-label decoder."""
    fitted = indexed_tree_pipeline(estimator, label, features, max_categories).fit(train)
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_text",
                            labels=fitted.stages[0].labels)
    return PipelineModel(stages=[*fitted.stages, decoder])


def fit_indexed_tree(train: DataFrame, estimator, label: str = "label",
                     features: str = "features", max_categories: int = 4) -> PipelineModel:
    """``indexed_tree_model`` on rows that are persisted for the fit's passes only."""
    data = train.select(label, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return indexed_tree_model(data, estimator, label, features, max_categories)
    finally:
        data.unpersist()


def forest_votes(model: PipelineModel, rows: DataFrame, prediction: str = "predicted_text",
                 share: str = "vote_share") -> DataFrame:
    """Score ``rows`` with a fitted indexed-forest pipeline by counting tree votes.

    Every tree votes for the class of its leaf; the prediction is the class with most votes
    (a tie goes to the forest's own prediction, which averages the trees' leaf class shares) and
    ``share`` is the fraction of trees that voted for it. The trees are applied one after another
    in a single narrow pass, the same work as scoring the forest itself."""
    feature_indexer, forest, decoder = model.stages[1], model.stages[2], model.stages[3]
    scored = forest.transform(feature_indexer.transform(rows))
    n_classes, trees = forest.numClasses, forest.trees
    for i, tree in enumerate(trees):
        voter = tree.copy().setFeaturesCol(forest.getFeaturesCol()).setPredictionCol(f"_vote{i}") \
            .setRawPredictionCol("").setProbabilityCol("")
        scored = voter.transform(scored)
    counts = F.array(*[sum((F.col(f"_vote{i}") == float(c)).cast("int") for i in range(len(trees)))
                       for c in range(n_classes)])
    most = F.array_max(counts)
    tied = F.size(F.filter(counts, lambda v: v == most)) > 1
    winner = F.when(tied, F.col(forest.getPredictionCol())) \
        .otherwise((F.array_position(counts, most) - 1).cast("double"))
    labels = F.array(*[F.lit(x) for x in decoder.getLabels()])
    return (scored.withColumn("_counts", counts).withColumn("_winner", winner)
            .withColumn(prediction, F.element_at(labels, F.col("_winner").cast("int") + 1))
            .withColumn(share, F.element_at("_counts", F.col("_winner").cast("int") + 1) / float(len(trees)))
            .drop("_counts", "_winner", *[f"_vote{i}" for i in range(len(trees))]))


def decision_tree(seed: int | None = None, max_depth: int = 5, max_bins: int = 32):
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=max_bins)
    return tree.setSeed(seed) if seed is not None else tree


def random_forest(num_trees: int = 10, seed: int = 1234):
    return RandomForestClassifier(numTrees=num_trees, seed=seed)


def boosted_trees(rounds: int = 10, seed: int = 1234):
    return GBTClassifier(maxIter=rounds, featureSubsetStrategy="auto", seed=seed)


def perceptron(layers: Sequence[int], block_size: int = 128, seed: int = 1234, max_iter: int = 100):
    return MultilayerPerceptronClassifier(layers=list(layers), blockSize=block_size, seed=seed,
                                          maxIter=max_iter)


def linear_svm(max_iter: int = 10, reg: float = 0.1):
    return LinearSVC(maxIter=max_iter, regParam=reg, fitIntercept=True)


def one_vs_rest(max_iter: int = 10, tol: float = 1e-6):
    return OneVsRest(classifier=LogisticRegression(maxIter=max_iter, tol=tol, fitIntercept=True))


def naive_bayes(smoothing: float = 1.0):
    return NaiveBayes(modelType="multinomial", smoothing=smoothing)


def logistic(max_iter: int = 100, reg: float = 0.0, threshold: float = 0.5):
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0,
                              threshold=threshold, fitIntercept=True)


def linear_terms(spark: SparkSession, weights: Sequence[float], intercept: float,
                 names: Sequence[str]) -> DataFrame:
    """(position, term, weight): one row per named weight, then the intercept."""
    rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(names, weights))]
    rows.append((len(rows), "intercept", float(intercept)))
    return spark.createDataFrame(rows, "position int, term string, weight double")


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


NODE_COLUMNS = ("tree int, node int, is_leaf boolean, prediction double, impurity double, "
                "gain double, left_child int, right_child int, split_feature int, "
                "threshold double, left_categories array<double>, num_categories int, "
                "tree_weight double")


def tree_nodes(spark: SparkSession, model) -> DataFrame:
    """Every node of a fitted tree, forest or boosted model as rows.

    The model is saved to a scratch folder below the checkpoint root; its node table is Spark's
    own persisted form. The rows are bounded by the number of trees and nodes, so they are
    collected and the scratch folder removed again."""
    folder = scratch_folder(spark, "tree-model")
    model.write().overwrite().save(folder)
    try:
        data = spark.read.parquet(f"{folder}/data")
        if "treeID" in data.columns:
            meta = spark.read.parquet(f"{folder}/treesMetadata")
            # Stored as (tree id, tree metadata, tree weight) tuples.
            weights = dict(meta.select(meta.columns[0], meta.columns[-1]).collect())
            nodes = data.select("treeID", "nodeData.*")
        else:
            weights = {0: 1.0}
            nodes = data.select(F.lit(0).alias("treeID"), "*")
        rows = []
        for r in nodes.collect():
            leaf = r["leftChild"] < 0
            split = r["split"]
            continuous = split["numCategories"] < 0
            rows.append((
                int(r["treeID"]), int(r["id"]), leaf, float(r["prediction"]), float(r["impurity"]),
                None if leaf else float(r["gain"]),
                None if leaf else int(r["leftChild"]), None if leaf else int(r["rightChild"]),
                None if leaf else int(split["featureIndex"]),
                float(split["leftCategoriesOrThreshold"][0]) if not leaf and continuous else None,
                [float(v) for v in split["leftCategoriesOrThreshold"]]
                if not leaf and not continuous else None,
                None if leaf or continuous else int(split["numCategories"]),
                float(weights[r["treeID"]])))
    finally:
        _delete(spark, folder)
    return spark.createDataFrame(rows, NODE_COLUMNS)
