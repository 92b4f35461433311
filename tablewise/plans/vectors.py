"""Queries over LibSVM feature lines: parsing, keyed splits, label and feature indexing, dense
expansion, chi-square tests, k-means on the three-class points, and classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import keyed_split_label, keyed_uniform
from ..operators import classify
from ..operators.chisq import chi_square_sparse
from ..operators.evaluation import accuracy
from ..operators.kmeans import cluster_summary, kmeans_clusters
from ..sources.libsvm import DATASET_WIDTHS, dense_array, parse_lines, sparse_vectors
from ..sources.tables import read_table

SPLIT_SEED = 1234


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(read_table(spark, folder, "feature_lines"))


def feature_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed vectors: line_id, dataset, label, size, 0-based indices, values."""
    return parsed(spark, folder)


def keyed_split(vectors: DataFrame, train_share: float, seed: int) -> DataFrame:
    u = keyed_uniform("line_id", seed)
    return vectors.withColumn("u", u).withColumn("split", keyed_split_label("u", train_share))


def vector_keyed_split(spark: SparkSession, folder: str, dataset: str = "binary_sparse",
                       train_share: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    """Train or test for every parsed vector of ``dataset``, fixed by md5 of 'seed:line_id'."""
    vectors = parsed(spark, folder).filter(F.col("dataset") == dataset)
    return keyed_split(vectors, train_share, seed).select("line_id", "dataset", "u", "split")


def label_indexing(spark: SparkSession, folder: str) -> DataFrame:
    """Per data set, labels numbered by falling frequency (ties to the label text sorting first).

    Counting is an aggregation; the numbering window then sees one row per (dataset, label)."""
    counts = (parsed(spark, folder)
              .groupBy("dataset", F.col("label").cast("string").alias("label"))
              .agg(F.count("*").alias("n")))
    return number_labels(counts)


def number_labels(counts: DataFrame) -> DataFrame:
    """(dataset, label, n) -> label_index 0, 1, ... by falling n, ties to the first label text."""
    w = Window.partitionBy("dataset").orderBy(F.col("n").desc(), F.col("label"))
    return counts.select("dataset", "label", "n",
                         (F.row_number().over(w) - 1).cast("double").alias("label_index"))


def dense_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed vectors as dense arrays of their full width."""
    return parsed(spark, folder).select("line_id", "dataset", "label", dense_array().alias("dense"))


def chi_square_feature_test(spark: SparkSession, folder: str, dataset: str = "binary_sparse"
                            ) -> DataFrame:
    """Chi-square independence test of each feature of ``dataset`` against the label."""
    vectors = parsed(spark, folder).filter(F.col("dataset") == dataset)
    return chi_square_sparse(spark, vectors, DATASET_WIDTHS[dataset]) \
        .select("feature", "categories", "statistic", "dof", "p_value")


def sample_points_kmeans(spark: SparkSession, folder: str, k: int = 2, seed: int = 1) -> DataFrame:
    """k-means (k = 2) of the three-class points: per cluster size, centre and cost."""
    points = parsed(spark, folder).filter(F.col("dataset") == "three_class") \
        .select(dense_array().alias("p"))
    cols = [f"x{i}" for i in range(DATASET_WIDTHS["three_class"])]
    wide = points.select(*[F.col("p")[i].alias(c) for i, c in enumerate(cols)])
    assigned, centres = kmeans_clusters(wide, cols, k, seed)
    centre_of = F.element_at(F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres]),
                             F.col("cluster") + 1)
    return cluster_summary(assigned, k).withColumn("centre", centre_of) \
        .select("cluster", "size", "centre", "cost")


# ---- classifier training -------------------------------------------------------------------

def labelled_vectors(spark: SparkSession, folder: str, dataset: str, train_share: float,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Parsed vectors of ``dataset`` as sparse ML vectors, with their keyed split."""
    vectors = parsed(spark, folder).filter(F.col("dataset") == dataset).drop("dataset")
    return keyed_split(sparse_vectors(spark, vectors), train_share, seed)


def _train_test(spark: SparkSession, folder: str, dataset: str,
                share: float) -> tuple[DataFrame, DataFrame]:
    data = labelled_vectors(spark, folder, dataset, share)
    return data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")


TREE_KINDS = {"tree": classify.decision_tree, "forest": classify.random_forest,
              "boosted": classify.boosted_trees}


def fit_binary_tree_model(spark: SparkSession, folder: str, kind: str):
    """Fit the indexed tree pipeline of ``kind`` (tree, forest or boosted) on the binary vectors'
    training rows; returns the pipeline model and the test rows."""
    train, test = _train_test(spark, folder, "binary_sparse", 0.7)
    return classify.fit_indexed_tree(train, TREE_KINDS[kind]()), test


def _tree_scores(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    model, test = fit_binary_tree_model(spark, folder, kind)
    return model.transform(test).withColumn(
        "predicted_label", F.col("predicted_text").cast("double"))


def tree_classifier_training(spark: SparkSession, folder: str) -> DataFrame:
    """Decision tree (Gini, depth 5, 32 bins) on the binary vectors; held-out predictions."""
    return _tree_scores(spark, folder, "tree").select("line_id", "label", "predicted_label")


def forest_classifier_training(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-tree random forest on the binary vectors; held-out majority votes and the share of
    trees voting for the predicted class."""
    model, test = fit_binary_tree_model(spark, folder, "forest")
    return (classify.forest_votes(model, test)
            .select("line_id", "label", F.col("predicted_text").cast("double").alias("predicted_label"),
                    F.col("vote_share").alias("probability")))


def boosted_classifier_training(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees (ten rounds) on the binary vectors; held-out predictions."""
    return _tree_scores(spark, folder, "boosted").select("line_id", "label", "predicted_label")


def held_out_accuracy(scored: DataFrame, label: str = "label",
                      prediction: str = "predicted_label") -> DataFrame:
    """Accuracy and test error of held-out predictions, one row."""
    return accuracy(scored, label, prediction)


def tree_node_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of the fitted decision tree, random forest and boosted model, with a ``model``
    column naming which."""
    train, out = _train_test(spark, folder, "binary_sparse", 0.7)[0], None
    for kind, estimator in TREE_KINDS.items():
        model = classify.fit_indexed_tree(train, estimator())
        nodes = classify.tree_nodes(spark, model.stages[2]).select(F.lit(kind).alias("model"), "*")
        out = nodes if out is None else out.unionByName(nodes)
    return out


def perceptron_classifier_training(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-forward network 4-5-4-3 on the three-class vectors (60/40 split)."""
    train, test = _train_test(spark, folder, "three_class", 0.6)
    model = classify.fit_persisted(classify.perceptron([4, 5, 4, 3]), train, ["label", "features"])
    return model.transform(test).select("line_id", "label", "prediction")


def linear_svm_training(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM on all binary vectors; its 692 weights and intercept as rows."""
    data = labelled_vectors(spark, folder, "binary_sparse", 1.0)
    model = classify.fit_persisted(classify.linear_svm(), data, ["label", "features"])
    width = DATASET_WIDTHS["binary_sparse"]
    return classify.linear_terms(spark, model.coefficients.toArray(), model.intercept,
                                 [f"f{i}" for i in range(width)])


def one_vs_rest_training(spark: SparkSession, folder: str) -> DataFrame:
    """One logistic model per class on the three-class vectors (80/20 split)."""
    train, test = _train_test(spark, folder, "three_class", 0.8)
    model = classify.fit_persisted(classify.one_vs_rest(), train, ["label", "features"])
    return model.transform(test).select("line_id", "label", "prediction")


def naive_bayes_training(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on the binary vectors (70/30 split)."""
    train, test = _train_test(spark, folder, "binary_sparse", 0.7)
    model = classify.fit_persisted(classify.naive_bayes(), train, ["label", "features"])
    return model.transform(test).select("line_id", "label", "prediction",
                                        classify.top_probability().alias("probability"))


# Reference SQL (DuckDB) for the queries that SQL can state exactly, over a view feature_lines.

PARSED_VECTORS_SQL = r"""
WITH t AS (SELECT line_id, dataset, regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt,
                  CASE dataset WHEN 'binary_sparse' THEN 692 WHEN 'three_class' THEN 4 END AS size
           FROM feature_lines),
     k AS (SELECT *, regexp_split_to_array(txt, '\s+') AS tokens FROM t
           WHERE txt <> '' AND NOT starts_with(txt, '#')),
     p AS (SELECT line_id, dataset, size, tokens[1] AS label_tok, tokens[2:] AS pairs FROM k),
     q AS (SELECT *, list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
                  list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
           FROM p)
SELECT line_id, dataset, CAST(label_tok AS DOUBLE) AS label, CAST(size AS INTEGER) AS size,
       list_transform(idx, lambda i: i - 1) AS indices, vals AS "values"
FROM q
WHERE size IS NOT NULL
  AND regexp_full_match(label_tok, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
  AND isfinite(TRY_CAST(label_tok AS DOUBLE))
  AND len(list_filter(pairs, lambda x: NOT regexp_full_match(x, '\d+:[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'))) = 0
  AND len(list_filter(idx, lambda i: i IS NULL OR i < 1 OR i > size)) = 0
  AND idx = list_sort(list_distinct(idx))
  AND len(list_filter(vals, lambda v: v IS NULL OR NOT isfinite(v))) = 0
"""

FEATURE_LINE_PARSE_SQL = PARSED_VECTORS_SQL

VECTOR_KEYED_SPLIT_SQL = f"""
SELECT line_id, dataset, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split
FROM (SELECT line_id, dataset,
             CAST(('0x' || substr(md5('{SPLIT_SEED}:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE)
               / 4294967296.0 AS u
      FROM ({PARSED_VECTORS_SQL}) v WHERE dataset = 'binary_sparse') t
"""

LABEL_INDEXING_SQL = f"""
SELECT dataset, label, n,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index
FROM (SELECT dataset, CAST(label AS VARCHAR) AS label, count(*) AS n
      FROM ({PARSED_VECTORS_SQL}) v GROUP BY 1, 2) c
"""

DENSE_FEATURE_VECTORS_SQL = f"""
SELECT line_id, dataset, label,
       list_transform(range(size), lambda i: coalesce(map_from_entries(
           list_transform(list_zip(indices, "values"), lambda e: struct_pack(k := e[1], v := e[2])))[i], 0.0))
         AS dense
FROM ({PARSED_VECTORS_SQL}) v
"""
