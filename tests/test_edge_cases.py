"""Edge cases: guarded correlation, category coding limits, label-index ties, confusion counts
with absent classes, and k-means cost with an empty cluster."""

import pytest
from pyspark.sql import functions as F

from tablewise.functions.stats import safe_corr, share
from tablewise.operators.evaluation import confusion
from tablewise.operators.kmeans import assign, cluster_summary, point_array
from tablewise.plans.spend import category_codes
from tablewise.plans.vectors import number_labels


def test_safe_corr_guards(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, 2.0), (1, 2.0, 5.0, None), (1, 3.0, 5.0, 6.0),
                                (2, 1.0, 1.0, 1.0)], "g int, x double, c double, y double")
    got = {r["g"]: r for r in df.groupBy("g").agg(
        safe_corr("x", "c").alias("constant"), safe_corr("x", "y").alias("pairs"),
        safe_corr("x", "x").alias("self")).collect()}
    assert got[1]["constant"] is None
    assert got[1]["pairs"] == pytest.approx(1.0)   # only the two complete pairs count
    assert got[2]["self"] is None                   # a single row has no correlation
    r = spark.range(1).select(share(F.lit(1), F.lit(0)).alias("z")).first()
    assert r["z"] is None


def test_category_codes_limits_and_negatives(spark):
    rows = [(v4, v5, neg) for v4, v5, neg in
            [(1, 1, -1), (2, 2, 0), (3, 3, 2), (4, 4, -1), (4, 5, 0)]]
    df = spark.createDataFrame(rows, "four int, five int, neg int")
    got = {(r["column_name"], r["raw_value"]): (r["code"], r["n"])
           for r in category_codes(df, ["four", "five", "neg"]).collect()}
    assert {k[0] for k in got} == {"four", "neg"}          # five distinct values stay continuous
    assert [got[("four", v)] for v in (1, 2, 3, 4)] == [(0, 1), (1, 1), (2, 1), (3, 2)]
    assert got[("neg", 0)] == (0, 2) and got[("neg", -1)] == (1, 2) and got[("neg", 2)] == (2, 1)


def test_label_index_ties_go_to_the_first_text(spark):
    counts = spark.createDataFrame([("d", "2.0", 5), ("d", "1.0", 5), ("d", "0.0", 9), ("e", "1.0", 1)],
                                   "dataset string, label string, n long")
    got = {(r["dataset"], r["label"]): r["label_index"] for r in number_labels(counts).collect()}
    assert got == {("d", "0.0"): 0.0, ("d", "1.0"): 1.0, ("d", "2.0"): 2.0, ("e", "1.0"): 0.0}


def test_confusion_with_absent_classes(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    got = {(r["label"], r["prediction"]): r["n"] for r in confusion(df, "label", "prediction", [0.0, 1.0]).collect()}
    assert got == {(0.0, 0.0): 2, (0.0, 1.0): 0, (1.0, 0.0): 0, (1.0, 1.0): 0}


def test_fixed_centres_with_an_empty_cluster_and_ties(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (1.0, 0.0)], "x double, y double")
    centres = [[0.0, 0.0], [2.0, 0.0], [100.0, 100.0]]
    assigned = assign(df, point_array(["x", "y"]), centres)
    # (1, 0) is equally far from centres 0 and 1 and goes to the lower number.
    assert {(r["x"], r["cluster"]) for r in assigned.collect()} == {(0.0, 0), (2.0, 1), (1.0, 0)}
    summary = {r["cluster"]: (r["size"], r["cost"]) for r in cluster_summary(assigned, 3).collect()}
    assert summary == {0: (2, 1.0), 1: (1, 0.0), 2: (0, 0.0)}
