"""Small inputs with known answers: recorded results of the original analyses and hand-worked
cases."""

import math

import pytest

from tablewise.operators.chisq import chi_square_long
from tablewise.operators.evaluation import confusion
from tablewise.operators.kmeans import cluster_summary, kmeans_clusters
from tablewise.operators.series import record_breaks
from tablewise.operators.summary import vector_summary
from tablewise.plans.sales import amount_profile


def test_chi_square_of_two_features(spark):
    labels = [0, 0, 1, 0, 0, 1]
    f0 = [0.5, 1.5, 1.5, 3.5, 3.5, 3.5]
    f1 = [10, 20, 30, 30, 40, 40]
    rows = [("f0", float(a), l) for a, l in zip(f0, labels)] + \
           [("f1", float(b), l) for b, l in zip(f1, labels)]
    long = spark.createDataFrame(rows, "feature string, value double, label int")
    got = {r["feature"]: r for r in chi_square_long(long).collect()}
    assert got["f0"]["statistic"] == pytest.approx(0.75, rel=1e-12)
    assert got["f1"]["statistic"] == pytest.approx(1.5, rel=1e-12)
    assert (got["f0"]["dof"], got["f1"]["dof"]) == (2, 3)
    assert got["f0"]["p_value"] == pytest.approx(0.6872892787909721, rel=1e-9)
    assert got["f1"]["p_value"] == pytest.approx(0.6822703303362126, rel=1e-9)


def _summary(spark, rows, weight):
    df = spark.createDataFrame(rows, "a double, b double, c double, w double")
    got = vector_summary(df, ["a", "b", "c"], weight=weight).collect()
    return {r["feature"]: r for r in got}


def test_weighted_and_plain_vector_summary(spark):
    rows = [(2.0, 3.0, 5.0, 1.0), (4.0, 6.0, 7.0, 2.0)]
    weighted = _summary(spark, rows, "w")
    assert [weighted[c]["mean"] for c in "abc"] == pytest.approx([10 / 3, 5, 19 / 3])
    assert [weighted[c]["variance"] for c in "abc"] == pytest.approx([2, 4.5, 2])
    plain = _summary(spark, rows, None)
    assert [plain[c]["mean"] for c in "abc"] == pytest.approx([3, 4.5, 6])
    assert [plain[c]["variance"] for c in "abc"] == pytest.approx([2, 4.5, 2])


def test_weighted_variance_with_three_rows(spark):
    rows = [(1.0, 0.0, 0.0, 1.0), (2.0, 0.0, 0.0, 2.0), (4.0, 0.0, 0.0, 3.0)]
    got = _summary(spark, rows, "w")["a"]
    w = [1.0, 2.0, 3.0]
    x = [1.0, 2.0, 4.0]
    mean = sum(a * b for a, b in zip(w, x)) / sum(w)
    var = sum(a * (b - mean) ** 2 for a, b in zip(w, x)) / (sum(w) - sum(a * a for a in w) / sum(w))
    assert got["mean"] == pytest.approx(mean, rel=1e-12)
    assert got["variance"] == pytest.approx(var, rel=1e-12)


def test_kmeans_on_six_points(spark):
    points = [(v, v, v) for v in (0.0, 0.1, 0.2, 9.0, 9.1, 9.2)]
    df = spark.createDataFrame(points, "x double, y double, z double")
    assigned, centres = kmeans_clusters(df, ["x", "y", "z"], k=2, seed=1)
    assert sorted(round(c[0], 9) for c in centres) == [0.1, 9.1]
    cost = sum(r["cost"] for r in cluster_summary(assigned, 2).collect())
    assert cost == pytest.approx(0.12, rel=1e-9)


def test_confusion_of_recorded_counts(spark):
    counts = {(0, 0): 146, (0, 1): 7, (1, 0): 1, (1, 1): 161}
    rows = [(l, p) for (l, p), n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = {(r["label"], r["prediction"]): r for r in confusion(df, "label", "prediction", [0, 1]).collect()}
    assert {k: r["n"] for k, r in got.items()} == counts
    assert got[(0, 0)]["accuracy"] == pytest.approx(307 / 315)
    assert got[(1, 1)]["error_rate"] == pytest.approx(8 / 315)


@pytest.mark.parametrize("values,highs,lows", [
    ([10, 5, 20, 20, 4, 5, 2, 25, 1], 2, 4),
    ([3, 4, 21, 36, 10, 28, 35, 5, 24, 42], 4, 0),
])
def test_record_breaks_of_score_lists(spark, values, highs, lows):
    rows = [("s", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series string, pos long, value int")
    r = record_breaks(df, "value", "pos", ["series"]).first()
    assert (r["n"], r["new_highs"], r["new_lows"]) == (len(values), highs, lows)


def test_sales_amount_profile(spark):
    amounts = [200, 120, 340, 600, 124, 243, 870, 350]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "sale_id long, amount long")
    r = df.agg(*amount_profile()).first()
    assert r["sum_amount"] == r["sum_distinct_amount"] == 2847
    assert r["mean_amount"] == pytest.approx(355.875)
    assert (r["min_amount"], r["max_amount"]) == (120, 870)
    assert r["var_pop"] == pytest.approx(470648.875 / 8)
    assert r["var_samp"] == pytest.approx(470648.875 / 7)
    assert r["stddev_pop"] == pytest.approx(math.sqrt(470648.875 / 8))
    assert (r["first_amount"], r["last_amount"]) == (200, 350)


def test_profile_edge_cases(spark):
    # A constant column has no skewness or kurtosis; one value has no sample variance; a NULL
    # amount on the last sale makes last_amount NULL.
    df = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "sale_id long, amount long")
    r = df.agg(*amount_profile()).first()
    assert r["skewness"] is None and r["kurtosis"] is None
    assert r["var_pop"] == 0.0 and r["last_amount"] is None and r["sum_distinct_amount"] == 5
    one = spark.createDataFrame([(1, 7)], "sale_id long, amount long").agg(*amount_profile()).first()
    assert one["var_samp"] is None and one["var_pop"] == 0.0
    empty = spark.createDataFrame([(1, None)], "sale_id long, amount long").agg(*amount_profile()).first()
    assert empty["n_amounts"] == 0 and empty["mean_amount"] is None and empty["sum_amount"] is None
