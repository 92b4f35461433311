"""Statistics against independent computations: Spark ML's ChiSquareTest, numpy correlations,
tabulated chi-square quantiles, and the laws of keyed splits and approximate counts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from table_rows import folder
from tablewise.functions.time import utc_hour
from tablewise.operators import ranks
from tablewise.operators.chisq import chi2_upper_tail
from tablewise.plans import sales, spend, vectors, visits
from tablewise.sources.libsvm import dense_array


@pytest.mark.parametrize("dof,x", [(1, 3.841458820694124), (2, 5.991464547107979),
                                   (10, 18.307038053275146), (100, 124.34211340400407)])
def test_chi2_tail_at_tabulated_five_percent_points(dof, x):
    assert chi2_upper_tail(np.array([x]), np.array([dof]))[0] == pytest.approx(0.05, rel=1e-9)


def test_chi2_tail_edges():
    got = chi2_upper_tail(np.array([0.0, 5.0, 1e4]), np.array([3, 0, 2]))
    assert got[0] == 1.0 and got[1] == 1.0 and got[2] == pytest.approx(0.0, abs=1e-300)


@pytest.mark.parametrize("dof", [10, 1000, 100_000, 1_000_000, 10_000_000])
def test_chi2_tail_at_many_degrees_of_freedom(dof):
    # For an even number of degrees of freedom the tail is a sum of Poisson probabilities.
    points = dof + np.array([-2.0, 0.0, 3.0]) * (2 * dof) ** 0.5
    steps = np.arange(1, dof // 2)
    logs = np.r_[0.0, np.cumsum(np.log(steps))]
    want = [np.exp(np.r_[0, steps] * np.log(x / 2) - x / 2 - logs).sum() for x in points]
    assert chi2_upper_tail(points, np.full(3, dof)) == pytest.approx(want, rel=1e-5)


def test_sparse_chi_square_matches_spark_ml(spark):
    d = folder("sf0.01")
    ours = {r["feature"]: r for r in vectors.chi_square_feature_test(spark, d).collect()}
    assert sorted(ours) == list(range(692))
    parsed = vectors.parsed(spark, d).filter(F.col("dataset") == "binary_sparse")
    data = parsed.select("label", array_to_vector(dense_array()).alias("features"))
    theirs = ChiSquareTest.test(data, "features", "label", flatten=True).collect()
    assert len(theirs) == 692
    for r in theirs:
        mine = ours[r["featureIndex"]]
        assert mine["dof"] == r["degreesOfFreedom"]
        assert mine["statistic"] == pytest.approx(r["statistic"], rel=1e-9, abs=1e-9)
        assert mine["p_value"] == pytest.approx(r["pValue"], rel=1e-6, abs=1e-12)
        if mine["categories"] == 1:
            assert (mine["statistic"], mine["dof"], mine["p_value"]) == (0.0, 0, 1.0)


def test_visit_chi_square_matches_spark_ml_per_feature(spark):
    d = folder("sf0.01")
    ours = {r["feature"]: r for r in visits.visit_chi_square_test(spark, d).collect()}
    clean = visits.visits(spark, d).withColumn("hour", utc_hour("visited_at"))
    for feature in ("age", "male", "hour"):
        rows = clean.filter(F.col(feature).isNotNull()).select(
            F.col("clicked_on_ad").cast("double").alias("label"),
            array_to_vector(F.array(F.col(feature).cast("double"))).alias("features"))
        r = ChiSquareTest.test(rows, "features", "label", flatten=True).first()
        assert ours[feature]["n"] == rows.count()
        assert ours[feature]["statistic"] == pytest.approx(r["statistic"], rel=1e-9)
        assert ours[feature]["dof"] == r["degreesOfFreedom"]
        # Spark ML reports 1 - CDF, which rounds tiny tails to 0; ours evaluates the tail itself.
        assert ours[feature]["p_value"] == pytest.approx(r["pValue"], rel=1e-6, abs=1e-12)


def test_correlation_matrices_match_numpy(spark):
    d = folder("sf0.01")
    got = {(r["method"], r["feature_i"], r["feature_j"]): r["corr"]
           for r in spend.feature_correlation_matrices(spark, d).collect()}
    pdf = spend.accounts(spark, d).select(*spend.SPEND).toPandas().astype(float)
    pearson = pdf.corr(method="pearson")
    spearman = pdf.rank(method="average").corr(method="pearson")
    assert len(got) == 72
    for a in spend.SPEND:
        for b in spend.SPEND:
            assert got[("pearson", a, b)] == pytest.approx(pearson.loc[a, b], rel=1e-9, abs=1e-12)
            assert got[("spearman", a, b)] == pytest.approx(spearman.loc[a, b], rel=1e-9, abs=1e-12)
            assert got[("pearson", a, b)] == pytest.approx(got[("pearson", b, a)])


def test_visit_correlations_cover_seven_variables(spark):
    got = visits.visit_feature_correlations(spark, folder("sf0.01")).collect()
    assert len(got) == 2 * 49
    assert all(r["corr"] == pytest.approx(1.0) for r in got if r["var_i"] == r["var_j"])


def test_keyed_split_is_stable_and_near_its_share(spark):
    d = folder("sf0.01")
    a = {r["visit_id"]: r["split"] for r in visits.visit_keyed_split(spark, d).collect()}
    shuffled = visits.visit_keyed_split(spark, d)
    b = {r["visit_id"]: r["split"] for r in shuffled.repartition(3).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "train" for v in a.values()) / n
    assert abs(share - 0.7) < 4 * (0.7 * 0.3 / n) ** 0.5


def _within(approx, exact):
    if exact <= 1:
        return approx == exact
    return abs(approx - exact) <= 0.15 * exact


def test_approximate_distinct_counts(spark):
    d = folder("sf0.01")
    got = visits.country_approx_cities(spark, d).collect()
    exact = {r["country"]: r for r in visits.visits(spark, d).groupBy("country").agg(
        F.count_distinct("city").alias("c"), F.count_distinct("ad_topic_line").alias("h")).collect()}
    for r in got:
        assert _within(r["approx_cities"], exact[r["country"]]["c"])
        assert _within(r["approx_headlines"], exact[r["country"]]["h"])
    per_company = sales.company_approx_sellers(spark, d).collect()
    exact_s = {r["company"]: r for r in sales.sales(spark, d).groupBy("company").agg(
        F.count_distinct("person").alias("p"), F.count_distinct("amount").alias("a")).collect()}
    for r in per_company:
        assert _within(r["approx_sellers"], exact_s[r["company"]]["p"])
        assert _within(r["approx_amounts"], exact_s[r["company"]]["a"])
    whole = sales.sales_whole_table_profile(spark, d).first()
    raw = pd.read_parquet(f"{d}/staff_sales.parquet")
    assert _within(whole["approx_distinct_amounts"], raw["amount"].dropna().nunique())
    assert whole["n_amounts"] == raw["amount"].notna().sum()
    assert whole["first_amount"] == raw.sort_values("sale_id")["amount"].iloc[0]


def test_ranks_and_quantiles_by_running_counts(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 3000, p=[0.8, 0.19, 0.01]), "x": rng.integers(-40, 40, 3000).astype(float),
                        "y": np.where(rng.random(3000) < 0.4, 7.5, rng.normal(size=3000))})
    pdf.loc[::50, "y"] = np.nan
    rows = spark.createDataFrame(pdf).withColumn("y", F.nanvl("y", F.lit(None))).repartition(7)
    got = {r["g"]: r for r in ranks.quantiles(rows, ["g"], "x", {"low": 0.25, "mid": 0.5, "top": 1.0}).collect()}
    for g, part in pdf.groupby("g"):
        want = np.quantile(part["x"], [0.25, 0.5, 1.0], method="inverted_cdf")
        assert (got[g]["low"], got[g]["mid"], got[g]["top"]) == tuple(want)
    ranked = ranks.with_mean_ranks(rows, ["x", "y"]).toPandas().sort_values(["x", "y"]).to_numpy()
    want = pdf[["x", "y"]].dropna().rank().sort_values(["x", "y"]).to_numpy()
    assert np.array_equal(ranked, want)
    assert ranks.quantiles(rows.limit(0), ["g"], "x", {"mid": 0.5}).count() == 0
