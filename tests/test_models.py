"""Fitted models checked by their laws: held-out accuracy floors, exported weights reproducing
probabilities, the naive Bayes closed form, and nearest-centre k-means assignments."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from table_rows import folder
from tablewise.operators import kmeans
from tablewise.plans import clicks, spend, vectors
from tablewise.sources.libsvm import dense_array

D = folder("sf0.01")


def accuracy(df, label="label", prediction="prediction"):
    return df.select(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]


@pytest.fixture(scope="module")
def click_fit(spark):
    model, test = clicks.fit_click_model(spark, D)
    return model, clicks.score_visits(model, test).toPandas(), test


def test_click_model_scores_held_out_visits(spark, click_fit):
    model, scored, test = click_fit
    split = {r["visit_id"]: r["split"] for r in clicks.click_vectors(spark, D).collect()}
    assert set(scored["visit_id"]) == {k for k, v in split.items() if v == "test"}
    assert scored["probability"].between(0, 1).all()
    assert ((scored["probability"] > 0.5).astype(float) == scored["prediction"]).all()
    assert (scored["label"] == scored["prediction"]).mean() >= 0.85
    confusion = clicks.click_confusion(spark.createDataFrame(scored)).collect()
    assert sum(r["n"] for r in confusion) == len(scored) and len(confusion) == 4


def test_click_coefficients_reproduce_probabilities(spark, click_fit):
    model, _, test = click_fit
    terms = {r["term"]: r["weight"] for r in clicks.click_model_coefficients(spark, D).collect()}
    assert terms["daily_time_spent"] < 0 and terms["daily_internet_usage"] < 0 and terms["age"] > 0
    weights = np.array([terms[f] for f in clicks.CLICK_FEATURES])
    rows = clicks.score_visits(model, test).join(
        test.select("visit_id", vector_to_array("features").alias("x")), "visit_id").toPandas()
    x = np.stack(rows["x"].to_numpy())
    expected = 1 / (1 + np.exp(-(terms["intercept"] + x @ weights)))
    assert len(rows) == test.count()
    assert np.allclose(expected, rows["probability"].to_numpy(), rtol=1e-9, atol=0)


@pytest.mark.parametrize("query", ["tree_classifier_training", "forest_classifier_training",
                                   "boosted_classifier_training"])
def test_tree_models_clear_the_floor(spark, query):
    scored = getattr(vectors, query)(spark, D)
    assert accuracy(scored, prediction="predicted_label") >= 0.85
    labels = {r[0] for r in scored.select("predicted_label").distinct().collect()}
    assert labels <= {0.0, 1.0}
    if "probability" in scored.columns:
        assert scored.filter((F.col("probability") < 0.5) | (F.col("probability") > 1)).count() == 0
    report = vectors.held_out_accuracy(scored).first()
    assert report["error_rate"] == pytest.approx(1 - report["accuracy"])


def test_three_class_models(spark):
    assert accuracy(vectors.perceptron_classifier_training(spark, D)) >= 0.90
    assert accuracy(vectors.one_vs_rest_training(spark, D)) >= 0.90


def test_linear_svm_weights_classify_training_vectors(spark):
    terms = vectors.linear_svm_training(spark, D).orderBy("position").collect()
    assert len(terms) == 693 and terms[-1]["term"] == "intercept" and terms[5]["term"] == "f5"
    w = np.array([t["weight"] for t in terms[:-1]])
    b = terms[-1]["weight"]
    data = vectors.parsed(spark, D).filter(F.col("dataset") == "binary_sparse") \
        .select("label", dense_array().alias("d")).toPandas()
    x = np.stack(data["d"].to_numpy())
    assert ((x @ w + b > 0).astype(float) == data["label"].to_numpy()).mean() >= 0.85


def test_naive_bayes_follows_its_closed_form(spark):
    scored = vectors.naive_bayes_training(spark, D).toPandas().set_index("line_id")
    parsed = vectors.keyed_split(vectors.parsed(spark, D).filter(F.col("dataset") == "binary_sparse"),
                                 0.7, vectors.SPLIT_SEED).select("line_id", "label", "split",
                                                                 dense_array().alias("d")).toPandas()
    train, test = parsed[parsed.split == "train"], parsed[parsed.split == "test"]
    x = np.stack(train["d"].to_numpy())
    y = train["label"].to_numpy()
    log_prior = np.log([(np.sum(y == c) + 1) / (len(y) + 2) for c in (0, 1)])
    totals = np.stack([x[y == c].sum(axis=0) for c in (0, 1)])
    theta = np.log((totals + 1) / (totals.sum(axis=1, keepdims=True) + 692))
    xt = np.stack(test["d"].to_numpy())
    scores = xt @ theta.T + log_prior
    prediction = (scores[:, 1] > scores[:, 0]).astype(float)
    assert list(scored.loc[test["line_id"], "prediction"]) == list(prediction)
    top = np.exp(scores.max(axis=1) - np.logaddexp(scores[:, 0], scores[:, 1]))
    assert np.allclose(scored.loc[test["line_id"], "probability"].to_numpy(), top, rtol=1e-9)
    assert (scored["label"] == scored["prediction"]).mean() >= 0.85


def _nearest_law(points, centres):
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def test_sample_points_kmeans_laws(spark):
    got = vectors.sample_points_kmeans(spark, D).orderBy("cluster").collect()
    pts = vectors.parsed(spark, D).filter(F.col("dataset") == "three_class") \
        .select(dense_array().alias("p")).toPandas()
    points = np.stack(pts["p"].to_numpy())
    centres = np.array([r["centre"] for r in got])
    nearest, dist = _nearest_law(points, centres)
    assert [r["size"] for r in got] == [int((nearest == k).sum()) for k in range(2)]
    assert sum(r["cost"] for r in got) == pytest.approx(dist.sum(), rel=1e-9)
    assert all(r["size"] > 0 for r in got)


def test_wholesale_segments_are_nearest_centres(spark):
    assigned, centres = spend.segment_accounts(spark, D)
    pdf = assigned.select(*spend.SPEND, "cluster", "sq_distance").toPandas()
    nearest, dist = _nearest_law(pdf[spend.SPEND].to_numpy(float), np.array(centres))
    assert (nearest == pdf["cluster"].to_numpy()).all()
    assert np.allclose(dist, pdf["sq_distance"].to_numpy(), rtol=1e-12)
    assert spend.segment_cost(assigned).first()["cost"] == pytest.approx(dist.sum(), rel=1e-9)
    assert spend.segment_centres(spark, centres).count() == 18
    profiles = spend.spend_segment_profiles(spark, D).collect()
    assert sum(r["accounts"] for r in profiles) == len(pdf) and len(profiles) == 3


def test_k_sweep_laws(spark):
    rows = spend.kmeans_k_sweep(spark, D).collect()
    n = spend.accounts(spark, D).count()
    costs = {}
    for k in range(2, 9):
        part = [r for r in rows if r["k"] == k]
        assert len(part) == k and all(r["size"] > 0 for r in part)
        assert sum(r["size"] for r in part) == n
        costs[k] = sum(r["cost"] for r in part)
    assert costs[8] < costs[2]


def test_tree_node_export(spark):
    nodes = vectors.tree_node_export(spark, D).toPandas()
    for model, part in nodes.groupby("model"):
        for _, tree in part.groupby("tree"):
            inner = tree[~tree["is_leaf"]]
            assert set(inner["left_child"]) | set(inner["right_child"]) == set(tree["node"]) - {tree["node"].min()}
            assert inner["split_feature"].between(0, 691).all()
    weights = nodes.drop_duplicates(["model", "tree"]).set_index(["model", "tree"])["tree_weight"]
    assert weights.loc["forest"].eq(1.0).all() and len(weights.loc["forest"]) == 10
    boosted = weights.loc["boosted"].sort_index().to_list()
    assert boosted[0] == 1.0 and all(w == pytest.approx(0.1) for w in boosted[1:])


def test_threshold_sweep_counts_match_direct_counts(spark, click_fit):
    _, scored, _ = click_fit
    sweep = {r["threshold"]: r for r in
             clicks.threshold_metrics(spark.createDataFrame(scored), [0.25, 0.5, 0.75]).collect()}
    for t, r in sweep.items():
        hit = scored["probability"] > t
        pos = scored["label"] == 1
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == \
            (int((hit & pos).sum()), int((hit & ~pos).sum()), int((~hit & pos).sum()), int((~hit & ~pos).sum()))
        assert r["accuracy"] == pytest.approx(((hit & pos) | (~hit & ~pos)).mean())
    assert sweep[0.5]["accuracy"] == pytest.approx((scored["label"] == scored["prediction"]).mean())
    full = clicks.click_model_threshold_sweep(spark, D).collect()
    assert len(full) == 19 and all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == len(scored) for r in full)


def test_forest_votes_match_each_tree(spark):
    model, test = vectors.fit_binary_tree_model(spark, D, "forest")
    got = {r["line_id"]: r for r in vectors.forest_classifier_training(spark, D).collect()}
    indexer, forest, decoder = model.stages[1], model.stages[2], model.stages[3]
    rows = indexer.transform(test).select("line_id", "indexed_features").collect()
    labels = decoder.getLabels()
    for r in rows:
        votes = [int(t.predict(r["indexed_features"])) for t in forest.trees]
        counts = [votes.count(c) for c in range(forest.numClasses)]
        mine = got[r["line_id"]]
        assert mine["probability"] == pytest.approx(max(counts) / 10)
        if counts.count(max(counts)) == 1:
            assert mine["predicted_label"] == float(labels[counts.index(max(counts))])


def test_training_rows_fill_their_partitions(spark):
    rows = spark.range(1000).repartition(200)
    for size, parts in ((5000, 3 * spark.sparkContext.defaultParallelism), (25, 40)):
        dealt = clicks.portioned(rows, size)
        counts = dealt.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
        assert len(counts) == parts and max(counts) <= 1000 / parts * 1.5
        assert sorted(r.id for r in dealt.collect()) == list(range(1000))


def test_click_model_is_chosen_without_the_held_out_visits(spark, tmp_path):
    vectors = clicks.click_vectors(spark, folder("sf0.001"))
    rows, model = clicks.select_click_model(vectors)
    counts = dict(vectors.groupBy("split").count().collect())
    assert [r[0] for r in rows] == ["boosted_trees", "forest", "linear_svm", "logistic", "tree"]
    assert all(r[3:5] == (counts["train"], counts["test"]) and (r[5] is None) != r[2] for r in rows)
    best = max(rows, key=lambda r: r[1])
    assert [r for r in rows if r[2]] == [best] and best[5] >= 0.8
    # Held-out labels turned round change the test accuracy alone.
    turned = vectors.withColumn("label", F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(F.col("label")))
    again, _ = clicks.select_click_model(turned)
    assert [r[:5] for r in again] == [r[:5] for r in rows]
    assert next(r[5] for r in again if r[2]) == pytest.approx(1 - best[5])
    path = clicks.save_click_model(model, f"{tmp_path}/model")
    assert [r["feature"] for r in spark.read.parquet(f"{path}/feature_order").orderBy("position").collect()] == clicks.CLICK_FEATURES


def test_clustering_persisted_points_keeps_prepared_vectors(spark, monkeypatch):
    seen, fit = [], kmeans.KMeans.fit
    monkeypatch.setattr(kmeans.KMeans, "fit", lambda self, data: seen.append(data.storageLevel) or fit(self, data))
    points = spark.createDataFrame([(float(i % 2 * 100 + i), 1.0) for i in range(20)], "x double, y double")
    rows = kmeans.k_sweep(points, ["x", "y"], [2])
    assert sorted(r[2] for r in rows) == [10, 10]
    # Spark ML prepares and keeps vectors only for data that isn't persisted itself.
    assert [(level.useMemory, level.useDisk) for level in seen] == [(False, False)]
