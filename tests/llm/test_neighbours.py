import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tablewise.llm.neighbours import nearest_neighbours


def test_search_finds_what_all_pairs_give(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 1500)] + 0.6 * rng.normal(size=(1500, 16))).astype(np.float32)
    x[700:1000] = x[5]  # a crowd of copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0], []]
    rows += [(2000 + 20 * i, v, "x") for i, v in enumerate(bad)] + [(None, x[0].tolist(), "x"), rows[20]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    got = nearest_neighbours(spark, df, F.col("vec_id") % 20 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 20):
        near = unit @ unit[q]
        near[q] = -2
        want = sorted(range(1500), key=lambda i: (-round(near[i], 12), i))[:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], near[[r.vec_id for r in mine]])
        hits += len({r.vec_id for r in mine} & set(want))
    assert len(got) == 75 * 5 and hits >= 0.95 * 75 * 5
    assert nearest_neighbours(spark, df.limit(0), F.lit(True)).count() == 0
    few = nearest_neighbours(spark, df.filter("vec_id in (1, 2)"), F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id) for r in few) == [(1, 2), (2, 1)]


def _exact(x, query, n=5):
    """Ids and cosines of the nearest others, from all pairs in double precision."""
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit[query]
    near[query] = -2
    best = np.lexsort((np.arange(len(x)), -near))[:n]
    return best.tolist(), near[best]


def _check(spark, x, step):
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)})
    got = {}
    for r in nearest_neighbours(spark, spark.createDataFrame(table), F.col("vec_id") % step == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    assert sorted(got) == list(range(0, len(x), step))
    for query, rows in got.items():
        ids, near = _exact(x, query)
        assert [r.vec_id for r in rows] == ids and np.allclose([r.score for r in rows], near, rtol=0, atol=1e-12)


def test_nearest_are_found_among_unrelated_vectors(spark):
    """Without clusters, the neighbours of a vector's neighbours say nothing about its own."""
    _check(spark, np.random.default_rng(5).normal(size=(20_000, 64)).astype(np.float32), 400)


def test_nearest_are_found_in_a_crowd_of_slightly_changed_copies(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 64))
    x[300:1200] = x[300] * (1 + 1e-3 * rng.normal(size=(900, 64))) * rng.uniform(0.5, 2, (900, 1))
    _check(spark, x.astype(np.float32), 30)
