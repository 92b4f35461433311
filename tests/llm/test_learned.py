import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablewise.llm import language, quality


def made_up(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"xa": "abcdefé", "xb": "efghijk", "xc": "klmnoпр"}
    rows = [(i, made_up(rng, kinds[lang], rng.choice([8, 30, 3000 if i < 9 else 60])), lang) for i in range(300) for lang in [rng.choice(list(kinds))]]
    docs = spark.createDataFrame([*rows, (300, None, "xa"), (301, "12 -", None), (302, "", "xa"), (None, "ab cd", "xb"), rows[0]], "id long, text string, lang string")
    net = language.learn(docs.filter("id % 3 > 0"), "id", "text", "lang")
    got = docs.select("*", language.language_of(net, F.col("text")).alias("p")).collect()
    known = [r for r in got if r.id is not None and r.id < 300 and r.id % 3 == 0]
    assert np.mean([r.p.lang == r.lang for r in known]) > 0.95 and all(0 <= r.p.score <= 1 for r in got)
    assert {(r.p.lang, r.p.score) for r in got if r.id is not None and r.id >= 300} == {("und", 0.0)}
    nothing = language.learn(docs.limit(0), "id", "text", "lang")
    assert docs.limit(3).select(language.language_of(nothing, F.col("text")).alias("p")).distinct().first().p.lang == "und"


def test_back_propagation_equals_differences():
    rng = np.random.default_rng(2)
    way = [rng.normal(size=(9, 256)), rng.normal(size=(9, 3)), rng.normal(size=(3, 1))]
    codes, pull = rng.integers(0, 256, (5, 4)), rng.normal(size=(5, 3, 4))
    loss = lambda: float((language._read(way, codes) * pull).sum())
    trace = []
    language._read(way, codes, trace)
    for weights, grad in zip(way, language._unroll(way, codes, trace, pull)):
        for at in [(int(rng.integers(weights.shape[0])), int(rng.choice(codes.ravel())) % weights.shape[1]) for _ in range(4)]:
            kept = weights[at]
            weights[at] = kept + 1e-2
            high = loss()
            weights[at] = kept - 1e-2
            assert (high - loss()) / 2e-2 == pytest.approx(grad[at], rel=0.02, abs=2e-3)
            weights[at] = kept


def test_quality_from_good_and_unlabelled_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):  # a quarter of the made-up texts is bad
        good = rng.random() < 0.75
        text = made_up(rng, "abcdefgh", rng.randrange(20, 90))
        rows.append((i, text if good else text.replace(" ", "*** "), int(good)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "abc def")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5 and q] + [(900, None)], "doc_id long, quality int")
    scorer = quality.learn(docs.filter("doc_id % 5 > 0"), labels)
    assert scorer.prior == pytest.approx(0.75, abs=0.08)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_of(scorer, F.col("text")).alias("s")).collect()}
    assert np.mean([(got[i] >= 0.3) == bool(q) for i, _, q in rows if i % 5 == 0]) > 0.95
    assert all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]
    assert quality.learn(docs.limit(0), labels).prior == 0.5
