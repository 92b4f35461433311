import random
from collections import Counter, defaultdict

import pytest
from tablewise.llm import mixing


def targets_by_hand(sizes, weights, passes=3):
    """Share by weight and hand on what exceeds a source's limit, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s for s in open_ if share[s] > passes * sizes[s]}
        if not over:
            return full | share
        full |= {s: passes * sizes[s] for s in over}
        open_ -= over
    return full


def test_mix_meets_its_targets(spark):
    random.seed(4)
    rows = [(i, " x\n" * random.choice([0, 1, 5, 40, 300]), random.choice("aaaaaabcdZé")) for i in range(900)]
    rows += [(900, None, "a"), (901, "one two", None), (902, "", "empty"), (903, "w " * 7000, "c"), rows[5], (None, "null id", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, source = Counter(), {}
    for i, text, name in rows:
        sizes[name] += len((text or "").split())
        source[i] = name
    want = targets_by_hand(sizes, (1, 2, 3))
    documents, schedule = mixing.mix(spark, docs, block=64)
    got = documents.collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        name = source[r.doc_id]
        assert r.source_size == sizes[name] and r.target == pytest.approx(want[name])
        assert 0 <= r.taken <= 3 * r.size
        taken[name] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5001 for s in want)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(spark, docs.repartition(5), block=64)[0].collect()), key=str)
    plan = sorted(schedule.collect(), key=lambda r: (r.time, r.from_word))
    assert sum(r.n_words for r in plan) == sum(taken.values())
    half = defaultdict(int)  # each half of the schedule holds every source in near its share
    for r in plan:
        if r.time < max(p.time for p in plan) / 2:
            half[source[r.doc_id]] += r.n_words
    assert all(abs(half[s] - taken[s] / 2) <= 4 * 64 + 0.03 * taken[s] for s in taken)


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, text string, source string")
    assert [tuple(r) for r in mixing.mix(spark, docs)[0].collect()] == [(1, 0, 0, 0.0, 0, 0)]
    assert mixing.mix(spark, docs.limit(0))[0].count() == 0
