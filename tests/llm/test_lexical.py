import math
import random
import re
from collections import Counter

import numpy as np
from tablewise.llm import lexical


LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(lexical.TERM, (text or "").translate(LOWER))


def ranked_by_hand(docs, items, best):
    """(item, rank, doc, score) from the formula, for every pair."""
    counts = [(doc, Counter(words(text))) for doc, text in docs]
    counts = [(doc, c, c.total()) for doc, c in counts if c]
    n_docs, total = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c, n in counts:
            m = 75 + 25 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text) if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return out


def _corpus(n):
    """Made-up texts over a few hundred terms, with odd ones, ties and copies."""
    rng = random.Random(9)
    terms = ["".join(rng.choices("abcdé1", k=rng.randrange(1, 6))) for _ in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(terms, weights, k=rng.choice([1, 5, 40, 300, 3000]))).title() for _ in range(n)]
    texts += [None, "", " ,;", "B\x00a_b", "Straße ÄÖ ПРИВЕТ привет", "a " * 70_000, terms[399], terms[399]]
    items = [(i, " ".join(rng.choices(terms, k=12))) for i in range(30)]
    return list(enumerate(texts)), [*items, (90, None), (91, "?!"), (92, "unheardof"), (93, terms[399] + " " + terms[399]), (94, "привет ÄÖ")]


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    docs, items = _corpus(700)
    want = ranked_by_hand(docs, items, 5)
    for size in (1 << 20, 2000):  # small groups of queries are searched for one after the other
        monkeypatch.setattr(lexical, "GROUP_BYTES", size)
        found = lexical.search(spark, spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int"), spark.createDataFrame([*items, items[0]], "item_id long, text string"), best=5)
        assert sorted(tuple(r) for r in found.collect()) == want
    assert lexical.search(spark, spark.createDataFrame(docs[:3], "doc_id long, text string").limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical.search(spark, spark.createDataFrame(docs[:3], "doc_id long, text string"), spark.createDataFrame(items[-4:-3], "item_id long, text string")).schema.names == ["item_id", "rank", "doc_id", "score"]


def test_repeated_rows_are_ranked_each(spark):
    docs = spark.createDataFrame([(1, "rare word"), (1, "rare word"), (2, "rare"), (None, "word rare rare"), *((9, "other") for _ in range(20))], "doc_id long, text string")
    rows = lexical.search(spark, docs, spark.createDataFrame([("q", "rare")], "item_id string, text string")).collect()
    assert sorted((r.rank, r.doc_id) for r in rows) == [(1, None), (2, 2), (3, 1), (4, 1)]


def test_bounds_are_never_too_low():
    docs, items = _corpus(200)
    texts = [(t or "").encode() for _, t in docs]
    owner, entries, n = lexical._entries(texts)
    there = np.zeros((1 << 13, len(texts)), bool)
    there[lexical._bits(entries, 1 << 13), owner[:, None]] = True
    held = Counter(t for _, text in docs for t in set(words(text)))
    queries = lexical.Queries([(i, words(t)) for i, t in items], dict(held), int((n > 0).sum()), int(n.sum()))
    bounds = queries.bounds(np.packbits(there, axis=1), n, lexical._term_hashes(queries.vocabulary))
    place = {item: i for i, item in enumerate(queries.items)}
    close = [bounds[place[item], doc] / score for item, _, doc, score in ranked_by_hand(docs, items, len(docs))]
    assert min(close) >= 1 and np.median(close) < 1.3
