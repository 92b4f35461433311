import random

import numpy as np
import xxhash
from tablewise.llm import simhash
from tablewise.llm.components import connected_components


def by_hand(text, k=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(codes, ids, max_bits):
    """Smallest id of each item's component, by comparing all pairs."""
    part = list(range(len(codes)))

    def top(x):
        while part[x] != x:
            x = part[x]
        return x
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= max_bits:
                part[top(i)] = top(j)
    low = {}
    for i, n in enumerate(ids):
        low[top(i)] = min(low.get(top(i), n), n)
    return [low[top(i)] for i in range(len(codes))]


def test_fingerprint_equals_bit_counts():
    for text in (None, "", " \n", "One", "a b", "a b c", "ÄB c D\x0be f A B C", "x y z " * 50):
        assert simhash.fingerprint(text) == by_hand(text)


def test_search_finds_all_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    near = base[rng.integers(0, 30, 900)] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    codes = np.unique(np.r_[base, near])
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    got = {(int(a), int(b)) for i, j in simhash.close_pairs(codes, 2) for a, b in zip(i, j)}
    want = {(i, j) for j in range(len(codes)) for i in range(j) if int(codes[i] ^ codes[j]).bit_count() <= 2}
    assert got == want


def test_documents_equal_all_pairs(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(50)]
    rows = [(-1, None), (5, ""), (6, "One"), (7, "one")]
    for i in range(60):  # made-up texts: each base with copies that differ in a word or two
        base = random.choices(words, k=random.choice([2, 30, 400]))
        for j in range(3):
            text = list(base)
            text[random.randrange(len(text))] = "changed"
            rows.append((100 + 3 * i + j, " ".join(text)))
    rows.append(rows[-1])
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    want = [by_hand(t) for _, t in rows]
    parts = groups_by_hand(want, [i for i, _ in rows], 2)
    for size in (simhash.NODE_SIZE, 2):  # a small node size splits every node
        got = sorted(map(tuple, simhash.near_duplicates(spark, docs, node_size=size).collect()))
        assert got == sorted((i, f"{c:016x}", p) for (i, _), c, p in zip(rows, want, parts))
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7), (1001, 1000)]
    got = dict(map(tuple, connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}
