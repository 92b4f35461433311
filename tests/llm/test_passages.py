import random
from collections import Counter

import numpy as np
from tablewise.llm import passages


def cut_by_hand(texts, length):
    """Kept bytes of each text, from a count of all strings of that length."""
    datas = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


def made_up_texts(seed, length):
    """Random texts over few letters with shared passages, copies, periodic stretches and odd cases."""
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choices("abcé", k=n))
    shared = [word(n) for n in (length // 2, length - 3, length, length + 9, 3 * length, 5 * length)]
    texts = [None, "", "ab", "a" * (4 * length), "xy" * (2 * length), "a" * (length + 1), word(9 * length)]
    for _ in range(50):
        texts.append(word(rng.randrange(2 * length)) + rng.choice(shared) + word(rng.randrange(length)) + rng.choice(shared + [""]))
    return texts + texts[-6:-3]


def test_suffix_order_sorts_both_ways():
    rng = random.Random(5)
    texts = sorted({"".join(rng.choices("ab", k=rng.randrange(1, 30))).encode() for _ in range(200)})
    rng.shuffle(texts)
    groups = np.sort(np.array([rng.randrange(8) for _ in texts]))
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    hashes = passages.PrefixHashes(data)
    for step, at, key in ((1, ends - sizes, lambda t: t), (-1, ends, lambda t: t[::-1])):
        order = passages.suffix_order(hashes, data, at, sizes, groups, step)
        assert [texts[i] for i in order] == [t for g in range(8) for t in sorted((t for t, h in zip(texts, groups) if h == g), key=key)]


def test_large_groups_give_one_row_per_run_of_starts():
    # Every text shares its first byte with some texts and its last byte with others, and all between with all.
    length, anchor = 40, "anchor of ten".encode()[:10]
    texts = [bytes([a]) + b"l" * 29 + anchor + b"r" * 29 + bytes([b]) for a in range(20) for b in range(20)]
    before, groups = np.full(400, 30), np.zeros(400, np.int64)
    found = passages.repeated_starts(texts, before, groups, length)
    assert sorted(found) == [(i, 0, 30) for i in range(400)]
    # Other bytes in the middle part some texts, so that only nearer or farther starts repeat.
    rng = random.Random(3)
    texts = list({bytes(rng.choices(b"xy", k=3)) + b"l" * 12 + bytes(rng.choices(b"xyz", k=15)) + anchor + bytes(rng.choices(b"xy", k=5)) + b"r" * 20
                  + bytes(rng.choices(b"xyz", k=5)) for _ in range(60)} | {text[:45] + bytes([c]) * 25 for text in texts[:9] for c in b"rs"})
    before, groups = np.full(len(texts), 30), np.zeros(len(texts), np.int64)
    counts = [Counter(t[30 - back:30 - back + length] for t in texts) for back in range(31)]
    want = {(i, back) for i, t in enumerate(texts) for back in range(31) if counts[back][t[30 - back:30 - back + length]] > 1}
    found = passages.repeated_starts(texts, before, groups, length)
    assert {(i, back) for i, low, high in found for back in range(low, high + 1)} == want


def test_removal_equals_all_strings(spark, monkeypatch):
    for seed, length, block, size in ((1, 40, 1 << 20, 8192), (2, 24, 256, 5)):  # small limits cut texts and split groups
        monkeypatch.setattr(passages, "BLOCK", block)
        texts = made_up_texts(seed, length)
        docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0)], "doc_id long, text string, spans int")
        want = cut_by_hand([*texts, texts[3]], length)
        got = passages.remove_repeats(spark, docs, length, group_size=size).collect()
        assert sorted(((r.doc_id or 0), bytes(r.kept)) for r in got) == sorted(zip([*range(len(texts)), 3], want))
        for r in got:
            assert len(r.data) == len(r.kept) + sum(s.stop - s.start for s in r.spans)
    assert passages.remove_repeats(spark, docs.limit(0)).count() == 0
