import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tablewise.llm import bpe, codes

RANKS = Path(bpe.default_path()).read_bytes()
KINDS = ["ab", "aab ", "abcdefgh 'srvel12\n\t  ", "éüß中文 日\U0001f600", "the ing and  tion ", "=-_ \r\n"]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})


def _texts(n, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choices(rng.choice(KINDS), k=rng.randrange(60))) for _ in range(n)]


def test_tokens_equal_merging_by_rank(spark, reference):
    texts = [None, "", " ", "a" * 5000, "\n" * 3000 + " x", "中" * 2000, "don't we'll 'tis x'", "<|endoftext|>", *_texts(3000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(2, " ", "old")], "doc_id long, text string, ids string")
    rows = bpe.encode_documents(spark, docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 2])
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert bpe.encode_documents(spark, docs.limit(0)).count() == 0


def test_unknown_ids_are_an_error(spark):
    ids = spark.createDataFrame([(None,), (b"",), (np.array([64, 64], "<u4").tobytes(),)], "ids binary")
    assert [r[0] for r in ids.select(bpe.decoded(spark, F.col("ids"), RANKS)).collect()] == [None, b"", b"aa"]
    with pytest.raises(PythonException, match="no token"):
        ids.select(bpe.decoded(spark, F.lit(b"\xff\xff\xff\x00"), RANKS)).collect()


def test_edits_and_appends_keep_the_encoding(reference):
    vocabulary, rng = bpe.Vocabulary(bpe.read_ranks(RANKS)), random.Random(8)
    for text, more in zip(_texts(300), _texts(300, seed=5)):
        kept = bpe.EditableText(vocabulary, text)
        for _ in range(6):
            start = rng.randrange(len(kept.text) + 1)
            stop = min(len(kept.text), start + rng.choice([0, 0, 1, 2, 9]))
            part = more[:rng.choice([0, 1, 2, 20])]
            kept.append(part) if rng.random() < 0.3 else kept.replace(start, stop, part)
            assert kept.ids() == reference.encode_ordinary(kept.text)


def test_a_full_book_forgets_and_goes_on():
    words = [f"w{i}" for i in range(500)]
    book = codes.CodeBook(lambda w: [int(w[1:])] * (int(w[1:]) % 3), limit=20_000)
    for at in range(0, 500, 50):
        some = words[at:at + 50] + words[:at:7]
        values, ends = book.codes(some)
        want = [[int(w[1:])] * (int(w[1:]) % 3) for w in some]
        assert [x.tolist() for x in np.split(values, ends[:-1])] == want
        assert book.size < 2 * 20_000
    assert len(book.known) < 500
