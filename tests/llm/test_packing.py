import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tablewise.llm import packing
from tablewise.llm.tokens import default_path
from tokenizers import Tokenizer


def check_sequences(rows, capacity):
    """Every piece has its own place and no sequence has a gap or too many tokens."""
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_few_sequences_for_many_lengths(spark):
    rng = np.random.default_rng(2)
    for capacity, lengths in ((100, np.r_[rng.integers(1, 101, 4000), [100] * 50]), (100, [34] * 300), (4096, np.minimum(4096, rng.lognormal(6.5, 1, 5000).astype(int) + 1)), (64, [40])):
        pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id long, length long")
        rows = packing.pack(spark, pieces, capacity).collect()
        assert sorted(r.id for r in rows) == list(range(len(lengths)))
        used = check_sequences(rows, capacity)
        least = max(-(-int(np.sum(lengths)) // capacity), int((np.array(lengths) * 2 > capacity).sum()), -(-len(lengths) // (capacity // int(min(lengths)))))
        assert used <= least * 1.01 + 2
    assert packing.pack(spark, pieces.limit(0)).count() == 0


def test_pieces_hold_the_tokenizer_s_ids(spark):
    whole = Tokenizer.from_file(default_path())
    texts = [None, "", " ", "It's we'll DON'T 12ab3 a.. b,. ,", "ΑΣ Σ İstanbul ǅ é é x y.", "<|endoftext|> a<|ENDOFTEXT|>",
             "A\x1cB\x85c ıI ŉ ß ẞ ſ", "日本語 한국", "a\x0bb\x00c ​ d", "word " * 9000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(1, "")], "doc_id long, text string")
    pieces = packing.token_pieces(spark, docs)
    rows = pieces.withColumn("crc", F.crc32("ids")).collect()
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        if i == 1:
            assert [bytes(r.ids) for r in mine] == [ids.tobytes()] * 2
            continue
        assert b"".join(bytes(r.ids) for r in mine) == ids.tobytes()
        assert [r.start for r in mine] == list(range(0, len(ids), 4096)) and all(r.length == 4096 for r in mine[:-1])
        assert all(r.crc == zlib.crc32(bytes(r.ids)) for r in mine)
    packed = packing.pack(spark, pieces.drop("ids")).collect()
    assert check_sequences(packed, 4096) == 3 and os.path.basename(default_path()) == "word_bpe_49k.json"
