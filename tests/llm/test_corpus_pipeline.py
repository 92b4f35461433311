import random

import corpus_pipeline
import numpy as np
from tablewise.llm.tokens import default_path
from tokenizers import Tokenizer

COLUMNS = "doc_id long, text string, lang string, source string"


def _texts(n):
    """Unlike texts of made-up words."""
    rng = random.Random(4)
    return [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(120)) for _ in range(n)]


def test_each_text_is_kept_once_whatever_its_id(spark):
    a, b, c, d, e = _texts(5)
    rows = [(1, a, "x", "s"), (1, a, "x", "s"), (2, a, "x", "s"), (3, b, "x", "s"), (3, c, "x", "s"), (None, d, "x", "s"),
            (None, e, None, "x"), (None, e, "x", None), (None, a, "x", "s"), (None, e, "x", None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = sorted([(a, 1), (b, 3), (c, 3), (d, None), (e, None)])
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == want
    whole = corpus_pipeline.cut_repeated_passages(spark, kept.selectExpr("*", "length(text) n_chars"), "")
    assert sorted((r.text, r.doc_id) for r in corpus_pipeline.mix_sources(spark, whole.drop("source").selectExpr("*", "'s' source"), "").collect()) == want


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "some words", None, "s"), (2, "12 :-)\n", None, "s"), (3, None, None, "s"), (4, "\n1 \u00e9", None, "s"), (None, "\u4e2d", None, "s"), (5, "", None, "s")]
    named = corpus_pipeline.name_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted((r.text, r.lang) for r in named.collect()) == [("\n1 \u00e9", "und"), ("some words", "und"), ("\u4e2d", "und")]


def test_cuts_drop_only_the_characters_that_they_split(spark):
    a, b, shared = _texts(3)
    # The passages share the last byte of \u00e9 and \u0169, and what follows.
    rows = [(1, f"{a}\ufffd \x01\x01a\x01b\u00e9{shared}", "x", "s"), (2, f"{b}\u0169{shared}", "x", "s"), (3, "", "x", "s"), (4, shared, "x", "s")]
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "length(text) n_chars")
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert cut == {1: f"{a}\ufffd \x01\x01a\x01b", 2: b, 3: ""}


def test_passages_of_over_fifty_words_are_cut(spark):
    a, b, c = _texts(3)
    shared = " ".join("some made up words of the usual length".split() * 7)[:300]  # over fifty words, made up for the test
    rows = [(1, f"{a} {shared}", "x", "s"), (2, f"{shared} {b}", "x", "s"), (3, c, "x", "s")]
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "length(text) n_chars")
    cut = {r.doc_id: r.text.strip() for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert len(shared.split()) > 50 and cut == {1: a, 2: b, 3: c}


def test_all_stages_give_token_sequences(spark, tmp_path):
    texts = _texts(60)
    rows = [(i, t, "xx" if i % 2 else "yy", "small" if i < 5 else "large") for i, t in enumerate(texts)]
    rows += [(60, texts[7] + " more", "xx", "large"), (61, None, "xx", "large"), (62, "12 34", None, "small")]
    spark.createDataFrame(rows, COLUMNS).selectExpr("*", "length(text) n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = Tokenizer.from_file(default_path())
    assert {r.doc_id for r in packed} <= set(range(60)) and len({r.doc_id for r in packed if r.doc_id < 5}) == 5
    assert len({(r.doc_id, r.copy, r.piece) for r in packed}) == len(packed) and max(r.copy for r in packed) > 1
    for r in packed:
        assert np.frombuffer(r.ids, "<u4").tolist() == [*whole.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert r.length * 4 == len(r.ids) and r.offset + r.length <= 4096
