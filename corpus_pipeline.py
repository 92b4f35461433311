"""A text corpus from raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept. Stages are written as tables in the shared
checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm import language, mixing, packing, passages, simhash
from tablewise.llm.queries import held_out
from tablewise.llm.scratch import stored

#: Bytes of a repeated passage. Fifty words are seldom shorter in European languages.
PASSAGE = 240


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts that are null or have no letter are rejected.

    Where no language could be learned, all others stay, with an unknown one."""
    net = language.learn(docs.filter(~held_out(F.col("doc_id"))))
    named = docs.withColumn("lang", language.language_of(net, F.col("text"))["lang"])
    return named.filter(F.col("text").rlike(r"\p{L}"))


def row_key(docs: DataFrame) -> Column:
    """Tells all different rows apart and orders them by id, null last, then by a hash of the whole row."""
    # A hash passes over nulls, so it also gets their places.
    whole = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns), *(F.col(f"`{c}`").isNull() for c in docs.columns))
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", whole.alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the first by ``row_key``; of equal rows, any one."""
    keyed = docs.withColumn("key", row_key(docs))
    groups = simhash.near_duplicates(spark, keyed, id_col="key")
    first = keyed.join(groups.select(F.col("component_id").alias("key")).distinct(), "key", "left_semi")
    return first.dropDuplicates(["key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of about fifty words that occur elsewhere out of the texts; documents that lose all text go.

    A character that a cut splits goes as a whole."""
    cut = passages.remove_repeats(spark, docs, PASSAGE)
    # Broken characters become U+FFFD; those that the text held before are set aside meanwhile.
    aside, back = [("\x01", "\x01a"), ("\ufffd", "\x01b")], [("\ufffd", ""), ("\x01b", "\ufffd"), ("\x01a", "\x01")]
    swap = lambda text, pairs: reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), pairs, text)
    whole = swap(F.make_valid_utf8(swap(F.col("kept").cast("string"), aside)), back)
    text = F.when(F.size("spans") == 0, F.col("data").cast("string")).otherwise(whole)
    rows = cut.withColumn("text", text).filter((F.length("text") > 0) | (F.size("spans") == 0)).withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(*(F.col(c) if c in ("text", "n_chars") else F.col(f"row.`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their target weights.

    A document comes as often as the mix takes its first word. Equal rows come as often as all of them
    together."""
    keyed = docs.withColumn("key", row_key(docs))
    starts = mixing.mix(spark, keyed, id_col="key")[0].groupBy("key").agg(F.sum("starts").cast("int").alias("starts")).filter("starts > 0")
    repeated = keyed.dropDuplicates(["key"]).join(starts, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("starts"))))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens, ``ids``, in as few sequences of 4096 as possible.

    ``copy`` numbers equal pieces of equal documents from 1."""
    packed = packing.packed_documents(spark, docs, with_ids=True)
    equal = Window.partitionBy("doc_id", "piece", "length", "ids_crc32").orderBy("sequence_id", "offset")
    return packed.withColumn("copy", F.row_number().over(equal))


STAGES = [
    ("language", name_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
