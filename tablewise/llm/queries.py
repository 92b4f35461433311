"""Queries that apply the corpus operators to the tables of a folder, one function (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import archives, bpe, language, lexical, mixing, neighbours, packing, passages, quality, rules, simhash


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rules.judge(spark, _table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(spark, _table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    net = language.learn(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.language_of(net, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from good and unlabelled ones of four fifths."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    seen = ~held_out(F.col("doc_id"))
    scorer = quality.learn(docs.filter(seen), labels.filter(seen))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_of(scorer, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4096."""
    return packing.packed_documents(spark, _table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(spark, _table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere."""
    cut = passages.remove_repeats(spark, _table(spark, folder, "documents"))
    n_bytes = F.length("data").cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.length("kept").cast("long").alias("n_kept"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all pages, written to web archives and read back."""
    return archives.archive_pages(spark, _table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    return mixing.mix(spark, _table(spark, folder, "documents"))[0]


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level tokens of every document and the bytes that they decode to, as digests."""
    coded = bpe.encode_documents(spark, _table(spark, folder, "documents"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for the text of each benchmark item."""
    return lexical.search(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
