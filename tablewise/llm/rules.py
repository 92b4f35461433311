"""Quality rules for texts, run as a cascade that leaves a text at the first rule it fails.

On a sample, every rule is timed and its rejections are counted. Rules then run in the order of rejections
per cost, so that cheap rules that reject much spare most texts the dear ones. The order changes only the
time that a run takes and which failed rule is named, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import split_words

#: Texts that the order of rules is estimated on, and the longest text among them.
SAMPLE, SAMPLE_LENGTH = 400, 50_000
# Room for a word's number beside the hash of the window that starts there.
_PLACE = (1 << 28) - 1


def with_measures(docs: DataFrame, text: Column) -> DataFrame:
    """Add what the rules read: ``words``, ``lines`` that hold a word, and the counts ``n_words``,
    ``word_chars``, ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier
    one) and ``n_repeat_words`` (words in three-word windows that the text holds more than once).

    Windows are hashed and sorted; those with an equal neighbour are compared word by word."""
    text = F.coalesce(text, F.lit(""))
    place = lambda key: key.bitwiseAND(F.lit(_PLACE)).cast("int")
    window = lambda i: [F.get("words", i + k) for k in range(3)]
    hashed = F.transform(F.sequence(F.lit(0), F.col("n_words") - 3), lambda i: F.xxhash64(*window(i)).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))
    def equal_neighbours(items: str, same: Callable[[Column, Column], Column], give: Callable[[Column], Column]) -> Column:
        following = F.slice(items, F.lit(2), F.size(items))
        return F.array_distinct(F.flatten(F.array_compact(F.zip_with(items, following, lambda a, b: F.when(same(a, b), F.array(give(a), give(b)))))))
    exact = F.transform("_near", lambda i: F.struct(F.array(*window(i)).alias("w"), i.alias("i")))
    repeated = equal_neighbours("_exact", lambda a, b: a["w"] == b["w"], lambda a: a["i"])
    covered = F.transform("_starts", lambda i, j: F.least(F.lit(3), F.coalesce(F.get("_starts", j + 1) - i, F.lit(3))))
    steps = [
        {"words": split_words(text), "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))},
        {"n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
         "n_symbols": (F.length(text) - F.length(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), "#*$%&|<>", text))).cast("long"),
         "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")},
        {"_keys": F.sort_array(F.when(F.col("n_words") >= 3, hashed).otherwise(F.array().cast("array<bigint>")))},
        {"_near": equal_neighbours("_keys", lambda a, b: F.shiftright(a.bitwiseXOR(b), 28) == 0, place)},
        {"_exact": F.sort_array(exact)},
        {"_starts": F.sort_array(repeated)},
        {"n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)},
    ]
    return reduce(DataFrame.withColumns, steps, docs).withColumn("n_words", F.col("n_words").cast("long")).drop("_keys", "_near", "_exact", "_starts")


def base_failed() -> Column:
    """Under 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


#: Rules by name: true for a text to reject. All are shares, so a text's length doesn't matter.
RULES: dict[str, Callable[[Column], Column]] = {
    "symbols": lambda text: 10 * F.col("n_symbols") > 3 * F.col("n_words"),
    "word length": lambda text: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
    "repeated lines": lambda text: 2 * F.col("n_dup_lines") > F.size("lines"),
    "capitals": lambda text: 2 * F.length(F.regexp_replace(text, r"\P{Lu}+", "")) > F.length(F.regexp_replace(text, r"\P{L}+", "")),
    "no letters": lambda text: 10 * F.size(F.filter("words", lambda w: w.rlike(r"\p{L}"))) < 7 * F.col("n_words"),
    "cut lines": lambda text: 10 * F.size(F.filter("lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))) > 3 * F.size("lines"),
    "bullets": lambda text: 10 * F.size(F.filter("lines", lambda x: x.rlike(r"^\s*[-•*‣]"))) > 9 * F.size("lines"),
}


def rule_order(spark: SparkSession, texts: DataFrame, rules: dict[str, Callable[[Column], Column]]) -> list[str]:
    """Rule names by rejections per second on a sample of a single text column, best first.

    The sample is at most SAMPLE texts of up to SAMPLE_LENGTH characters from the first partitions that
    have them, so estimating costs the same for a table of any size. An empty sample keeps the order."""
    name = texts.columns[0]
    rows = texts.filter(F.length(name) <= SAMPLE_LENGTH).take(SAMPLE)
    if not rows:
        return list(rules)
    sample = with_measures(spark.createDataFrame(rows, texts.schema).coalesce(1), F.col(name)).persist()
    sample.count()

    worth = {}
    try:
        for rule, rejects in {"": lambda text: F.lit(False), **rules}.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects(F.col(name)))).first()[0]
            worth[rule] = rejected, time.perf_counter() - began
    finally:
        sample.unpersist()
    idle = worth.pop("")[1]
    return sorted(rules, key=lambda r: -(worth[r][0] + 0.5) / max(worth[r][1] - idle, 1e-3))


def judge(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          rules: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One row per document: id, the measures' counts, ``base_failed``, ``failed_rule`` and ``kept``.

    Texts that fail the base test are rejected first; the others run through the rules until one rejects
    them. failed_rule is null for kept texts and those that fail the base test. Null and empty texts have no
    words and fail the base test; equal rows are judged each; an empty table gives none."""
    rules = RULES if rules is None else rules
    order = rule_order(spark, docs.select(F.col(text_col).alias("text")), rules)
    measured = with_measures(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), F.col("text"))
    cascade = F.when(base_failed(), F.lit(None).cast("string"))
    for rule in order:
        cascade = cascade.when(rules[rule](F.col("text")), F.lit(rule))
    judged = measured.withColumns({"base_failed": base_failed(), "failed_rule": cascade})
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "failed_rule", (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"))
