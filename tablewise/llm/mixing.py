"""A training mix of sources by weight, as an evenly spread schedule of blocks of words.

Each source's documents are shuffled and laid end to end, and the line is cut into blocks of equal size.
Slots of the schedule are van der Corput points: their values, mapped through the sources' cumulative
shares, say which source a slot belongs to, and any stretch of the schedule holds each source in near its
share. A source's n-th slot in time takes its n-th block; after the last block its next pass begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import stored
from .words import split_words

#: Words of a block, and how often a document may be taken at most.
BLOCK, PASSES = 4096, 3
#: Documents, blocks or slots of a source that one window sorts, about.
_STRETCH = 4096


def source_targets(sizes: DataFrame, weights: Sequence[int], passes: int = PASSES) -> DataFrame:
    """Add ``number`` (order by source name, null last), ``weight`` and ``target`` to (source, source_size).

    Weights repeat in that order. Targets share the sum of all sizes by weight. None exceeds ``passes``
    times its source's size: what is over goes to the others by weight. So each target is its weight times
    one level, or its limit; the level is the largest that any number of full sources leaves for the rest."""
    limit = passes * F.col("source_size")
    numbered = (sizes.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1)))
    by_need = Window.orderBy(limit / F.col("weight"), "number")
    earlier, later = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    levels = numbered.withColumn("level", left / F.sum("weight").over(later))
    level = F.max("level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(limit.cast("double"), level * F.col("weight"))).drop("level")


def _running(df: DataFrame, by: str, stretch: Column, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``by``.

    Rows of a key are summed by stretch first, so that no window holds a whole hot key."""
    rows = df.withColumn("_stretch", stretch)
    sums = rows.groupBy(by, "_stretch").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(by, "_stretch", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(by, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return rows.join(sums, [by, "_stretch"]).withColumn(name, F.col("_before") + F.col("_within")).drop("_stretch", "_before", "_within")


def _schedule(sources: DataFrame, slots: int, block: int) -> DataFrame:
    """Slots (number, time, block, upto): the block that a source's slot takes, and how many of its words.

    ``sources`` has number, source_size, quota, needed slots and the slots before its first one."""
    bits = max(1, (slots - 1).bit_length())
    parts = sources.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("needed") - 1) / _STRETCH)))).repartition("number", "part")
    rows = parts.withColumn("slot", F.explode(F.sequence(F.col("part") * _STRETCH, F.least("needed", (F.col("part") + 1) * _STRETCH) - 1)))
    # The slot's place among all shares, read as binary digits from the other end, is its time.
    point = F.floor((F.col("first") + F.col("slot")).cast("decimal(20,0)") * F.lit(1 << bits).cast("decimal(17,0)") / F.lit(slots)).cast("long")
    rows = rows.withColumn("time", F.conv(F.reverse(F.lpad(F.bin(point), bits, "0")), 2, 10).cast("long"))
    spread = F.floor(F.col("time") / max(1, (1 << bits) * _STRETCH // slots))
    ranked = _running(rows.drop("part", "slot"), "number", spread, ["time"], F.lit(1), "turn")
    a_pass = F.ceil(F.col("source_size") / block)
    at = F.col("turn") % a_pass
    left = F.col("quota") - F.floor(F.col("turn") / a_pass) * F.col("source_size") - at * block
    return ranked.select("number", "time", at.alias("block"), F.least(left, F.lit(block)).alias("upto"))


def mix(spark: SparkSession, docs: DataFrame, weights: Sequence[int] = (1, 2, 3), id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", block: int = BLOCK, passes: int = PASSES) -> tuple[DataFrame, DataFrame]:
    """(documents, schedule) of a mix that is as long as all documents together.

    documents has a row per document: id, ``size`` in words, ``source_size``, the source's ``target`` and
    ``taken``, the words that the mix takes, repeats counted, and ``starts``, how often it takes the first.
    schedule has ``time`` (its order), id, ``from_word`` and ``n_words`` for each stretch of a document.
    A source's taken words are its target, rounded. A null source is one; null and empty texts have size 0
    and are never taken; equal rows are separate documents; an empty table gives none. Reruns agree."""
    size = F.size(split_words(F.col(text_col))).cast("long")
    sized = stored(spark, docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, passes)
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    whole, rest = F.floor(F.col("quota") / F.col("source_size")), F.col("quota") % F.col("source_size")
    needed = F.when(F.col("source_size") > 0, whole * F.ceil(F.col("source_size") / block) + F.ceil(rest / block)).otherwise(0)
    first = F.sum("needed").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    sources = stored(spark, sources.withColumn("needed", needed).withColumn("first", F.coalesce(first, F.lit(0))), "sources")
    n_docs, slots = sized.count(), sources.agg(F.coalesce(F.sum("needed"), F.lit(0))).first()[0]

    named = sized.join(sources.select("source", "number", "source_size", "target"), sized["source"].eqNullSafe(sources["source"])).drop("source")
    named = named.withColumn("order", F.xxhash64("id", F.lit("mix")))
    bits = max(1, (n_docs // _STRETCH).bit_length())
    lined = stored(spark, _running(named, "number", F.shiftrightunsigned("order", 64 - bits), ["order", "id", "size"], F.col("size"), "start"), "lines")
    filled = lined.filter("size > 0")
    parts = filled.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))))
    low = F.greatest(F.col("start"), F.col("block") * block)
    high = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("upto"))
    schedule = (parts.join(_schedule(sources.filter("needed > 0"), max(1, slots), block), ["number", "block"])
                .select("number", "start", "time", "id", (low - F.col("start")).alias("from_word"), (high - low).alias("n_words")).filter("n_words > 0"))
    taken = schedule.groupBy("number", "start").agg(F.sum("n_words").alias("taken"), F.count_if(F.col("from_word") == 0).alias("starts"))
    # Documents without words share their start with the next one.
    documents = filled.join(taken, ["number", "start"], "left").unionByName(lined.filter("size = 0"), allowMissingColumns=True)
    documents = documents.select(F.col("id").alias(id_col), "size", "source_size", "target", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("taken", "starts")))
    return documents, schedule.select("time", F.col("id").alias(id_col), "from_word", "n_words")
