"""Near-duplicate documents by SimHash fingerprints, joined through a Gray-ordered index.

Fingerprints that differ in at most ``max_bits`` bits agree in at least one of ``max_bits + 1``
blocks of bits. Equal blocks are the top nodes of the index. Below them, fingerprints are sorted by
Gray rank, so that neighbours share most bits; nodes hold the bits that all their members share and
their parent doesn't hold yet, and a search adds up differences from the top and leaves a whole node
once they exceed ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .scratch import stored

#: Distinct fingerprints below one top node; beyond it, the node is split by further blocks of bits.
NODE_SIZE = 1024
#: Splits of a top node. After four, so few bits are open that a node is small by itself.
SPLITS = 4
_FAN = 16
_PIECE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text; 0 for null and for texts without a word.

    Words are what ASCII white space separates, with A-Z in lower case. A bit is set if it is set in
    over half the shingles' XXH64 hashes (seed 42), repeats included. Fewer words than ``shingle``
    make one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _PIECE):
        some = words[at:min(at + _PIECE, n) + shingle - 1]
        grams = map(b" ".join, zip(*(some[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(some)]
        hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes of each level, lowest first, over codes in Gray order: the bits in which all codes below
    agree, those of them that the parent doesn't hold, and a code that shows their values."""
    shared, firsts, size = [], [], _FAN
    while True:
        starts = np.arange(0, len(codes), size)
        shared.append(~(np.bitwise_or.reduceat(codes, starts) ^ np.bitwise_and.reduceat(codes, starts)))
        firsts.append(codes[starts])
        if len(starts) == 1:
            break
        size *= _FAN
    above = [np.repeat(s, _FAN)[:len(own)] for s, own in zip(shared[1:], shared)] + [np.zeros(1, np.uint64)]
    return [(own, own & ~up, first) for own, up, first in zip(shared, above, firsts)]


def close_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of distinct codes in Gray order that differ in at most ``max_bits`` bits.

    Searches the index for 256 codes at a time and yields what each search finds."""
    levels = _levels(codes)
    for at in range(0, len(codes), 256):
        query = np.arange(at, min(at + 256, len(codes)))
        node = diff = np.zeros(len(query), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            _, added, first = levels[depth]
            diff = diff + np.bitwise_count((codes[query] ^ first[node]) & added[node])
            near = diff <= max_bits
            query, diff = np.repeat(query[near], _FAN), np.repeat(diff[near], _FAN)
            node = (node[near, None] * _FAN + np.arange(_FAN)).ravel()
            real = node < (len(levels[depth - 1][0]) if depth else len(codes))
            query, node, diff = query[real], node[real], diff[real]
        diff = diff + np.bitwise_count((codes[query] ^ codes[node]) & ~levels[0][0][node // _FAN])
        found = (diff <= max_bits) & (query < node)
        yield query[found], node[found]


def _join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of i and j; root holds each item's smallest member."""
    while len(i):
        a, b = root[i], root[j]
        if (a == b).all():
            return
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _link_nodes(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            lists = batch.column("codes")
            values = lists.flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(lists.value_lengths().to_numpy())
            for start, end in zip(np.r_[0, ends[:-1]], ends):
                codes = values[start:end]
                codes = codes[np.argsort(gray_rank(codes))]
                root = np.arange(len(codes))
                for i, j in close_pairs(codes, max_bits):
                    _join_groups(root, i, j)
                tied = root != np.arange(len(codes))
                a.append(codes[tied])
                b.append(codes[root[tied]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])
    return link


def _blocks(held: int, parts: int) -> list[int]:
    """``held`` plus each of ``parts`` equal blocks of the bits it lacks, as signed 64-bit masks."""
    free = [i for i in range(64) if not held >> i & 1]
    masks = [(held & (1 << 64) - 1) | sum(1 << i for i in free[len(free) * k // parts:len(free) * (k + 1) // parts]) for k in range(parts)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def code_links(spark: SparkSession, codes: DataFrame, max_bits: int, node_size: int = NODE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct 64-bit ``code`` values within ``max_bits`` bits.

    Of each node's close pairs only as many are returned as connect the same codes, so a thousand
    close fingerprints give under a thousand links a node. Nodes of over ``node_size`` codes are split
    by further blocks of bits until few bits are open, so none is unbounded."""
    found, masks, rows = [], _blocks(0, max_bits + 1), codes.select("code", F.lit(0).cast("long").alias("mask"))
    children = {0: masks}
    for depth in range(SPLITS):
        choice = F.create_map(*(x for m, to in children.items() for x in (F.lit(m).cast("long"), F.array(*(F.lit(t).cast("long") for t in to)))))
        rows = (rows.select("code", F.explode(F.element_at(choice, F.col("mask"))).alias("mask"))
                .withColumn("part", F.col("code").bitwiseAND(F.col("mask"))))
        sizes = rows.groupBy("mask", "part").count().filter("count > 1")
        last = depth == SPLITS - 1
        fine = sizes if last else sizes.filter(F.col("count") <= node_size)
        found.append(rows.join(fine, ["mask", "part"]).groupBy("mask", "part").agg(F.collect_list("code").alias("codes")).select("codes"))
        if last:
            break
        rows = stored(spark, rows.join(sizes.filter(F.col("count") > node_size), ["mask", "part"]).select("code", "mask").distinct(), "crowded")
        if rows.isEmpty():
            break
        children = {m: _blocks(m, max_bits + 1) for to in children.values() for m in to}
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.union(more)
    return nodes.mapInArrow(_link_nodes(max_bits), "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text", node_size: int = NODE_SIZE) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest id reachable over links. Null and empty texts have fingerprint 0 and are linked like any
    other; repeated rows give repeated results; a null id stays null and names no component unless its
    whole component has no other id. Other columns are ignored, an empty table gives none."""

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    marked = stored(spark, docs.select(F.col(id_col).alias("id"), code(F.col(text_col)).alias("code")), "fingerprints")
    codes = stored(spark, marked.groupBy("code").agg(F.min("id").alias("first")), "codes")
    parts = connected_components(spark, code_links(spark, codes, max_bits, node_size))
    tied = codes.join(parts, codes["code"] == parts["node"], "left").select("code", "first", F.coalesce("component", "code").alias("part"))
    lowest = tied.groupBy("part").agg(F.min("first").alias("component_id"))
    named = tied.join(lowest, "part").select("code", "component_id")
    return marked.join(named, "code").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
