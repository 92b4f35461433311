"""Ranked search for the documents that share the most telling terms with a query.

An index keeps, for blocks of documents, a Bloom signature of each document's terms, turned on its side: one
bitmap over the block's documents for each bit of the signature. The bitmaps of a term's bits together show
every document that may hold it, so sums of the terms' weights over them bound all scores of a block at
once. A term is also entered for each of a few numbers of occurrences that it reaches, which keeps the
bounds close. Only documents whose bound doesn't exclude them are scored, exactly and from their texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import top_per_group
from .passages import PrefixHashes
from .scratch import stored

#: Runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a block of the index, and bytes of text that are hashed at a time.
BLOCK, PORTION = 8192, 1 << 21
#: Bits of a signature for each entry, how many an entry sets, and bits of a block.
ROOM, SET, BITS = 12, 4, 1 << 26
#: Numbers of occurrences that get an entry of their own.
LEVELS = (1, 2, 3, 4, 6, 9, 14, 21, 32, 64, 128)
#: Bytes of queries that are searched for at a time.
GROUP_BYTES = 1 << 20
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def terms(text: Column) -> Column:
    """Array of a text's terms with repeats, only A to Z in lower case; empty for null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), F.lit(TERM), F.lit(0))


def _hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the terms at start..stop, from PORTION bytes at a time or one longer term."""
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(start):
        end = max(at + 1, int(np.searchsorted(stop, start[at] + PORTION)))
        found.append(PrefixHashes(_FOLD[data[start[at]:stop[end - 1]]]).of(start[at:end] - start[at], (stop - start)[at:end]))
        at = end
    return np.concatenate(found)


def _entries(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash) of the entries of all texts, and the number of terms of each text.

    Where hashes of different terms collide, their occurrences add up, so bounds stay bounds."""
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    inside = np.r_[False, _TERM_BYTES[data]]
    start, stop = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right").astype(np.uint16)
    hashes = _hashes(data, start, stop)
    order = np.lexsort((hashes, owner))
    mine, hashes = owner[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (mine[1:] != mine[:-1]) | (hashes[1:] != hashes[:-1])][:len(order)])
    level = np.searchsorted(LEVELS, np.diff(np.r_[first, len(order)]), "right")
    each = np.repeat(first, level)
    which = np.arange(len(each)) - np.repeat(np.cumsum(level) - level, level)
    return mine[each].astype(np.int64), hashes[each] + which.astype(np.uint64), np.bincount(owner, minlength=len(texts))


def _bits(entries: np.ndarray, width: int) -> np.ndarray:
    """Places of each entry's bits in a signature of ``width`` bits, a power of two."""
    spread = (entries ^ entries >> np.uint64(29)) * _SPREAD
    spread ^= spread >> np.uint64(32)
    step = spread >> np.uint64(17) | np.uint64(1)
    return (spread[:, None] + np.arange(SET, dtype=np.uint64) * step[:, None] & np.uint64(width - 1)).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents (ids and versions, numbers of terms) with their signatures' bitmaps."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            texts, owners, entries, sizes, first = part.column("data").to_pylist(), [], [], [], 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and size < PORTION:
                    size, last = size + len(texts[last]), last + 1
                owner, found, n = _entries(texts[first:last])
                owners.append(owner + first)
                entries.append(found)
                sizes.append(n)
                first = last
            owner, found, n = np.concatenate(owners), np.concatenate(entries), np.concatenate(sizes)
            # Documents of like size share a block, so that its signatures have the right width for all.
            count = np.bincount(owner, minlength=len(texts))
            wide = np.maximum(6, np.ceil(np.log2(np.maximum(1, count * ROOM)))).astype(np.int64)
            for width in np.unique(wide[n > 0]).tolist():
                alike = np.flatnonzero((wide == width) & (n > 0))
                size = max(8, BITS >> width)
                for mine in np.split(alike, range(size, len(alike), size)):
                    place = np.full(len(texts), -1)
                    place[mine] = np.arange(len(mine))
                    some = place[owner] >= 0
                    there = np.zeros((1 << width, len(mine)), bool)
                    there[_bits(found[some], 1 << width), place[owner[some], None]] = True
                    names = [pa.array([part.column(c).take(pa.array(mine)).to_pylist()], pa.list_(part.column(c).type)) for c in ("id", "version")]
                    columns = [*names, pa.array([n[mine].tolist()], pa.list_(pa.int64())), pa.array([np.packbits(there, axis=1).tobytes()], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "version", "n", "bitmaps"])


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, version, text): id and text together name a document; null texts have no terms."""
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("version"), F.col(text_col).alias("text"))


def build_index(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Signatures of all documents of ``keyed_texts`` that have a term, written as a table."""
    data = texts.select("id", "version", F.col("text").cast("binary").alias("data")).filter("data is not null")
    kind = data.schema["id"].dataType.simpleString()
    return stored(spark, data.mapInArrow(_signatures, f"id array<{kind}>, version array<bigint>, n array<bigint>, bitmaps binary"), "signatures")


class Queries:
    """Queries and all that their scores need: weights of terms and the corpus' number of terms a document."""

    def __init__(self, items: list[tuple[int, list[str]]], held: dict[str, int], documents: int, total: int):
        self.documents, self.total = documents, total
        self.vocabulary = sorted(held)
        place = {term: i for i, term in enumerate(self.vocabulary)}
        df = np.array([held[t] for t in self.vocabulary], np.float64)
        self.weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
        self.items = [item for item, _ in items]
        # Terms that no document holds add nothing.
        counts = [Counter(place[t] for t in words if t in place) for _, words in items]
        self.terms = [np.array(sorted(c), np.int64) for c in counts]
        self.values = [np.array([c[t] * self.weights[t] for t in sorted(c)], np.int64) for c in counts]

    def share(self, times: np.ndarray | int, n: np.ndarray | int) -> np.ndarray:
        """What a term of weight 1 adds when a document of ``n`` terms holds it so many times."""
        length = 75 + 25 * n * self.documents // max(1, self.total)
        return 1_000_000_000 * times // (1000 * times + 12 * length)

    def bounds(self, bitmaps: np.ndarray, n: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """(query, document) scores that no document of a block exceeds."""
        total, before, there = np.zeros((len(self.items), len(n))), 0, None
        for k, times in enumerate(LEVELS):
            bits = _bits(hashes + np.uint64(k), len(bitmaps))
            found = np.bitwise_and.reduce([bitmaps[bits[:, i]] for i in range(SET)])
            there = found if there is None else there & found
            if not there.any():
                break
            most = LEVELS[k + 1] - 1 if k + 1 < len(LEVELS) else int(n.max())
            share = self.share(np.maximum(times, np.minimum(most, n)), n)
            sums = np.zeros_like(total)
            for i, (some, values) in enumerate(zip(self.terms, self.values)):
                filled = there[some].any(1)
                if filled.any():
                    kind = np.float32 if values.sum() < 1 << 24 else np.float64  # exact in either
                    sums[i] = values[filled].astype(kind) @ np.unpackbits(there[some[filled]], axis=1, count=len(n)).astype(kind)
            total += sums * (share - before)
            before = share
        return total


def _term_hashes(vocabulary: list[str]) -> np.ndarray:
    words = [t.encode() for t in vocabulary]
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
    sizes = np.array([len(w) for w in words], np.int64)
    return PrefixHashes(np.frombuffer(b"\0".join(words) + b"\0", np.uint8)).of(ends - 1 - sizes, sizes)


def _candidates(queries: Queries, bars: np.ndarray | None, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each document, the queries it may be a result of: with ``bars``, those whose bar its bound
    reaches; without, those for which it has one of the ``best`` bounds of its block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _term_hashes(queries.vocabulary)
        for batch in batches:
            for row in range(batch.num_rows):
                n = np.array(batch.column("n")[row].as_py(), np.int64)
                bound = queries.bounds(np.frombuffer(batch.column("bitmaps")[row].as_py(), np.uint8).reshape(-1, -(-len(n) // 8)), n, hashes)
                if bars is None:
                    top = np.argsort(-bound, axis=1, kind="stable")[:, :best]
                    query, doc = np.repeat(np.arange(len(bound)), top.shape[1]), top.ravel()
                    chosen = bound[query, doc] > 0
                    query, doc = query[chosen], doc[chosen]
                else:
                    query, doc = np.nonzero((bound >= bars[:, None]) & (bound > 0))
                for at in range(0, len(query), 1 << 16):
                    q, d = query[at:at + (1 << 16)], doc[at:at + (1 << 16)]
                    columns = [batch.column(c)[row].values.take(pa.array(d)) for c in ("id", "version")]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(q.astype(np.int32)), pa.array(bound[q, d].astype(np.int64))], ["id", "version", "query", "bound"])
    return find


def _scores(queries: Queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact scores (query, id, score) of documents for their lists of queries."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, place = regex.compile(TERM).findall, {t: i for i, t in enumerate(queries.vocabulary)}
        lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
        for batch in batches:
            rows, found, points = [], [], []
            for i, (text, asked) in enumerate(zip(batch.column("text").to_pylist(), batch.column("queries").to_pylist())):
                words = find(text.translate(lower))
                times = np.zeros(len(place), np.int64)
                for term, n in Counter(words).items():
                    if term in place:
                        times[place[term]] = n
                share = queries.share(times, len(words))
                for q in asked:
                    value = int(queries.values[q] @ share[queries.terms[q]])
                    if value > 0:
                        rows.append(i)
                        found.append(q)
                        points.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), batch.column("id").take(pa.array(rows, pa.int64())), pa.array(points, pa.int64())], ["query", "id", "score"])
    return score


def _groups(items: DataFrame) -> Iterator[list[tuple[int, list[str]]]]:
    """Queries with their terms, about GROUP_BYTES at a time."""
    group, size = [], 0
    for row in items.toLocalIterator():
        group.append((row.item, row.terms))
        size += sum(map(len, row.terms)) + 60 * len(row.terms)
        if size > GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, best: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``best`` documents for each item: the item's id, rank from 1, the document's id and its score.

    With N the documents that have a term and L all their terms, a term held by df documents weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms, tf of them this one, gets
    w (10^9 tf div (1000 tf + 12 m)) for each occurrence of the term in the item, with
    m = 75 + 25 n N div L. Only scores above 0 count; equal ones are ordered by id.

    Null texts have no terms. Repeated rows are documents of their own. Items that are equal in id and text
    count once; documents found for several texts of one item come once for each. Empty tables give no rows."""
    texts = keyed_texts(docs, id_col, text_col)
    index = build_index(spark, texts)
    size = index.select(F.explode("n").alias("n")).agg(F.count("*"), F.sum("n")).first()
    asked = items.select(F.col(item_col).alias("item"), terms(F.col(item_text_col)).alias("terms")).filter(F.size("terms") > 0).distinct()
    wanted = asked.select(F.explode("terms").alias("term")).distinct()
    held = texts.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).join(wanted, "term", "left_semi").groupBy("term").count()
    held = stored(spark, held, "terms")
    kind, item_kind = texts.schema["id"].dataType.simpleString(), asked.schema["item"].dataType.simpleString()
    results = []
    for group in _groups(asked):
        there = spark.createDataFrame([(t,) for t in sorted({t for _, words in group for t in words})], "term string")
        queries = Queries(group, {r.term: r["count"] for r in held.join(there, "term").toLocalIterator()}, size[0], size[1] or 0)
        found = f"id {kind}, version bigint, query int, bound bigint"

        def scored(candidates: DataFrame) -> DataFrame:
            lists = candidates.groupBy("id", "version").agg(F.collect_set("query").alias("queries"))
            rows = texts.join(lists, texts["id"].eqNullSafe(lists["id"]) & (texts["version"] == lists["version"]))
            points = rows.select(texts["id"], "text", "queries").mapInArrow(_scores(queries), f"query int, id {kind}, score bigint")
            return top_per_group(points, ["query"], [F.desc("score"), F.col("id")], best)

        # The last of the best among likely documents is a bar that all results reach.
        likely = top_per_group(index.mapInArrow(_candidates(queries, None, best), found), ["query"], [F.desc("bound"), F.col("id")], best)
        bars = np.zeros(len(group), np.int64)
        for row in scored(likely).filter(F.col("rank") == best).toLocalIterator():
            bars[row["query"]] = row.score
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], f"query int, item {item_kind}")
        results.append(stored(spark, scored(index.mapInArrow(_candidates(queries, bars, best), found)).join(names, "query"), "results"))
    if not results:
        return spark.createDataFrame([], f"{item_col} {item_kind}, rank int, {id_col} {kind}, score bigint")
    ranked = top_per_group(reduce(DataFrame.union, results).drop("rank"), ["item"], [F.desc("score"), F.col("id")], best)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
