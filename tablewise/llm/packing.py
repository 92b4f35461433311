"""Packing of documents' tokens into as few sequences of a fixed size as possible.

Large pieces are packed by linear grouping: sorted by length, cut into groups of equal size and rounded
up to the longest of their group, so that few sizes remain and the best mix of ways to fill a sequence
with them is a small linear program. Actual pieces then take the rounded ones' places, and what room is
left takes the small pieces, each where it fits best. The plan is made from the number of pieces of each
length, so it is as small for a billion documents as for a thousand; Spark numbers the pieces by length
and looks up their places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import global_positions
from .scratch import stored
from .tokens import token_ids

#: Tokens of a sequence, and sizes that large pieces are rounded to at most.
CAPACITY, GROUPS = 4096, 256
#: Pieces of up to this part of a sequence are small.
SMALL = 3


def token_pieces(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, ``piece`` from 0, ``start``, ``length`` and ``ids``.

    A document is its text's ids and an end token; only longer ones are cut. ids are binary, four
    little-endian bytes each. A null text is empty and still gives a piece. Repeated rows and null ids
    give pieces of their own."""
    coded = docs.select(F.col(id_col).alias(id_col), token_ids(spark, F.col(text_col), tokenizer).alias("all"))
    size = 4 * capacity
    last = F.floor((F.length("all") - 1) / size).cast("int")
    cut = coded.select(id_col, "all", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    cut = cut.select(id_col, "piece", F.substring("all", F.col("piece") * size + 1, F.lit(size)).alias("ids"))
    return cut.select(id_col, "piece", (F.col("piece") * capacity).cast("long").alias("start"), (F.length("ids") / 4).cast("long").alias("length"), "ids")


def best_mix(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Ways to fill a sequence (columns: pieces of each size) and how often to use each.

    Solves the linear program over all ways by adding, again and again, the way that saves most at the
    present prices of the sizes, then rounds down: fewer pieces than there are sizes times the fullest
    way are left over."""
    k = len(sizes)
    ways = np.diag(capacity // sizes).astype(float)
    use = counts / ways.diagonal()
    for _ in range(40 * k):
        price = np.linalg.solve(ways.T, np.ones(k))
        worth, picks = np.zeros(capacity + 1), []
        for _ in range(capacity // sizes.min()):
            more, pick = worth.copy(), np.full(capacity + 1, -1)
            for i in np.flatnonzero(price > 1e-12):
                with_i = worth[:capacity + 1 - sizes[i]] + price[i]
                better = with_i > more[sizes[i]:] + 1e-12
                more[sizes[i]:][better], pick[sizes[i]:][better] = with_i[better], i
            worth = more
            picks.append(pick)
        if worth[capacity] <= 1 + 1e-7:
            break
        way, room = np.zeros(k), capacity
        for pick in reversed(picks):
            if pick[room] >= 0:
                way[pick[room]] += 1
                room -= sizes[pick[room]]
        change = np.linalg.solve(ways, way)
        steps = np.divide(use, change, out=np.full(k, np.inf), where=change > 1e-9)
        out = int(steps.argmin())
        use = np.maximum(use - steps[out] * change, 0)
        use[out], ways[:, out] = steps[out], way
    times, ways = np.floor(use + 1e-9).astype(np.int64), ways.round().astype(np.int64)
    while (short := ways @ times > counts).any():
        times[np.flatnonzero((ways[short].sum(0) > 0) & (times > 0))[0]] -= 1
    return ways, times


def plan_large(lengths: np.ndarray, counts: np.ndarray, capacity: int, groups: int) -> tuple[np.ndarray, int, list[tuple[int, int]]]:
    """Places of large pieces, given the number of each length, longest first.

    Returns runs (first rank, last rank + 1, first sequence) over the pieces' ranks by length, the number
    of sequences, and the runs of ranks that are left over."""
    ends = np.cumsum(counts)
    if not len(ends):
        return np.empty((0, 3), np.int64), 0, []
    cuts = np.unique(ends[-1] * np.arange(groups + 1) // groups) if len(ends) > groups else np.r_[0, ends]
    sizes = lengths[np.searchsorted(ends, cuts[:-1], "right")]
    merged = np.r_[True, sizes[1:] != sizes[:-1]]  # a frequent length may fill several groups
    cuts, sizes = np.r_[cuts[:-1][merged], cuts[-1]], sizes[merged]
    ways, times = best_mix(sizes, np.diff(cuts), capacity)
    at, runs, sequence = cuts[:-1].copy(), [], 0
    for way, n in zip(ways.T, times):
        for g in np.repeat(np.arange(len(sizes)), way) if n else ():
            runs.append((at[g], at[g] + n, sequence))
            at[g] += n
        sequence += n
    return np.array(runs, np.int64).reshape(-1, 3), int(sequence), [(int(a), int(b)) for a, b in zip(at, cuts[1:]) if a < b]


def plan_rest(pieces: list[tuple[int, int, int]], rooms: list[tuple[int, int]], capacity: int) -> np.ndarray:
    """Best fit for runs of pieces (length, first rank, number), longest first, into sequences with room.

    ``rooms`` has (room, number of sequences) in the order in which sequences are numbered. Each run goes
    to the sequences with the least room that takes it, one piece each; new sequences are opened when none
    does. Returns runs (first rank, last rank + 1, first sequence)."""
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    filled, opened, runs = np.zeros(capacity + 1, bool), 0, []
    for room, n in rooms:
        free[room].append((opened, n))
        filled[room] = True
        opened += n
    for length, rank, n in pieces:
        while n:
            room = length + int(filled[length:].argmax())
            if not filled[room]:
                room, more = capacity, -(-n // (capacity // length))
                free[room].append((opened, more))
                filled[room] = True
                opened += more
            first, count = free[room].pop()
            used = min(n, count)
            if used < count:
                free[room].append((first + used, count - used))
            filled[room] = bool(free[room])
            free[room - length].append((first, used))
            filled[room - length] = True
            runs.append((rank, rank + used, first))
            rank, n = rank + used, n - used
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _place(runs: np.ndarray, rank: Column) -> Column:
    """The sequence of a rank by its run, null outside of all runs."""
    runs = runs[np.argsort(runs[:, 0])]

    @F.pandas_udf("long")
    def look_up(ranks: pd.Series) -> pd.Series:
        ranks = ranks.to_numpy()
        at = np.maximum(np.searchsorted(runs[:, 0], ranks, "right") - 1, 0)
        inside = (runs[at, 0] <= ranks) & (ranks < runs[at, 1])
        return pd.Series(np.where(inside, runs[at, 2] + ranks - runs[at, 0], 0), dtype="Int64").mask(~inside)
    return look_up(rank) if len(runs) else F.lit(None).cast("long")


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Offsets are gapless from 0 in each sequence. The other columns say which piece is which: ties in
    length are broken by them, so reruns agree; equal rows are separate pieces. No pieces give no rows."""
    names = [c for c in pieces.columns if c != "length"]
    marked = pieces.select(F.struct(*pieces.columns).alias("piece"), F.col("length").cast("int").alias("size"))
    ranked = stored(spark, global_positions(spark, marked, [F.desc("size"), *(F.col(f"piece.`{c}`") for c in names)], position_name="rank").withColumn("rank", F.col("rank") - 1), "ranked")
    counts = {r["size"]: r["count"] for r in ranked.groupBy("size").count().collect()}
    lengths = np.array(sorted(counts, reverse=True), np.int64)
    numbers = np.array([counts[n] for n in lengths.tolist()], np.int64)
    large = int((lengths > capacity // SMALL).sum())
    runs, _, left = plan_large(lengths[:large], numbers[:large], capacity, groups)
    placed = ranked.withColumn("first", _place(runs, F.col("rank")))
    used = placed.filter("first is not null").groupBy("first").agg((capacity - F.sum("size")).cast("int").alias("room"))
    rooms = stored(spark, global_positions(spark, used, [F.col("room"), F.col("first")], position_name="sequence_id").withColumn("sequence_id", F.col("sequence_id") - 1), "rooms")
    free = sorted((r["room"], r["count"]) for r in rooms.groupBy("room").count().collect())
    ends = np.cumsum(numbers)
    starts = ends - numbers
    rest = [(int(n), max(int(s), a), min(int(e), b) - max(int(s), a)) for a, b in [*left, (int(ends[large - 1]) if large else 0, int(numbers.sum()))]
            for n, s, e in zip(lengths, starts, ends) if max(s, a) < min(e, b)]
    others = _place(plan_rest(sorted(rest, key=lambda r: (-r[0], r[1])), free, capacity), F.col("rank"))
    full = placed.filter("first is not null").join(rooms.select("first", "sequence_id"), "first").select("piece", "size", "rank", "sequence_id")
    all_ = full.union(placed.filter("first is null").select("piece", "size", "rank", others.alias("sequence_id")))
    before = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    return all_.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("long")).select("piece.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents: the pieces' columns with ``ids_crc32``, a checksum of the ids.

    The pieces are placed without their ids, so that only small rows are sorted. ``with_ids`` adds the ids
    to each piece afterwards. See ``token_pieces`` and ``pack``."""
    pieces = token_pieces(spark, docs, capacity, tokenizer, id_col, text_col).withColumn("ids_crc32", F.crc32("ids"))
    if not with_ids:
        return pack(spark, stored(spark, pieces.drop("ids"), "pieces"), capacity)
    pieces = stored(spark, pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack(spark, pieces.drop("ids"), capacity).join(pieces.select("row", "ids"), "row").drop("row")
