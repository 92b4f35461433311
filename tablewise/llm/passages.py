"""Removal of long byte passages that occur more than once in a corpus.

A passage of ``length`` bytes is compared only with passages that share an anchor: a string of a
quarter of that length, chosen by its hash alone, so that equal passages hold the same anchor at the
same place. Anchors that occur once are done with after a count. Places around the others are grouped
by anchor; each group's suffixes are sorted, and neighbours in that order show how far a place repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scratch import stored

#: Bytes that are hashed at a time; bounds the memory of a task whatever the texts' lengths.
BLOCK = 1 << 18
#: Texts that a task holds as Python objects at a time.
TEXTS = 500
#: Different places around one anchor that one task sorts; larger groups are split first.
GROUP_SIZE = 8192
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 24) - 1)
_BYTES = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out, done = np.ones(n, np.uint64), 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(base)
        base, done = base * base % (1 << 64), done + more
    return out


class PrefixHashes:
    """Polynomial hashes of all substrings of a byte array, modulo 2**64, from hashes of prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.scale = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.scale[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
        """Length of the common extension of places a and b, up to ``most``, by binary search;
        to the left of the places if ``step`` is -1."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
        while (low < high).any():
            mid = (low + high + 1) // 2
            back = mid if step < 0 else 0
            same = self.of(a - back, mid) == self.of(b - back, mid)
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low


def anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all ``length``-byte strings within [start, end) of each text.

    A string's anchor is its substring of length // 4 bytes with the smallest hash, the first of
    equal ones."""
    size = length // 4
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = PrefixHashes(data).of(np.arange(len(data) - size + 1), size)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    keys = hashes & ~_LOW | np.arange(len(hashes), dtype=np.uint64)
    span = length - size + 1
    table = np.concatenate([keys, np.full(-len(keys) % span, ~np.uint64(0))]).reshape(-1, span)
    left = np.minimum.accumulate(table, 1).ravel()
    right = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    smallest = np.minimum(right[:len(keys) - span + 1], left[span - 1:len(keys)])
    inside = np.zeros(len(data) + 2, np.int32)
    fits = ends - starts >= length
    np.add.at(inside, starts[fits], 1)
    np.add.at(inside, ends[fits] - length + 1, -1)
    found = (smallest & _LOW)[np.cumsum(inside[:len(smallest)]) > 0].astype(np.int64)
    found = found[np.diff(found, prepend=-1) != 0]
    return found, hashes[found].view(np.int64)


def _pieces(texts: Iterator[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text, offset, bytes) in blocks of about BLOCK bytes. Long texts are cut so that every string of
    ``length`` bytes is whole in exactly one piece."""
    block, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), BLOCK // 2):
            piece = text[at:at + BLOCK // 2 + length - 1]
            if block and size + len(piece) > BLOCK:
                yield block
                block, size = [], 0
            block.append((i, at, piece))
            size += len(piece)
    if block:
        yield block


def _anchor_rows(length: int):
    reach = length - length // 4

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, whole.num_rows, TEXTS)):
            texts = [t or b"" for t in batch.column("data").to_pylist()]
            last = (-1, -1)
            for block in _pieces(texts, length):
                data = np.frombuffer(b"".join(b for _, _, b in block), np.uint8)
                ends = np.cumsum([len(b) for _, _, b in block])
                starts = ends - [len(b) for _, _, b in block]
                found, hashes = anchors(data, starts, ends, length)
                if not len(found):
                    continue
                piece = np.searchsorted(ends, found, "right")
                owner = np.array([i for i, _, _ in block])[piece]
                at = found - starts[piece] + np.array([o for _, o, _ in block])[piece]
                # An anchor near the cut of a long text is found from both sides.
                new = (np.diff(owner, prepend=last[0]) != 0) | (np.diff(at, prepend=last[1]) != 0)
                last = owner[-1], at[-1]
                owner, at, hashes = owner[new], at[new], hashes[new]
                around = [texts[i][max(0, p - reach):p + length] for i, p in zip(owner.tolist(), at.tolist())]
                # Near the start of a text, the anchor's place within its surroundings counts too.
                digests = b"".join(blake2b(a, digest_size=8, salt=min(p, reach).to_bytes(8, "little")).digest() for a, p in zip(around, at.tolist()))
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(owner)), pa.array(at), pa.array(hashes), pa.array(np.frombuffer(digests, np.int64))],
                                                 ["doc", "at", "anchor", "around"])
    return rows


def suffix_order(hashes: PrefixHashes, data: np.ndarray, at: np.ndarray, room: np.ndarray, groups: np.ndarray, step: int = 1) -> np.ndarray:
    """Merge sort of the suffixes at ``at``, of ``room`` bytes each, within runs of equal ``groups``.

    Two suffixes are compared by the byte behind their common extension. All runs of a width are merged
    at once: each suffix finds its rank in the neighbouring run by binary search. With ``step`` -1, texts
    are read leftwards from the places."""
    n = len(at)
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.empty(0, np.int64)
    counts = np.diff(np.r_[first, n])
    begin, end = np.repeat(first, counts), np.repeat(first + counts, counts)
    order, place = np.arange(n), np.arange(n)
    width = 1
    while width < counts.max(initial=0):
        run = (place - begin) // width
        other = begin + (run ^ 1) * width
        moved = np.flatnonzero((other < end) & (counts.repeat(counts) > width))
        low = other[moved].copy()
        high = np.minimum(low + width, end[moved])
        mine, later = order[moved], (run[moved] & 1).astype(bool)
        while len(open_ := np.flatnonzero(low < high)):
            mid = (low[open_] + high[open_]) // 2
            x, y = order[mid], mine[open_]
            most = np.minimum(room[x], room[y])
            same = hashes.common(at[x], at[y], most, step)
            ended = same == most
            back = 1 if step < 0 else 0
            cx = data[np.where(ended, 0, at[x] + step * same - back)].astype(np.int16)
            cy = data[np.where(ended, 0, at[y] + step * same - back)].astype(np.int16)
            less = np.where(ended, room[x] - room[y], cx - cy)
            less = (less < 0) | (less == 0) & later[open_]
            low[open_] = np.where(less, mid + 1, low[open_])
            high[open_] = np.where(less, high[open_], mid)
        new = np.arange(n)
        pair = begin[moved] + (run[moved] // 2) * 2 * width
        new[moved] = pair + (place[moved] - begin[moved]) % width + low - other[moved]
        merged = np.empty(n, np.int64)
        merged[new] = order
        order, width = merged, 2 * width
    return order


def counted_starts(data: np.ndarray, hashes: PrefixHashes, at: np.ndarray, before: np.ndarray, after: np.ndarray, groups: np.ndarray,
                   low: np.ndarray, high: np.ndarray, asked: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """What ``repeated_starts`` returns for the ``asked`` texts, by comparing the strings of all texts of
    their groups, one start after the other. Neighbouring starts come as one row, so a large group gives few."""
    if not len(asked):
        return []
    # The starts in question, by group.
    first, last = np.full(groups.max() + 1, length), np.full(groups.max() + 1, -1)
    np.minimum.at(first, groups[asked], low[asked])
    np.maximum.at(last, groups[asked], high[asked])
    members = np.flatnonzero(last[groups] >= 0)
    begin, end = np.maximum(first[groups], length - after)[members], np.minimum(last[groups], before)[members]
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    lowest = int(first.min())
    again = np.zeros((len(at), int(last.max()) - lowest + 3), np.int8)  # a column more on both sides, never set
    for back in range(lowest, int(last.max()) + 1):
        mine = members[(begin <= back) & (back <= end)]
        found = hashes.of(at[mine] - back, length)
        order = np.argsort(found)
        mine, found = mine[order], found[order]
        pair = np.flatnonzero(found[1:] == found[:-1])
        x, y = mine[pair], mine[pair + 1]
        if (strings[at[x] - back] == strings[at[y] - back]).all():
            again[x, back - lowest + 1] = again[y, back - lowest + 1] = 1
        else:  # different strings with equal hashes
            cut = [strings[p].tobytes() for p in at[mine] - back]
            counts = Counter(cut)
            again[mine, back - lowest + 1] = [counts[c] > 1 for c in cut]
    edges = np.diff(again[asked], axis=1)
    (text, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return list(zip(asked[text].tolist(), (start + lowest).tolist(), (stop + lowest - 1).tolist()))


def repeated_starts(texts: list[bytes], before: np.ndarray, groups: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(text, from, to): strings of ``length`` bytes that start from..to bytes before the text's anchor
    and also occur, as far before it, in another text of its group. Texts of a group all differ.

    Neighbours in the order of what follows the anchor, and of what precedes it, give the farthest common
    extensions. Mostly one neighbour has both; its bytes are then compared to rule out a collision of
    hashes. Where both come from different neighbours, the strings themselves are counted."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    at = np.cumsum(sizes) - sizes + before
    after, hashes, n = sizes - before, PrefixHashes(data), len(texts)
    right, left = np.zeros((4, n), np.int64), np.full((4, n), -1, np.int64)
    peer = np.zeros((4, n), np.int64)
    for k, (step, room) in enumerate(((1, after), (-1, before))):
        order = suffix_order(hashes, data, at, room, groups, step)
        x, y = order[:-1], order[1:]
        x, y = x[groups[x] == groups[y]], y[groups[x] == groups[y]]
        r = hashes.common(at[x], at[y], np.minimum(after[x], after[y]))
        b = hashes.common(at[x], at[y], np.minimum(before[x], before[y]), -1)
        for row, one, two in ((2 * k, x, y), (2 * k + 1, y, x)):
            right[row, one], left[row, one], peer[row, one] = r, b, two
    low, high = np.maximum(0, length - right.max(0)), left.max(0)
    out, unsure = [], set()
    for i in np.flatnonzero(low <= high).tolist():
        whole = np.flatnonzero((np.maximum(0, length - right[:, i]) == low[i]) & (left[:, i] == high[i]))
        if len(whole):
            j, p, q = peer[whole[0], i], int(before[i]), int(before[peer[whole[0], i]])
            b, r = int(high[i]), length - int(low[i])
            if texts[i][p - b:p + r] == texts[j][q - b:q + r]:
                out.append((i, int(low[i]), b))
                continue
        unsure.add(i)
    return out + counted_starts(data, hashes, at, before, after, groups, low, high, np.array(sorted(unsure), np.int64), length)


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, in portions of about ``rows`` that end where a group ends."""
    rest = None
    for batch in batches:
        if rest is not None and rest.num_rows:
            batch = pa.concat_batches([rest, batch])
        keys = batch.column("anchor").to_numpy()
        edges, at = np.flatnonzero(keys[1:] != keys[:-1]) + 1, 0
        while len(edges) and edges[-1] > at:
            cut = int(edges[min(np.searchsorted(edges, at + rows), len(edges) - 1)])
            yield batch.slice(at, cut - at)
            at = cut
        rest = batch.slice(at)
    if rest is not None and rest.num_rows:
        yield rest


def _group_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            keys = batch.column("anchor").to_numpy()
            found = repeated_starts(batch.column("data").to_pylist(), batch.column("before").to_numpy().astype(np.int64),
                                    np.cumsum(np.diff(keys, prepend=keys[0]) != 0), length)
            if found:
                i, low, high = (np.array(x) for x in zip(*found))
                at = batch.column("at").to_numpy()[i]
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(i)), pa.array(at - high), pa.array(at - low + length)],
                                                 ["doc", "start", "stop"])
    return rows


def _with_surroundings(places: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add to each place ``data``, the bytes that strings around its anchor can cover, and ``before``,
    how many of them precede the anchor."""
    before = F.least("at", F.lit(length - length // 4))
    around = F.substring("data", (F.col("at") - before + 1).cast("int"), (before + length).cast("int"))
    return places.join(texts, "doc").select("doc", "at", before.alias("before"), "anchor", around.alias("data"))


def _sorted_groups(places: DataFrame, length: int) -> DataFrame:
    columns = places.select("doc", "at", "before", "anchor", "data")
    return columns.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _group_rows(length), places.select("doc", F.col("at").alias("start"), F.col("at").alias("stop")).schema)


def _crowded_groups(spark: SparkSession, places: DataFrame, length: int, group_size: int) -> DataFrame:
    """Spans of repeated strings in groups that are too large for one task.

    Strings that start low..high bytes before the anchor all hold the bytes between, so the nearer and
    the farther half of the starts are each grouped anew by these; places that share no more than the
    anchor part at once. Places that agree in all bytes of a half repeat as a whole, and one of them stands
    for all from then on, so a common passage soon is a single row."""
    rest = places.withColumns({"low": F.lit(0), "high": F.lit(length - length // 4)})
    spans = []
    while True:
        half = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("low"), half.alias("high")), F.struct((half + 1).alias("low"), F.col("high").alias("high")))
        rows = rest.withColumn("range", F.explode(halves)).filter(F.col("before") >= F.col("range.low"))
        rows = rows.select("doc", "at", "anchor", "range.low", "range.high", F.least("before", "range.high").alias("reach"), "before", "data")
        every = F.substring("data", (F.col("before") - F.col("reach") + 1).cast("int"), (F.col("reach") - F.col("low") + length).cast("int"))
        rows = rows.select("doc", "at", "anchor", "low", "high", F.col("reach").alias("before"), every.alias("data"))
        rows = rows.filter((F.length("data") >= length) & (F.length("data") - F.col("before") >= length - F.col("high")))
        shared = F.substring("data", (F.col("before") - F.col("low") + 1).cast("int"), length - F.col("high") + F.col("low"))
        rows = stored(spark, rows.withColumns({"anchor": F.xxhash64("anchor", "low", shared), "around": F.xxhash64("data")}), "crowded")
        kind = ["anchor", "before", "around"]
        kinds = rows.groupBy(*kind, "low", "high").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at", "data")).alias("one"))
        sizes = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
        same = rows.join(kinds.filter("n > 1").select(*kind), kind)
        spans.append(same.select("doc", (F.col("at") - F.col("before")).alias("start"), (F.col("at") - F.col("before") + F.length("data")).alias("stop")))
        rows = stored(spark, kinds.join(sizes.filter("kinds > 1"), "anchor").select("one.*", "before", "anchor", "low", "high", "kinds"), "crowded")
        spans.append(_sorted_groups(rows.filter(F.col("kinds") <= group_size), length))
        rest = rows.filter(F.col("kinds") > group_size)
        if rest.isEmpty():
            return reduce(DataFrame.union, spans)


def repeated_spans(spark: SparkSession, texts: DataFrame, length: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Spans (doc, start, stop) that cover each ``length``-byte string that occurs again. A span at the end
    of a text may reach beyond it.

    ``texts`` has binary data and ``doc``, which names a text and is never null."""
    places = texts.select("doc", *(F.lit(0).cast("long").alias(c) for c in ("at", "anchor", "around")))
    marks = stored(spark, texts.mapInArrow(_anchor_rows(length), places.schema), "anchors")
    # Most anchors occur once. Only their hashes are counted; the places of the others go on.
    again = stored(spark, marks.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "repeated")
    marks = stored(spark, marks.join(again, "anchor", "left_semi"), "places")
    kind = ["anchor", "around"]
    kinds = stored(spark, marks.groupBy(*kind).agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("one")), "kinds")
    # Places with the same bytes all around repeat as a whole.
    same = marks.join(kinds.filter("n > 1").select(*kind), kind)
    start = F.greatest(F.col("at") - (length - length // 4), F.lit(0))
    spans = same.select("doc", start.alias("start"), (F.col("at") + length).alias("stop"))
    # Of the others, one of each kind is compared with the rest of its group.
    groups = stored(spark, kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "groups")
    in_groups = lambda which: kinds.join(groups.filter(which).select("anchor"), "anchor").select("one.*", "anchor")
    spans = spans.union(_sorted_groups(_with_surroundings(in_groups(F.col("kinds") <= group_size), texts, length), length))
    if not groups.filter(F.col("kinds") > group_size).isEmpty():
        # As a table of its own its size is known, so that Spark moves all texts again only if it is large.
        crowded = stored(spark, in_groups(F.col("kinds") > group_size), "crowded")
        spans = spans.union(_crowded_groups(spark, _with_surroundings(crowded, texts, length), length, group_size))
    return spans


_SPANS = T.ArrayType(T.StructType().add("start", "long").add("stop", "long"))


@F.pandas_udf(T.StructType().add("kept", "binary").add("spans", _SPANS))
def _cut(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
    kept, removed = [], []
    for text, found in zip(data, spans):
        runs, at, rest = [], 0, []
        for start, stop in sorted((s["start"], min(s["stop"], len(text))) for s in found):
            if runs and start <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], stop)
            else:
                runs.append([start, stop])
        for start, stop in runs:
            rest.append(text[at:start])
            at = stop
        kept.append(b"".join([*rest, text[at:]]))
        removed.append([{"start": a, "stop": b} for a, b in runs])
    return pd.DataFrame({"kept": kept, "spans": removed})


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                   text_col: str = "text", group_size: int = GROUP_SIZE) -> DataFrame:
    """One row per document: its id, its text as UTF-8 ``data``, the ``spans`` removed from it (byte
    offsets, disjoint, in order), the bytes ``kept``, and its other columns as a struct ``row``.

    Removes every byte covered by a string of ``length`` bytes that also starts anywhere else, in the same
    or another document; both places go. Null texts count as empty. Repeated rows repeat each other, so
    they lose all their strings of that length. Rows are told apart by id and text; a null id is an id.
    An empty table gives none."""
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    # Structs with equal fields are equal, null ids included.
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(data).alias("version"))
    whole = docs.select(doc.alias("doc"), data.alias("data"), row.alias("row"))
    spans = repeated_spans(spark, whole.select("doc", "data"), length, group_size)
    found = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("found"))
    cut = whole.join(found, "doc", "left").select(
        F.col("doc.id").alias(id_col), "row", "data", _cut("data", F.coalesce("found", F.array().cast(_SPANS))).alias("cut"))
    return cut.select(id_col, "data", "cut.spans", "cut.kept", "row")
