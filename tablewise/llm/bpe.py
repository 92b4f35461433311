"""Byte-level BPE from a file of ranks, by dynamic programming over prefixes.

The tokens of a prefix, but for the last, are those of a shorter prefix. So it is enough to keep, for each
prefix of a match of the split pattern, its last token: the only one that ends there and that merging would
leave beside the token before it. Text that is appended goes on from there, and an edit costs only what
follows it within the matches it touches.
"""

from __future__ import annotations

import os
from base64 import b64decode
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .codes import CodeBook, joined, slices

#: How texts are split before merging, as the vocabulary was made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters behind a match that can decide where it ends: a contraction needs two.
AHEAD = 2
#: Pairs of tokens whose answer is kept.
PAIRS = 1 << 18
_NEVER = 1 << 40


def default_path() -> str:
    """The file of ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 and a number."""
    return {b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class Vocabulary:
    """Tells which tokens may stand side by side, and from that the tokens of any bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Lengths of the tokens that three given bytes can end, longest first.
        lengths = defaultdict(lambda: {1, 2})
        for token in ranks:
            lengths[token[-3:]].add(len(token))
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.edges: dict[int, tuple[list[int], list[int]] | None] = {}
        #: Pairs of tokens, and whether they can follow each other in an encoding.
        self.pairs: dict[tuple[int, int], bool] = {}
        self.latest: tuple[bytes, list[int]] = b"", []

    def _edges(self, token: int) -> tuple[list[int], list[int]] | None:
        """Tokens that stand at the left and at the right edge of ``token`` while it is merged, in order;
        None if merging never gives it."""
        if token not in self.edges:
            data, found = self.tokens[token], ([token], [token]) if len(self.tokens[token]) == 1 else None
            for cut in range(1, len(data)):
                a, b = self.ranks.get(data[:cut], _NEVER), self.ranks.get(data[cut:], _NEVER)
                if max(a, b) < token and self._edges(a) and self._edges(b) and self._stay(a, b, token):
                    found = [*self._edges(a)[0], token], [*self._edges(b)[1], token]
                    break
            self.edges[token] = found
        return self.edges[token]

    def _stay(self, a: int, b: int, below: int = _NEVER) -> bool:
        """Whether no merge of a rank under ``below`` crosses from ``a`` to ``b``.

        While both are merged, the tokens at their common edge grow in the order of ranks; a crossing
        merge happens if its rank comes before the next growth. Of equal ranks, the leftmost is first."""
        left, right = self._edges(a)[1], self._edges(b)[0]
        i = j = 0
        while True:
            crossing = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], _NEVER)
            grow_left = left[i + 1] if i + 1 < len(left) else _NEVER
            grow_right = right[j + 1] if j + 1 < len(right) else _NEVER
            if crossing < below and crossing < grow_left and crossing <= grow_right:
                return False
            if grow_left == grow_right == _NEVER:
                return True
            i, j = (i + 1, j) if grow_left <= grow_right else (i, j + 1)

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Add to ``last`` until it holds the last token of each prefix of ``data``."""
        ranks, lengths, pairs = self.ranks.get, self.lengths.get, self.pairs
        if len(pairs) > PAIRS:
            pairs.clear()
        for end in range(len(last) + 1, len(data) + 1):
            for size in lengths(data[max(0, end - 3):end], (2, 1)):
                if size > end or (token := ranks(data[end - size:end])) is None:
                    continue
                if size == end:
                    stays = self._edges(token)
                elif (stays := pairs.get(pair := (last[end - size - 1], token))) is None:
                    stays = pairs[pair] = bool(self._edges(token)) and self._stay(*pair)
                if stays:
                    last.append(token)
                    break
        return last

    def chain(self, last: list[int]) -> list[int]:
        """The tokens of the longest prefix."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def encode_match(self, text: str) -> list[int]:
        """Tokens of one match of the split pattern. Matches in alphabetical order go on from each other."""
        data = text.encode()
        if data in self.ranks:
            return [self.ranks[data]]
        shared = 0
        for a, b in zip(data, self.latest[0]):
            if a != b:
                break
            shared += 1
        self.latest = data, self.extend(self.latest[1][:shared], data)
        return self.chain(self.latest[1])


class EditableText:
    """A text that stays encoded while it is appended to and edited."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.text = vocabulary, ""
        self.starts, self.prefixes = [0], []
        self.append(text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``stop``.

        Matches that end well before the edit stay, as do those from the first old edge behind it on.
        The others go on from the bytes they share with the old match at their place."""
        old, self.text = self.text, self.text[:start] + text + self.text[stop:]
        first = max(0, bisect_right(self.starts, start - AHEAD) - 1)
        moved, edges = len(self.text) - len(old), {at: k for k, at in enumerate(self.starts)}
        starts, prefixes, rest = self.starts[:first], self.prefixes[:first], len(self.prefixes)
        for match in regex.finditer(PATTERN, self.text, pos=self.starts[first]):
            if match.start() - moved >= stop and match.start() - moved in edges:
                rest = edges[match.start() - moved]
                break
            last, data = [], match.group().encode()
            if match.start() <= start and (k := edges.get(match.start(), len(self.prefixes))) < len(self.prefixes):
                shared = os.path.commonprefix([data, old[self.starts[k]:self.starts[k + 1]].encode()])
                last = self.prefixes[k][:len(shared)]
            starts.append(match.start())
            prefixes.append(self.vocabulary.extend(last, data))
        self.starts = starts + [at + moved for at in self.starts[rest:]]
        self.prefixes = prefixes + self.prefixes[rest:]

    def ids(self) -> list[int]:
        whole = (self.vocabulary.ranks.get(self.text[a:b].encode()) for a, b in pairwise(self.starts))
        return [token for rank, last in zip(whole, self.prefixes) for token in ([rank] if rank is not None else self.vocabulary.chain(last))]


def token_ids(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Ids of a text column as binary, four little-endian bytes each; null counts as empty.

    ``ranks`` is the content of a file of ranks. It is broadcast; its size doesn't depend on the data.
    Each task keeps the tokens of matches it has seen, within a number of bytes."""
    file = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        book, split = CodeBook(Vocabulary(read_ranks(file.value)).encode_match), regex.compile(PATTERN).findall
        for texts in slices(batches):
            yield pa.array([ids.astype("<u4").tobytes() for ids in book.texts(texts.to_pylist(), split)], pa.binary())
    return encode(text)


def decoded(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """The bytes that a column of ids, as ``token_ids`` gives them, stands for; null stays null.

    Raises an error for an id that the vocabulary doesn't have."""
    file = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in read_ranks(file.value).items()}
        known = np.isin(np.arange(max(tokens) + 2), list(tokens))
        pieces = [tokens.get(rank, b"") for rank in range(len(known))]
        starts, data = np.cumsum([0, *map(len, pieces)]), np.frombuffer(b"".join(pieces), np.uint8)
        for column in slices(batches):
            out = []
            for ids in column.to_pylist():
                places = np.minimum(np.frombuffer(ids or b"", "<u4").astype(np.int64), len(known) - 1)
                if not known[places].all():
                    raise ValueError(f"no token has one of the ids {sorted(set(places[~known[places]].tolist()))[:5]}")
                out.append(None if ids is None else joined(data, starts, places)[0].tobytes())
            yield pa.array(out, pa.binary())
    return decode(ids)


def encode_documents(spark: SparkSession, docs: DataFrame, path: str | None = None, text_col: str = "text") -> DataFrame:
    """The documents with their tokens as ``ids`` and, read back from these, their bytes as ``decoded``.

    Columns of these names are replaced. Texts are taken whole; a null one has no tokens. Repeated rows
    and an empty table need no care."""
    file = spark.read.format("binaryFile").load(path or default_path()).first().content
    coded = docs.withColumn("ids", token_ids(spark, F.col(text_col), bytes(file)))
    return coded.withColumn("decoded", decoded(spark, F.col("ids"), bytes(file)))
