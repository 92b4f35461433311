"""Codes of words that come again and again, kept within a number of bytes."""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes that a book of codes takes at most, about, and characters of text that are split at a time.
LIMIT, PORTION = 80 << 20, 1 << 21
#: Rows of a column that Python holds at a time.
ROWS = 512
#: What Python keeps for a word beside its characters and codes: an entry of a hash table and two numbers.
_ENTRY = 150


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A column's batches in parts of ROWS rows, an empty one as it is."""
    for batch in batches:
        for at in range(0, len(batch) or 1, ROWS):
            yield batch.slice(at, ROWS)


def joined(values: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[p]:starts[p + 1]]`` of all places end to end, and where each ends."""
    sizes = starts[places + 1] - starts[places]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[places] - ends + sizes, sizes)], ends


class CodeBook:
    """Remembers the codes that ``code`` gives for words.

    Once it holds ``limit`` bytes it forgets all of them, so its memory doesn't grow with the corpus."""

    def __init__(self, code: Callable[[str], Iterable[int]], limit: int = LIMIT):
        self.code, self.limit = code, limit
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.values, self.size = array("q", [0]), array("I"), 0

    def _learn(self, words: set[str]) -> None:
        code, values, starts = self.code, self.values, self.starts
        before, first = len(values), len(starts) - 1
        order = sorted(words)  # so that similar words follow each other
        for word in order:
            values.extend(code(word))
            starts.append(len(values))
        self.known.update(zip(order, range(first, len(starts))))
        self.size += sum(map(sys.getsizeof, order)) + _ENTRY * len(order) + 4 * (len(values) - before)

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words end to end, and where those of each word end."""
        every = set(words)
        if new := every.difference(self.known):
            if self.size > self.limit:
                self._forget()
                new = every
            self._learn(new)
        places = list(map(self.known.__getitem__, words))
        # Copies, as an array that numpy looks into can't grow.
        return joined(np.array(self.values, np.uint32), np.array(self.starts, np.int64), np.array(places, np.int64))

    def texts(self, texts: list[str | None], split: Callable[[str], list[str]]) -> Iterator[np.ndarray]:
        """Codes of each text's words, as ``split`` finds them; null counts as empty."""
        at = 0
        while at < len(texts):
            found, counts, size = [], [], 0
            while at < len(texts) and size < PORTION:
                words = split(texts[at] or "")
                found += words
                counts.append(len(words))
                size += len(texts[at] or "")
                at += 1
            values, ends = self.codes(found)
            yield from np.split(values, np.r_[0, ends][np.cumsum(counts)][:-1])
