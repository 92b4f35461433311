"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from .codes import CodeBook, slices


def default_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split_words(text: str) -> list[str]:
    """Words between white space, in lower case where a letter has no context."""
    if text.isascii() and "<|" not in text:  # no special token
        text = text.lower()
    # Python also splits at four control characters that are no white space.
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [word for word in text.split(" ") if word]
    return text.split()


class WordCoder:
    """Encodes texts word by word and remembers the words it has seen.

    For tokenizers that split at white space and drop it, as those with word ends do: a text's ids are
    then those of its words. A word of letters goes straight to the tokenizer's merges, as normalising
    and splitting would leave it whole; any other goes through the whole tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        every = "".join(map(chr, range(128, 0x250)))
        self.written = {c: split.pre_tokenize_str(c)[0][0] for c in every if c.isalpha()}
        self.ends = {end: [token.id for token in self.merges.tokenize(end)] for end in ".,"}
        self.latest: tuple[str, list[int]] = "", []
        self.book = CodeBook(self.word)

    def word(self, word: str) -> list[int]:
        """Ids of a word. Words in alphabetical order find their own start in the one before."""
        body = word[:-1] if word[-1] in ".," else word
        if body != self.latest[0]:
            if not body.isalpha():
                return self.tokenizer.encode(word, add_special_tokens=False).ids
            written = body.lower()
            if not body.isascii():
                # Letters up to U+024F have no context in lower case and, U+0130 aside, one letter of it.
                if max(body) > "\u024f" or "\u0130" in body or not unicodedata.is_normalized("NFC", body):
                    return self.tokenizer.encode(word, add_special_tokens=False).ids
                written = "".join([self.written.get(c, c) for c in written])
            self.latest = body, [token.id for token in self.merges.tokenize(written)]
        return self.latest[1] if body is word else self.latest[1] + self.ends[word[-1]]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, none for null."""
        return self.book.texts(texts, split_words)


def token_ids(spark: SparkSession, text: Column, path: str | None = None, end: int | None = 1) -> Column:
    """Ids of a text column as binary, four bytes each in little-endian order, ``end`` last if given.

    No special tokens are added, null counts as empty. The tokenizer's file is broadcast; its size doesn't
    depend on the data. Each task keeps the words it has seen, within a number of bytes."""
    file = spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(path or default_path()).first().content))
    last = b"" if end is None else np.array([end], "<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = WordCoder(file.value.decode())
        for texts in slices(batches):
            yield pa.array([ids.astype("<u4").tobytes() + last for ids in coder.encode(texts.to_pylist())], pa.binary())
    return encode(text)
