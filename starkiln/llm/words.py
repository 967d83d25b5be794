"""Splitting and hashing texts inside a task, a hundred kilobytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHARACTERS_PER_BATCH = 100_000
TEXTS_PER_BATCH = 128

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_udf(
    compute: Callable[[list[str]], Sequence], kind: str
) -> Callable[..., Column]:
    """A column function of type ``kind``, from one that gives a value for each text of a list."""
    data_type = DataType.fromDDL(kind)
    arrow_type = to_arrow_type(data_type)

    def over_texts(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(compute(piece), arrow_type)
            for piece in batch_texts(decode_texts(texts))
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return arrow_udf(over_texts, data_type)


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """The texts one by one. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    for text in texts:
        yield str(text.as_buffer(), "utf-8", "replace") if text.is_valid else ""


def batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Whole texts in lists small enough that their arrays stay in the processor's cache."""
    piece, characters = [], 0
    for text in texts:
        piece.append(text)
        characters += len(text)
        if characters >= CHARACTERS_PER_BATCH or len(piece) == TEXTS_PER_BATCH:
            yield piece
            piece, characters = [], 0
    if piece:
        yield piece


def is_not_whitespace(codes: np.ndarray) -> np.ndarray:
    return (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))


def character_class(
    test: Callable[[np.ndarray], np.ndarray], codes: np.ndarray
) -> np.ndarray:
    """Apply a ``numpy.strings`` test to every code point, by a table of those that can occur."""
    alphabet = np.arange(codes.max(initial=0) + 1, dtype=np.uint32)
    return test(alphabet.view("<U1")).take(codes)


def is_alphanumeric(codes: np.ndarray) -> np.ndarray:
    return character_class(np.strings.isalnum, codes)


class TokenizedTexts:
    """The words of several texts laid end to end: maximal runs of the chosen characters.

    Word ``i`` is ``joined[starts[i]:ends[i]]``. Text ``t`` begins at character ``origins[t]`` and
    owns the words from ``first[t]`` up to ``first[t + 1]``.
    """

    def __init__(
        self, texts: Sequence[str], in_word: Callable[[np.ndarray], np.ndarray]
    ):
        self.joined = "\n".join(["", *texts, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), "<u4")
        self.inside = in_word(self.codes)
        edges = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.lengths = self.ends - self.starts
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)

    def __getitem__(self, word: int) -> str:
        return self.joined[self.starts[word] : self.ends[word]]

    @cached_property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        placed = concat_ranges(self.lengths).view(np.uint64) << 32
        placed |= self.codes[self.inside]
        return splitmix64(
            np.add.reduceat(splitmix64(placed), np.cumsum(self.lengths) - self.lengths)
        )


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, indexed by the first of them."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO
        hashes += word_hashes[offset : offset + count]
    return splitmix64(hashes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 step: a one-to-one mapping in which every bit affects every other."""
    mixed = values + GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """For each run in turn, the ``length`` numbers that count up from its start."""
    places = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    places += np.arange(len(places))
    return places
