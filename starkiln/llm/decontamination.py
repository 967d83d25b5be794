"""Benchmark contamination detection in training documents using SimHash.

Each document is scanned with sliding windows roughly the length of a benchmark item. Each window
gets a 64-bit SimHash of its words (Charikar, 2002), and multi-index hashing over four 16-bit blocks
(Norouzi et al., 2012) returns every item fingerprint within a Hamming radius. Candidates are then
verified by weighted shingle containment.

Items are grouped by window size and fingerprinted at every offset, so documents can be scanned
with a stride of several words and a verbatim copy still produces an exact fingerprint match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from starkiln.llm.columns import packed, unpack_columns
from starkiln.llm.words import (
    TokenizedTexts,
    is_alphanumeric,
    concat_ranges,
    shingle_hashes,
    text_udf,
)
from starkiln.operators.joins import Lookup
from starkiln.sources.folders import create_scratch_folder, truncate_lineage

BLOCKS = 4
BLOCK_VALUES = 2**16
MAX_WORD_WEIGHT = 8
MAX_WINDOW = 4096
WORDS_PER_CHUNK = 8192
SHARD_CHARACTERS = 500_000

_LEAKS_TYPE = "array<struct<item_id: bigint, similarity: double>>"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a document.

    Words are case-folded alphanumeric sequences, so case, punctuation and whitespace are ignored.
    Each shingle of ``shingle_size`` words is weighted by its character count. A document window
    within Hamming distance ``radius`` of an item window is a candidate. Its similarity is the
    fraction of the item's shingle weight found around it, and must be at least ``threshold``.
    Verbatim copies are always detected.
    """

    shingle_size: int = 5
    threshold: float = 0.8
    radius: int = 11


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    shard_characters: int = SHARD_CHARACTERS,
) -> DataFrame:
    """Add a ``leaks`` column of (item_id, similarity) matches to ``docs``, sorted by item id.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If it fits in ``shard_characters``,
    it is sent to every task and the corpus is not shuffled. A larger benchmark is split into
    shards of that size, with one pass over the corpus per shard.

    Null and empty documents have no matches, and long documents are not truncated. Items shorter
    than one shingle are too short to identify and are ignored. Items with the same id, including
    null, are reported once with their highest similarity. Each row is evaluated independently,
    including duplicates. All columns are preserved, except that an existing ``leaks`` column is
    overwritten. Either input may be empty.
    """
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where("text <> ''")
        .distinct()
    )
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = math.ceil(total_chars / shard_characters)
    if num_shards <= 1:
        return docs.withColumn("leaks", _find_shard_leaks(items, matching))

    scratch_dir = create_scratch_folder(docs.sparkSession)
    digest = sha2("text", 256)
    for shard_id in range(num_shards):
        shard = items.where(pmod(xxhash64("item_id", "text"), num_shards) == shard_id)
        matches = docs.select(
            digest.alias("content"), inline(_find_shard_leaks(shard, matching))
        )
        matches.write.parquet(f"{scratch_dir}/shard={shard_id}")
    grouped = docs.sparkSession.read.parquet(scratch_dir).groupBy("content", "item_id")
    leaks = sort_array(collect_list(struct("item_id", "similarity"))).alias("leaks")
    by_content = (
        grouped.agg(F.max("similarity").alias("similarity"))
        .groupBy("content")
        .agg(leaks)
    )
    annotated = Lookup(truncate_lineage(by_content), "content").attach(
        packed(docs, content=digest)
    )
    return unpack_columns(annotated, leaks=coalesce("leaks", array()))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_leaks`` reports no matches."""
    annotated = find_leaks(packed(docs, text=col("text")), benchmark, **options)
    return unpack_columns(annotated.where(F.size("leaks") == 0))


def _find_shard_leaks(shard: DataFrame, matching: MatchConfig) -> Column:
    items = shard.collect()
    index = BenchmarkIndex(
        [item.item_id for item in items], [item.text for item in items], matching
    )
    return text_udf(index.leaks, _LEAKS_TYPE)("text")


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    A match differs from the query by at most ``radius // 4`` bits in at least one of the four
    blocks, so each fingerprint is indexed under every block value within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            counts = np.bincount(keys, minlength=BLOCK_VALUES).astype(np.int32)
            self._tables.append(
                (counts, np.cumsum(counts, dtype=np.int32) - counts, entries)
            )

    def within_radius(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return (query index, stored fingerprint index) for every pair within the radius."""
        pairs = set()
        for block, (counts, starts, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hit_counts = counts.take(block)
            query_idx = np.flatnonzero(hit_counts > 0)
            hit_counts = hit_counts.take(query_idx)
            hit_idx = entries.take(
                concat_ranges(hit_counts, starts.take(block.take(query_idx)))
            )
            query_idx = np.repeat(query_idx, hit_counts)
            distances = np.bitwise_count(
                self.fingerprints.take(hit_idx) ^ queries.take(query_idx)
            )
            matches = np.flatnonzero(distances <= self.radius)
            pairs.update(zip(query_idx[matches].tolist(), hit_idx[matches].tolist()))
        return pairs


class SimHashVotes:
    """Prefix sums of the weighted per-bit SimHash votes for words ``begin`` to ``end``.

    Words are weighted by length, up to a cap, so short common words have little influence. The
    sums are 16 bits wide and added four at a time. They may overflow, but the difference across a
    window is still exact.
    """

    def __init__(self, words: TokenizedTexts, begin: int, end: int):
        hashes = words.hashes[begin:end]
        weights = np.minimum(words.lengths[begin:end], MAX_WORD_WEIGHT).astype(
            np.uint16
        )
        votes = np.zeros((len(hashes) + 1, 64), np.uint16)
        votes[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        votes[1:] *= weights[:, None]
        self._ayes = np.cumsum(votes.view(np.uint64), axis=0)
        self._cast = np.append(0, np.cumsum(weights, dtype=np.int64))
        self._begin = begin

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the SimHash (weighted bit majority) of the ``size``-word window at each start."""
        offsets = starts - self._begin
        bit_votes = self._ayes.take(offsets + size, axis=0)
        bit_votes -= self._ayes.take(offsets, axis=0)
        half_weight = ((self._cast[offsets + size] - self._cast[offsets]) >> 1).astype(
            np.uint16
        )
        return np.packbits(bit_votes.view(np.uint16) > half_weight[:, None]).view(
            np.uint64
        )


class BenchmarkIndex:
    """Index of a benchmark shard. Only raw items are serialized; tasks build the tables lazily."""

    def __init__(self, ids: list[int | None], texts: list[str], matching: MatchConfig):
        self.ids = ids
        self.texts = texts
        self.matching = matching

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return the (item id, similarity) matches for each text."""
        words = _tokenize(texts)
        matches = [{} for _ in texts]
        for doc_idx, item_idx, start in set(self._candidates(words)):
            similarity, best = (
                self._similarity(words, doc_idx, item_idx, start),
                matches[doc_idx],
            )
            if similarity >= best.get(self.ids[item_idx], self.matching.threshold):
                best[self.ids[item_idx]] = similarity
        return [
            sorted(best.items(), key=lambda hit: (hit[0] is not None, hit))
            for best in matches
        ]

    @cached_property
    def _items(self) -> TokenizedTexts:
        return _tokenize(self.texts)

    @cached_property
    def _rungs(self) -> list[tuple[int, np.ndarray, HammingIndex]]:
        """A (window size, item window starts, Hamming index) tuple for each window size in use."""
        items = self._items
        window_sizes = _window_sizes(self.matching.shingle_size)
        min_word_counts = [size + _stride(size) - 1 for size in window_sizes]
        levels = np.searchsorted(min_word_counts, items.counts, side="right") - 1
        votes = SimHashVotes(items, 0, len(items.starts))
        indexes = []
        for level in np.unique(levels[levels >= 0]):
            size, item_indices = window_sizes[level], np.flatnonzero(levels == level)
            starts = concat_ranges(
                items.counts[item_indices] - size + 1, items.first[item_indices]
            )
            index = HammingIndex(votes.fingerprints(starts, size), self.matching.radius)
            indexes.append((size, starts, index))
        return indexes

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, implied item start) for each matching window pair."""
        windows = [_window_starts(words, size) for size, _, _ in self._rungs]
        for begin in range(0, len(words.starts) if windows else 0, WORDS_PER_CHUNK):
            end = begin + WORDS_PER_CHUNK
            votes = SimHashVotes(words, begin, end + self._rungs[-1][0])
            for (size, item_starts, index), starts in zip(self._rungs, windows):
                starts = starts[slice(*starts.searchsorted([begin, end]))]
                for window_idx, hit_idx in index.within_radius(
                    votes.fingerprints(starts, size)
                ):
                    item_idx = self._items.owners[item_starts[hit_idx]]
                    offset = item_starts[hit_idx] - self._items.first[item_idx]
                    yield words.owners[starts[window_idx]], item_idx, starts[
                        window_idx
                    ] - offset

    def _similarity(
        self, words: TokenizedTexts, doc_idx: int, item_idx: int, start: int
    ) -> float:
        """Return the item's weighted containment near ``start``, padded to allow for insertions."""
        size = self.matching.shingle_size
        span = slice(*self._items.first[item_idx : item_idx + 2])
        length = span.stop - span.start
        begin = max(start - length // 4, words.first[doc_idx])
        end = min(start + length + length // 4, words.first[doc_idx + 1])
        doc_shingles = set(shingle_hashes(words.hashes[begin:end], size).tolist())
        found = [
            h in doc_shingles
            for h in shingle_hashes(self._items.hashes[span], size).tolist()
        ]
        weights = np.convolve(self._items.lengths[span], np.ones(size), "valid")
        return float(weights[found].sum() / weights.sum())


def _tokenize(texts: list[str]) -> TokenizedTexts:
    return TokenizedTexts([text.casefold() for text in texts], is_alphanumeric)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, BLOCKS).T)


def _window_sizes(min_size: int) -> list[int]:
    """Return window sizes up to ``MAX_WINDOW``, each about a third larger than the previous."""
    sizes = [min_size]
    while (next_size := sizes[-1] * 4 // 3 + 1) <= MAX_WINDOW:
        sizes.append(next_size)
    return sizes


def _stride(size: int) -> int:
    return max(size // 5, 1)


def _window_starts(words: TokenizedTexts, size: int) -> np.ndarray:
    """Return window start offsets. The stride restarts at each text, so batching has no effect."""
    num_windows = np.maximum((words.counts - size) // _stride(size) + 1, 0)
    return concat_ranges(num_windows) * _stride(size) + np.repeat(
        words.first[:-1], num_windows
    )
