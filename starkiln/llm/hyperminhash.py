"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017)."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import Column

from starkiln.llm.words import (
    GOLDEN_RATIO,
    TokenizedTexts,
    is_not_whitespace,
    splitmix64,
    shingle_hashes,
)

MANTISSA_BITS = 10
HASHES_PER_BUCKET = 8

# Approximate rate at which two different minimum hashes map to the same register value, per unit
# of mantissa resolution, for sets of equal size.
_COLLISION_RATE = 0.169919487
_EMPTY_HASH = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class HyperMinHash:
    """Near-duplicate detection with HyperMinHash sketches and LSH banding.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_size``-word shingle
    sets is at least ``threshold``. Banding and the similarity estimate each have a false negative
    rate of at most ``miss_rate`` at the threshold, and it drops steeply for more similar pairs.
    """

    shingle_size: int = 5
    threshold: float = 0.8
    buckets: int = 512
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_size < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_size must be positive, and threshold above 0 and at most 1"
            )
        if self.buckets not in (2**power for power in range(4, 12)):
            raise ValueError("buckets must be a power of two from 16 to 2048")

    def shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
        """
        words = TokenizedTexts(
            [text.encode().lower().decode() for text in texts], is_not_whitespace
        )
        shingles = shingle_hashes(words.hashes, self.shingle_size)
        sets = []
        for start, count in zip(words.first, words.counts):
            if count < self.shingle_size:
                sets.append(
                    shingle_hashes(words.hashes[start : start + count], max(count, 1))
                )
            else:
                hashes = np.sort(
                    shingles[start : start + count - self.shingle_size + 1]
                )
                sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        return sets

    def registers(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one sketch per set: the leading zeros and next 10 bits of each bucket's min hash.

        A small set would leave most buckets empty, and empty bands collide. To densify the sketch,
        each shingle seeds a sequence of increasing hashes, and a set draws as many as it needs to
        fill its buckets. A register value of 0 marks the rare bucket that remains empty.
        """
        minima = np.full((len(sets), self.buckets), _EMPTY_HASH, np.uint64)
        for row, shingles in zip(minima, sets):
            num_draws = -(-HASHES_PER_BUCKET * self.buckets // max(len(shingles), 1))
            draw_idx = np.arange(num_draws, dtype=np.uint64)[:, None]
            hashes = splitmix64(shingles + draw_idx * GOLDEN_RATIO)
            bucket_idx = (hashes & (self.buckets - 1)).view(np.int64)
            np.minimum.at(
                row, bucket_idx.ravel(), (hashes >> 16 | (draw_idx << 48 | 1)).ravel()
            )

        fraction, bits = np.frexp(minima.astype(float))
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
        return np.where(
            minima == _EMPTY_HASH, 0, (64 - bits) << MANTISSA_BITS | mantissa
        ).astype("<u2")

    @cached_property
    def band_width(self) -> int:
        """Registers per band: the most that ``miss_rate`` allows, to minimize false positives."""
        widths = range(1, self.buckets + 1)
        miss_rates = {w: (1 - self.threshold**w) ** (self.buckets // w) for w in widths}
        return max(
            (width for width in widths if miss_rates[width] <= self.miss_rate),
            default=1,
        )

    @property
    def bands(self) -> int:
        return self.buckets // self.band_width

    def band_hashes(self, registers: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band for each sketch."""
        banded = registers[:, : self.bands * self.band_width].astype(np.uint64)
        multipliers = splitmix64(np.arange(self.band_width, dtype=np.uint64))
        return banded.reshape(-1, self.bands, self.band_width) @ multipliers

    def estimates(
        self,
        sketch: np.ndarray,
        set_size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of one sketch to several, corrected for collisions."""
        num_empty = (other_sketches[:, sketch == 0] == 0).sum(axis=1)
        num_matches = (other_sketches == sketch).sum(
            axis=1, dtype=np.uint16
        ) - num_empty
        size_factor = 4.0 * set_size * other_sizes / (set_size + other_sizes) ** 2
        collision_prob = _COLLISION_RATE / 2**MANTISSA_BITS * size_factor
        return (num_matches / (self.buckets - num_empty) - collision_prob) / (
            1 - collision_prob
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff whose false negative rate at the threshold is within ``miss_rate``."""
        match_pmf = np.ones(1)
        for _ in range(self.buckets):
            match_pmf = np.convolve(match_pmf, [1 - self.threshold, self.threshold])
        empty_margin = 1 + self.buckets // 128
        return (
            match_pmf.cumsum().searchsorted(self.miss_rate) - empty_margin
        ) / self.buckets

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return self.suffices(overlap, len(left) + len(right))

    def suffices(
        self, overlap: int | Column, total_size: int | Column
    ) -> bool | Column:
        """Check the Jaccard threshold from overlap and summed set sizes, in integer arithmetic."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (total_size - overlap) * numerator

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()
