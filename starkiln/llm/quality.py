"""Document quality ranking with a Bradley-Terry model.

Each text has a *strength*, a weighted sum of surface-level text features. The probability that one
text is preferred to another is the logistic function of the difference in their strengths, so the
weights are fitted with logistic loss on the feature differences of preference pairs. Pairwise
preferences give no absolute quality threshold, so the cutoff is set at a quantile of the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    split,
    when,
    xxhash64,
)

from starkiln.llm.training import fit_logistic, labelled_sample
from starkiln.llm.words import (
    TokenizedTexts,
    character_class,
    is_not_whitespace,
    shingle_hashes,
    text_udf,
)
from starkiln.sources.folders import truncate_lineage

# The statistics returned by ``compute_text_statistics``, each in [0, 1].
STATISTICS = (
    "length",
    "word_length",
    "letters",
    "capitals",
    "digits",
    "symbols",
    "line_breaks",
    "short_words",
    "words_without_letters",
    "words_ending_in_symbols",
    "sentence_ends",
    "stutter",
    "repeated_words",
    "repeated_phrases",
)

# Strength is piecewise linear in each statistic, with knots at these values.
KNOTS = np.array([0, 0.01, 0.03, 0.07, 0.15, 0.3, 0.5, 0.75, 1])

PENALTY_PER_PAIR = 1e-4
BINS_PER_UNIT = 100

_SENTENCE_ENDS = [ord(mark) for mark in ".!?"]
_PUNCTUATION = [ord(mark) for mark in ".,;:?'\"()-’“”"]


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Fitted weights and the strengths of any labelled ``good`` and ``bad`` examples."""

    weights: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Score each full text independently. Higher is better, and null is treated as empty."""
        weights = self.weights
        return text_udf(
            lambda texts: _compute_strengths(compute_text_statistics(texts), weights),
            "double",
        )(text)


def fit_preferences(pairs: DataFrame, max_pairs: int = 30_000) -> QualityModel:
    """Fit a model on up to ``max_pairs`` pairs of ``preferred`` and ``rejected`` texts."""
    pair_stats = pairs.select(
        _statistics_column("preferred").alias("better"),
        _statistics_column("rejected").alias("worse"),
        xxhash64("preferred", "rejected").alias("lot"),
    )
    sample = pair_stats.orderBy("lot").take(max_pairs)
    preferred, rejected = (
        _to_matrix([row[side] for row in sample]) for side in ("better", "worse")
    )
    return QualityModel(
        _fit_bradley_terry(preferred, rejected), good=np.empty(0), bad=np.empty(0)
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_pairs: int = 30_000,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` documents with ``labels`` (doc_id, quality).

    Up to ``max_pairs`` preference pairs are sampled, each with a random good and a random bad
    example. Null labels and ids are ignored. If either class is missing, all texts get the same
    strength.
    """
    examples = labelled_sample(docs, labels, "quality", max_examples)
    rows = sorted(examples.select("label", _statistics_column("text")).collect())
    good, bad = (
        _to_matrix([stats for label, stats in rows if label == target])
        for target in (True, False)
    )
    n_pairs = min(len(good) * len(bad), max_pairs)
    rng = np.random.default_rng(0)
    weights = _fit_bradley_terry(rng.choice(good, n_pairs), rng.choice(bad, n_pairs))
    return QualityModel(
        weights, _compute_strengths(good, weights), _compute_strengths(bad, weights)
    )


def rank_quality(
    docs: DataFrame,
    model: QualityModel,
    drop_share: float | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``quantile``, ``score`` (0 to 1) and ``kept`` for each row.

    ``quantile`` is the exact fraction of rows in lower strength bins, using a bin width of 0.01.
    Rows at or above the ``drop_share`` quantile are kept and score at least ``threshold``. The
    default is the quantile that best separates the model's good and bad examples.

    Tied rows, such as duplicate texts, are kept or dropped together. Null text is scored as empty.
    Ids may be null or duplicated, other columns are ignored, and empty input produces empty output.
    """
    strength_bin = floor(col("strength") * BINS_PER_UNIT)
    strengths = truncate_lineage(
        docs.select("doc_id", model.strength("text").alias("strength"))
    )
    # Features lie in [0, 1], so the weights bound the number of bins collected to the driver.
    histogram = dict(strengths.groupBy(strength_bin).count().collect()) or {0: 1}
    bins = np.arange(min(histogram), max(histogram) + 2)
    counts = np.array([histogram.get(bin_id, 0) for bin_id in bins])
    cdf = (np.cumsum(counts) - counts) / counts.sum()
    bin_edges = bins / BINS_PER_UNIT

    cutoff_index = (
        _find_best_threshold(bin_edges, model)
        if drop_share is None
        else cdf.searchsorted(drop_share)
    )
    is_kept = strength_bin >= int(bins[cutoff_index])
    logit = (
        col("strength")
        - float(bin_edges[cutoff_index])
        + math.log(threshold / (1 - threshold))
    )
    score = 1 / (1 + exp(-logit))
    passing_score = greatest(score, lit(threshold))
    failing_score = least(score, lit(math.nextafter(threshold, 0)))
    quantiles = split(lit(",".join(map(str, cdf))), ",").cast("array<double>")
    return strengths.withColumns(
        {
            "quantile": get(quantiles, (strength_bin - int(bins[0])).cast("int")),
            "score": when(is_kept, passing_score).otherwise(failing_score),
            "kept": is_kept,
        }
    )


def compute_text_statistics(texts: list[str]) -> np.ndarray:
    """Return one row of language-agnostic ``STATISTICS`` per text."""
    words = TokenizedTexts(texts, is_not_whitespace)
    codes = words.codes
    text_ids = words.owners
    last_pos = words.ends - 1

    def char_fraction(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.origins[:-1], dtype=np.int32) / np.diff(
            words.origins
        )

    def mean_per_word(
        values: np.ndarray, group_ids: np.ndarray = text_ids
    ) -> np.ndarray:
        return np.bincount(group_ids, values, len(texts)) / np.maximum(words.counts, 1)

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        ngrams = shingle_hashes(words.hashes, n)
        valid_starts = np.flatnonzero(text_ids[: len(ngrams)] == text_ids[n - 1 :])
        keys = np.sort(
            text_ids[valid_starts].view(np.uint64) << 48 | ngrams[valid_starts] >> 16
        )
        return mean_per_word(keys[1:] == keys[:-1], (keys[1:] >> 48).view(np.int64))

    is_letter = character_class(np.strings.isalpha, codes)
    is_digit = character_class(np.strings.isdigit, codes)
    is_symbol = words.inside & ~is_letter & ~is_digit
    is_symbol[is_symbol] = ~np.isin(codes[is_symbol], _PUNCTUATION)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    stats = {
        "length": np.log1p(words.counts) / 10,
        "word_length": mean_per_word(words.lengths) / 20,
        "letters": char_fraction(is_letter),
        "capitals": char_fraction(character_class(np.strings.isupper, codes)),
        "digits": char_fraction(is_digit),
        "symbols": char_fraction(is_symbol),
        "line_breaks": char_fraction(codes == ord("\n")),
        "short_words": mean_per_word((words.lengths <= 3) & is_letter[words.starts]),
        "words_without_letters": mean_per_word(
            ~is_letter[words.starts] & ~is_letter[last_pos]
        ),
        "words_ending_in_symbols": mean_per_word(is_symbol[last_pos]),
        "sentence_ends": mean_per_word(np.isin(codes[last_pos], _SENTENCE_ENDS)),
        "stutter": mean_per_word(repeats_previous, text_ids[1:]),
        "repeated_words": duplicate_ngram_fraction(1),
        "repeated_phrases": duplicate_ngram_fraction(3),
    }
    return np.column_stack([stats[name] for name in STATISTICS]).clip(0, 1)


def _statistics_column(text_col: str) -> Column:
    return text_udf(
        lambda texts: list(compute_text_statistics(texts)), "array<double>"
    )(text_col)


def _to_matrix(rows: list[list[float]]) -> np.ndarray:
    return np.array(rows).reshape(-1, len(STATISTICS))


def _piecewise_linear_features(stats: np.ndarray) -> np.ndarray:
    """Encode each statistic as one ramp feature in [0, 1] per interval between knots."""
    ramps = ((stats[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS)).clip(0, 1)
    return ramps.reshape(len(stats), len(STATISTICS) * (len(KNOTS) - 1))


def _compute_strengths(stats: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum weighted features row by row, as matmul rounding would depend on batch position."""
    return (_piecewise_linear_features(stats) * weights).sum(axis=1)


def _fit_bradley_terry(preferred: np.ndarray, rejected: np.ndarray) -> np.ndarray:
    differences = _piecewise_linear_features(preferred) - _piecewise_linear_features(
        rejected
    )
    penalty = 1 + PENALTY_PER_PAIR * len(differences)
    return fit_logistic(differences, np.zeros(differences.shape[1]), penalty)


def _find_best_threshold(bin_edges: np.ndarray, model: QualityModel) -> int:
    """Return the index of the bin edge that misclassifies the fewest examples.

    Ties resolve to the middle candidate. Returns 0 if either class has no examples.
    """
    if not len(model.good) or not len(model.bad):
        return 0
    errors = np.sort(model.good).searchsorted(bin_edges) - np.sort(
        model.bad
    ).searchsorted(bin_edges)
    best_indices = np.flatnonzero(errors == errors.min())
    return int(best_indices[len(best_indices) // 2])
