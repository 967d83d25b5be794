"""Lexicon-based toxicity scoring with fuzzy matching.

Each word is matched against the lexicon's Levenshtein automaton. Hits are discounted by edit
distance and weighted by their context window: down if quoted or in reported speech, up if they
address the reader. A logistic regression converts the weighted hits into a probability.

Labelled data is used to extend the seed lexicon with corpus-specific terms and stems, allowlist
false positives, and calibrate the model. Scoring requires no shuffle.
"""

import math
import re
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    left,
    lit,
    log,
    sequence,
    struct,
    when,
    zeroifnull,
)

from starkiln.llm.lexicon import NO_MATCH, LexiconAutomaton
from starkiln.llm.training import fit_logistic, labelled_sample, sigmoid
from starkiln.llm.words import TokenizedTexts, is_alphanumeric, shingle_hashes, text_udf
from starkiln.sources.folders import truncate_lineage

# Common English insults, used to bootstrap the lexicon for corpora with few labels.
SEED_TERMS = frozenset("""
    asshole bastard bitch cretin dimwit disgusting dumbass halfwit idiot imbecile jackass loser
    lowlife moron pathetic scum scumbag stupid worthless
    """.split())

# Context cues for reported speech or mentions of a word, and for second-person address.
REPORTED_SPEECH_PATTERN = re.compile(
    r"\b(?:said|says|wrote|writes|called|calling|quoted?|shouted|posted|word|term|slur|insult"
    r"|sagte|schrieb|nannte|dijo|escribió|llamó|écrit|traité)\b"
)
SECOND_PERSON_PATTERN = re.compile(r"\b(?:you|your|yourself|bist|dich)\b")

QUOTED_FACTOR = 0.3
REPORTED_FACTOR = 0.5
ADDRESSED_FACTOR = 2.0
FACTOR_PER_EDIT = 0.75
CUE_CHARACTERS = 40
QUOTE_CHARACTERS = 300
PASSAGE_WORDS = 100

STEM_LENGTHS = (4, 8)
MIN_STEM_WORDS = 3
MIN_ENRICHMENT = 20
MAX_HARMLESS_ENRICHMENT = 5

# Weights for the intercept and the log1p of the hit score: in total, in the densest passage and per
# 100 words. With these, one second-person insult or two plain insults in a passage score as toxic.
PRIOR_WEIGHTS = (-4.0, 0.0, 4.6, 0.0)
PRIOR_STRENGTH = 0.1

# _LAST_QUOTE_OPENS and _QUOTED_LINE are matched against the reversed text preceding a hit.
_LAST_QUOTE_OPENS = re.compile(r'[^"“”„«»\n]*+(?:[„«]|["“](?![^\s(\[:]))')
_QUOTE_CLOSES = re.compile(r'[^"“”„«»\n]*+["“”»]')
_QUOTED_LINE = re.compile(r"[^\n]*>\n")


@dataclass(frozen=True)
class ToxicityModel:
    """A lowercase lexicon and the logistic regression weights used to score its hits."""

    terms: frozenset[str] = SEED_TERMS
    stems: frozenset[str] = frozenset()
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def score(self, text: Column | str) -> Column:
        """Score each full text independently, from 0 to 1. Null or empty text has no hits."""
        return text_udf(self.probabilities, "double")(text)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return sigmoid((self.features(texts) * self.weights).sum(axis=1))

    def features(self, texts: list[str]) -> np.ndarray:
        """Return a feature matrix with one row per text and columns in ``PRIOR_WEIGHTS`` order."""
        words = _tokenize(texts)
        hits, edits = self.hits(words)
        text_ids = words.first.searchsorted(hits, side="right") - 1
        factors = [
            _context_factor(words, hit, text_id) for hit, text_id in zip(hits, text_ids)
        ]
        hit_scores = FACTOR_PER_EDIT ** edits.astype(float) * factors

        total, max_passage = np.zeros((2, len(texts)))
        for text_id in set(text_ids.tolist()):
            span = slice(*text_ids.searchsorted([text_id, text_id + 1]))
            cumsum = np.append(0, np.cumsum(hit_scores[span]))
            passage_sums = (
                cumsum[hits[span].searchsorted(hits[span] + PASSAGE_WORDS)]
                - cumsum[:-1]
            )
            total[text_id], max_passage[text_id] = cumsum[-1], passage_sums.max()
        density = total * PASSAGE_WORDS / np.maximum(words.counts, PASSAGE_WORDS)
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p([total, max_passage, density])]
        )

    def hits(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and edit distances of the words that match the lexicon.

        A fuzzy match repeated within a text is likely a different word, so it is counted only once.
        """
        edits = self._automaton.edits(words)
        hit_indices = []
        seen = set()
        matches = np.flatnonzero(edits != NO_MATCH)
        for hit, text_id in zip(
            matches, words.first.searchsorted(matches, side="right")
        ):
            word = words[hit]
            if word not in self.harmless and (
                edits[hit] == 0 or (text_id, word) not in seen
            ):
                hit_indices.append(hit)
                seen.add((text_id, word))
        return np.array(hit_indices, int), edits[hit_indices]

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms, self.stems)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = SEED_TERMS,
    max_examples: int = 20_000,
    max_entries: int = 5_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents that appear in ``labels`` (doc_id, toxic).

    Learns up to ``max_entries`` terms and stems, and up to as many allowlisted words. Null labels
    and IDs are ignored, null text is treated as empty, and examples are deduplicated. Other columns
    are ignored. If either class is missing, returns the seed lexicon with the prior weights.
    """
    model = ToxicityModel(frozenset(term.lower() for term in seed_terms))
    examples = truncate_lineage(
        _deduplicate_examples(labelled_sample(docs, labels, "toxic", max_examples))
    )
    vocabulary = truncate_lineage(_build_vocabulary(examples))
    size, n_toxic, n_clean = vocabulary.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return model

    enrichment = (col("toxic") / n_toxic) / ((col("clean") + 0.5) / n_clean)
    candidates = _words_and_stems(vocabulary).withColumn(
        "surprise", _log_likelihood_ratio(n_toxic, n_clean)
    )
    significant = candidates.where(enrichment >= MIN_ENRICHMENT).where(
        f"surprise > {math.log(size) + 2}"
    )
    top_entries = significant.orderBy(desc("surprise"), "word", "is_stem").take(
        max_entries
    )
    model = ToxicityModel(
        terms=model.terms | {entry.word for entry in top_entries if not entry.is_stem},
        stems=frozenset(entry.word for entry in top_entries if entry.is_stem),
    )

    benign_words = vocabulary.where(
        (col("clean") > 1) & (enrichment < MAX_HARMLESS_ENRICHMENT)
    )
    model = replace(
        model, harmless=_find_false_positive_words(benign_words, model, max_entries)
    )
    return replace(model, weights=_calibrate_weights(examples, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below ``threshold``, with all columns. Rows are scored independently."""
    return docs.where(model.score("text") < threshold)


def _tokenize(texts: list[str]) -> TokenizedTexts:
    """Split into lowercase alphanumeric words, allowing a *, @ or $ between two alphanumerics."""

    def is_word_char(codes: np.ndarray) -> np.ndarray:
        word_mask = is_alphanumeric(codes)
        is_censor_char = (codes == ord("*")) | (codes == ord("@")) | (codes == ord("$"))
        word_mask[1:-1] |= is_censor_char[1:-1] & word_mask[:-2] & word_mask[2:]
        return word_mask

    return TokenizedTexts([text.lower() for text in texts], is_word_char)


def _context_factor(words: TokenizedTexts, hit: int, text_id: int) -> float:
    """Return a hit's score multiplier, based on its surrounding context within the same text."""
    start = int(words.starts[hit])
    end = int(words.ends[hit])
    before = words.joined[
        max(start - QUOTE_CHARACTERS, words.origins[text_id] - 1) : start
    ]
    after = words.joined[end : min(end + QUOTE_CHARACTERS, words.origins[text_id + 1])]
    before_reversed = before[::-1]
    context = f"{before[-CUE_CHARACTERS:]} {after[:CUE_CHARACTERS]}"
    reported_factor = (
        REPORTED_FACTOR if REPORTED_SPEECH_PATTERN.search(context) else 1.0
    )
    in_quotes = _LAST_QUOTE_OPENS.match(before_reversed) and _QUOTE_CLOSES.match(after)
    if in_quotes or _QUOTED_LINE.match(before_reversed):
        return QUOTED_FACTOR * reported_factor
    return reported_factor * (
        ADDRESSED_FACTOR if SECOND_PERSON_PATTERN.search(context) else 1.0
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per MinHash and label, so near-duplicates cannot bias the lexicon."""

    def compute_minhashes(texts: list[str]) -> list[int]:
        words = _tokenize(texts)
        by_text = np.split(words.hashes, words.first[1:-1])
        shingles = (
            shingle_hashes(h, min(max(len(h), 1), 8)).view(np.int64) for h in by_text
        )
        return [hashes.min() if len(hashes) else 0 for hashes in shingles]

    hashed = examples.withColumn(
        "family", text_udf(compute_minhashes, "bigint")("text")
    )
    deduped = hashed.groupBy("family", "label").agg(
        F.min(struct("doc_id", "text")).alias("first")
    )
    return deduped.select("first.*", "label")


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return each word's ``toxic`` and ``clean`` document counts and its min and max toxic ID."""

    def get_distinct_words(texts: list[str]) -> list[list[str]]:
        words = _tokenize(texts)
        tokens = [
            words.joined[a:b]
            for a, b in zip(words.starts.tolist(), words.ends.tolist())
        ]
        return [list(set(tokens[a:b])) for a, b in zip(words.first, words.first[1:])]

    word = explode(text_udf(get_distinct_words, "array<string>")("text")).alias("word")
    toxic_id = when(col("label"), col("doc_id"))
    return (
        examples.select("doc_id", "label", word)
        .groupBy("word")
        .agg(
            count_if("label").alias("toxic"),
            count_if(~col("label")).alias("clean"),
            F.min(toxic_id).alias("first_id"),
            F.max(toxic_id).alias("last_id"),
        )
    )


def _words_and_stems(vocabulary: DataFrame) -> DataFrame:
    """Return candidate lexicon entries: all words, plus the prefixes that qualify as stems.

    A stem must prefix at least ``MIN_STEM_WORDS`` words across multiple toxic documents, and no
    single word may contribute more than half of its toxic count.
    """
    lengths = explode(sequence(*map(lit, STEM_LENGTHS)))
    prefixes = vocabulary.withColumn("length", lengths).where("length <= length(word)")
    stems = prefixes.groupBy(left("word", "length").alias("word")).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        expr(
            f"count_if(toxic > 0) >= {MIN_STEM_WORDS} AND min(first_id) < max(last_id) "
            "AND 2 * max(toxic) <= sum(toxic) AS is_stem"
        ),
    )
    words = vocabulary.selectExpr("word", "toxic", "clean", "false AS is_stem")
    return words.unionByName(stems.where("is_stem"))


def _log_likelihood_ratio(n_toxic: int, n_clean: int) -> Column:
    """Return the log-likelihood ratio of an entry's counts against equal rates in both classes.

    Among n benign words, the largest ratio expected by chance is about log(n).
    """
    pooled_rate = (col("toxic") + col("clean")) / (n_toxic + n_clean)

    def llr_term(count_col: str, total: int) -> Column:
        return zeroifnull(col(count_col) * log(col(count_col) / (pooled_rate * total)))

    return llr_term("toxic", n_toxic) + llr_term("clean", n_clean)


def _find_false_positive_words(
    benign_words: DataFrame, model: ToxicityModel, limit: int
) -> frozenset[str]:
    """Return the most frequent benign words that hit the lexicon as fuzzy or stem matches."""

    def has_hit(tokens: list[str]) -> np.ndarray:
        words = _tokenize(tokens)
        return np.isin(np.arange(len(tokens)), words.owners[model.hits(words)[0]])

    matched = benign_words.where(text_udf(has_hit, "boolean")("word")).orderBy(
        desc("clean"), "word"
    )
    return frozenset(row.word for row in matched.take(limit)) - model.terms


def _calibrate_weights(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    features_udf = text_udf(lambda texts: list(model.features(texts)), "array<double>")
    rows = sorted(examples.select("label", features_udf("text")).collect())
    signed_features = np.array(
        [row if is_toxic else np.negative(row) for is_toxic, row in rows]
    )
    return tuple(
        fit_logistic(signed_features, np.array(PRIOR_WEIGHTS), PRIOR_STRENGTH).tolist()
    )
