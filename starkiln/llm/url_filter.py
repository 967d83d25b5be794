"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The model uses only features derived from the URL string: lengths, depth, digit ratio, entropy,
parameter counts, and the block rate of labelled URLs with the same suffixes.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starkiln.llm.columns import lower_ascii, packed, unpack_columns
from starkiln.operators.joins import Lookup, attach_all
from starkiln.sources.folders import truncate_lineage

ALLOW, BLOCK = "allow", "block"

# Pseudo-count of URLs used to smooth each suffix's block rate towards the overall rate.
SMOOTHING = 10

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class UrlModel:
    """Overall and per-suffix block rates, plus a GBT model if trained on both classes."""

    block_rate: float
    suffix_rates: list[Lookup]
    trees: GBTClassificationModel | None

    def score(self, pages: DataFrame) -> DataFrame:
        """Add a ``block_score`` from 0 to 1 for each ``url``. Null URLs are treated as empty."""
        if self.trees is None:
            return pages.withColumn("block_score", lit(self.block_rate))
        urls = packed(pages, url=col("url"))
        scored = self.trees.transform(
            _with_features(urls, self.suffix_rates, self.block_rate)
        )
        return unpack_columns(
            scored, block_score=vector_to_array(col("probability"))[1]
        )


def fit_url_model(
    labelled: DataFrame, max_examples: int = 20_000, trees: int = 15, max_depth: int = 4
) -> UrlModel:
    """Fit a model on ``url`` and boolean ``blocked`` columns, ignoring rows with a null label.

    Suffix rates use all distinct rows; the trees are fitted on up to ``max_examples`` of them.
    With only one class, every URL is assigned that class. With no labels, every URL is allowed.
    """
    labelled = labelled.select("url", col("blocked").cast("int").alias("label"))
    labelled = truncate_lineage(labelled.where(isnotnull("label")).distinct())
    block_rate = labelled.agg(avg("label")).first()[0] or 0.0
    if block_rate in (0, 1):
        return UrlModel(block_rate, [], None)

    rates = _suffix_rates(labelled, block_rate)
    sort_keys = [xxhash64("url"), "url", "label"]
    examples = _with_features(
        labelled.orderBy(*sort_keys).limit(max_examples), rates, block_rate
    )
    # Candidate splits depend on row order and partitioning, so pin both for reproducibility.
    examples = (
        examples.repartition(1)
        .sortWithinPartitions(*sort_keys)
        .select("features", "label")
    )
    gbt = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0)
    return UrlModel(block_rate, rates, gbt.fit(truncate_lineage(examples).coalesce(1)))


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns to ``pages``.

    ``rules`` maps prefixes such as ``example.org/en/`` to ``allow`` or ``block``. A rule matches by
    path prefix on its host and all subdomains, and the longest match takes precedence. Unmatched
    URLs are blocked if they score at least 0.5. If ``model`` is omitted, one is trained on the rule
    verdicts. The rules compile to a single expression, which scales to a few hundred rules.

    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. Rows are
    classified individually, regardless of URL length or duplicates. Other columns pass through
    unless they collide with the five output names. Empty input returns an empty DataFrame.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}")
    parts = _parse_url_parts()
    parsed = pages.withColumns({"host": parts["host"], "path": parts["path"]})
    with_rule = parsed.withColumn("rule", _longest_matching_rule(rules))
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    blocked_by_rule = when(isnotnull("rule"), col("rule").isin(block_rules))
    if model is None:
        model = fit_url_model(
            truncate_lineage(with_rule.select("url", blocked_by_rule.alias("blocked")))
        )
    is_blocked = coalesce(blocked_by_rule, col("block_score") >= 0.5)
    return model.score(with_rule).withColumn(
        "verdict", when(is_blocked, BLOCK).otherwise(ALLOW)
    )


def _parse_url_parts() -> dict[str, Column]:
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return {"url": url, "host": lower_ascii(host), "path": path, "query": query}


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    matches = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(lower_ascii(lit(f".{host}")))
        matches.append(when(host_matches & col("path").startswith(slash + path), rule))
    return coalesce(*matches, lit(None).cast("string"))


def _suffixes() -> dict[str, Column]:
    """Return columns for the TLD, domain, file extension and section (TLD + first path segment)."""
    tld = substring_index("host", ".", -1)
    filename = substring_index("path", "/", -1)
    return {
        "top_level": tld,
        "domain": substring_index("host", ".", -2),
        "extension": when(
            filename.contains("."), substring_index(filename, ".", -1)
        ).otherwise(""),
        "section": concat(tld, substring_index("path", "/", 2)),
    }


def _suffix_rates(labelled: DataFrame, block_rate: float) -> list[Lookup]:
    """Compute smoothed block rates per suffix, excluding rare suffixes to limit target leakage."""
    kinds = list(_suffixes())
    with_suffixes = labelled.withColumns(_parse_url_parts()).withColumns(_suffixes())
    by_suffix = with_suffixes.unpivot("label", kinds, "kind", "suffix").groupBy(
        "kind", "suffix"
    )
    smoothed_rate = (F.sum("label") + SMOOTHING * block_rate) / (count("*") + SMOOTHING)
    rates = by_suffix.agg(smoothed_rate.alias("rate"), count("*").alias("urls"))
    rates = truncate_lineage(rates.where(col("urls") >= SMOOTHING))

    def build_lookup(kind: str) -> Lookup:
        kind_rates = rates.where(rates.kind == kind).select("suffix", "rate")
        return Lookup(kind_rates.toDF(kind, f"{kind}_rate"), kind)

    return [build_lookup(kind) for kind in kinds]


def _with_features(
    urls: DataFrame, suffix_rates: list[Lookup], block_rate: float
) -> DataFrame:
    lexical = [
        *map(length, ("url", "host", "path", "query")),
        _count_occurrences("path", lit("/")),
        _count_occurrences("host", lit(".")),
        _count_occurrences("host", lit("-")),
        *map(_digit_ratio, ("url", "host", "path")),
        *map(_entropy, ("url", "host")),
        regexp_count("query", lit("[^&]+")),
        _count_occurrences("url", lit("%")),
    ]
    rates = [coalesce(f"{lookup.on}_rate", lit(block_rate)) for lookup in suffix_rates]
    features = array_to_vector(
        array(*(value.cast("double") for value in lexical + rates))
    )
    with_suffixes = urls.withColumns(_parse_url_parts()).withColumns(_suffixes())
    return attach_all(with_suffixes, suffix_rates).withColumn("features", features)


def _count_occurrences(text: str, character: Column) -> Column:
    return length(text) - length(replace(text, character))


def _digit_ratio(text: str) -> Column:
    return zeroifnull(try_divide(regexp_count(text, lit("[0-9]")), length(text)))


def _entropy(text: str) -> Column:
    """Return the Shannon entropy in bits per character."""
    characters = array_distinct(array_remove(split(text, ""), ""))
    probs = transform(
        characters, lambda char: _count_occurrences(text, char) / length(text)
    )
    return aggregate(probs, lit(0.0), lambda acc, p: acc - zeroifnull(p * log2(p)))
