"""Mixing data sources to target weights using balanced sampling.

A source's target gives each of its documents the same expected number of copies, such as 1.4. The
cube method (Deville and Tillé, 2004) randomly rounds these to integers while preserving the
source's word and document totals. Its *flight phase* updates the fractional parts only in
directions that preserve both totals, until a dozen remain; its *landing phase* rounds the rest.

Large sources run the flight phase on blocks in parallel, then repeat it on the merged remainders.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    explode,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    rint,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starkiln.llm.columns import packed, unpack_columns
from starkiln.operators.joins import Lookup, frequent_keys, salted_left_join
from starkiln.operators.ordering import add_surrogate_keys
from starkiln.sources.folders import truncate_lineage
from starkiln.sources.literals import create_literal_df

Weights = Mapping[str | None, float] | Sequence[float]

# High, medium and low weights, assigned to sources round-robin.
TIERED_WEIGHTS = (5, 2, 1)

LANDING_UNITS = 12
LANDING_TOLERANCE = 1e-5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INTEGER_TOLERANCE = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights = TIERED_WEIGHTS,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    block_size: int = 2000,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a list that is cycled
    over the sources in code point order, nulls last. The total of ``budget`` times the corpus word
    count is allocated to sources by weight. Each source is capped at ``max_epochs`` times its own
    word count, and the excess is redistributed to the others.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and ``taken`` (words sampled). The result is deterministic for the given rows and
    ``seed``, regardless of row order or partitioning.

    Null and empty texts have size 0, long texts are not truncated, and null is a valid source. Rows
    with the same source and id, including a null id, count as one document with their sizes summed.
    Other columns are ignored. Empty input gives empty output.
    """
    if block_size < 4 * LANDING_UNITS:
        raise ValueError(f"block_size must be at least {4 * LANDING_UNITS}")
    word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN))
    aggregations = [F.sum(word_count).alias("size"), count("*").alias("n_rows")]
    units = truncate_lineage(docs.groupBy("doc_id", "source").agg(*aggregations))

    num_blocks = ceil(count("*") / block_size).alias("blocks")
    sources = truncate_lineage(
        units.groupBy("source").agg(F.sum("size").alias("source_size"), num_blocks)
    )
    max_blocks = sources.agg(F.max("blocks")).first()[0] or 1
    targets = _with_targets(
        truncate_lineage(_with_weights(sources, weights)), budget, max_epochs
    )
    by_source = Lookup(
        targets.select(_source_key(), "source_size", "target", "blocks"), "key"
    )
    expected_copies = zeroifnull(try_divide("target", "source_size"))
    units = by_source.attach(units.select("*", _source_key())).withColumn(
        "copies", expected_copies
    )

    plan = _round_copies(units.drop("key"), max_blocks, block_size, seed).drop(
        "n_rows", "blocks"
    )
    copies = col("copies").cast("long")
    return plan.withColumns({"copies": copies, "taken": copies * col("size")})


def mix_sources(
    docs: DataFrame, weights: Weights = TIERED_WEIGHTS, **options
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, adding a 1-based ``copy`` index.

    All columns are preserved, except that an existing ``copy`` column is overwritten. Hot keys from
    duplicate or null ids are salted to avoid skew.
    """
    key = to_json(struct("doc_id", "source"))
    plan = (
        plan_mix(docs, weights, **options)
        .where("copies > 0")
        .select(key.alias("key"), "copies")
    )
    rows = packed(docs, key=key)
    joined = salted_left_join(
        rows, plan, "key", hot_left=frequent_keys(rows, "key"), hot_right={}
    )
    copy_number = explode(sequence(lit(1), "copies")).alias("copy")
    return unpack_columns(joined.select("row", copy_number), copy=col("copy"))


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("key")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and not negative")
    if isinstance(weights, Mapping):
        rows = [
            {"name": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "name string, weight double"
        )
        return sources.join(weights_df, equal_null("source", "name"), "left").fillna(
            {"weight": 0}
        )
    ranked = add_surrogate_keys(sources, [asc_nulls_last("source")], "rank", first=0)
    weight_idx = (col("rank") % len(values)).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(value) for value in values]), weight_idx)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add targets by water-filling: raise words per unit weight until no new source is capped."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38,18)")),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        remaining_budget = budget * total_words - max_epochs * capped_words
        level = max(level, remaining_budget / float(uncapped_weight))
        prev_num_capped = num_capped


def _round_copies(
    units: DataFrame, max_blocks: int, block_size: int, seed: int
) -> DataFrame:
    """Round ``copies`` to integers. A source enters the landing phase once one block remains."""
    is_integer = col("copies") == rint("copies")
    rounded_dfs = [units.where(is_integer)]
    merge_factor = block_size // LANDING_UNITS
    while True:
        unit_hash = xxhash64("source", "doc_id", lit(seed), lit(len(rounded_dfs)))
        pending = units.where(~is_integer).withColumns(
            {"lot": unit_hash, "block": pmod(unit_hash, "blocks")}
        )
        by_block = pending.groupBy("source", "block")
        units = truncate_lineage(by_block.applyInArrow(_balance_block, units.schema))
        rounded_dfs.append(units.where(is_integer))
        if max_blocks == 1:
            return reduce(DataFrame.unionByName, rounded_dfs)
        max_blocks = math.ceil(max_blocks / merge_factor)
        units = units.withColumn("blocks", ceil(col("blocks") / merge_factor))


def _balance_block(block: pa.Table) -> pa.Table:
    """Sample one block. Row order and seed derive from the ids, so retries are deterministic."""
    block = block.sort_by([("lot", "ascending"), ("doc_id", "ascending")])
    rng = np.random.default_rng(abs(block["lot"][0].as_py()))
    base_copies, probs = np.divmod(block["copies"].to_numpy(), 1)
    aux_vars = np.stack([block["size"].to_numpy(), block["n_rows"].to_numpy()]).astype(
        float
    )
    probs = run_flight_phase(probs, aux_vars, rng)
    if block["blocks"][0].as_py() == 1:
        tolerances = np.array([1 + LANDING_TOLERANCE * block["target"][0].as_py(), 0.5])
        probs = run_landing_phase(probs, aux_vars, tolerances, rng)
    return block.drop_columns(["copies", "lot", "block"]).append_column(
        "copies", [base_copies + probs]
    )


def run_flight_phase(
    probs: np.ndarray, aux_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but ``LANDING_UNITS`` inclusion probabilities, preserving ``aux_vars @ probs``.

    For any three units, the cross product of the two auxiliary variables (the rows of ``aux_vars``)
    is a direction that preserves both totals. Each triple steps forward or backward along it until
    one probability reaches 0 or 1, with odds chosen to preserve every unit's expected value.
    """
    probs = probs.copy()
    while len(fractional := _fractional_indices(probs)) > LANDING_UNITS:
        num_triples = min(len(fractional) // 3, len(fractional) - LANDING_UNITS)
        triples = rng.permutation(fractional)[: 3 * num_triples].reshape(-1, 3)
        word_counts = aux_vars[0, triples]
        row_counts = aux_vars[1, triples]
        direction = np.cross(word_counts, row_counts)
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross([0, 0, 1], row_counts[is_collinear])

        current = probs[triples]
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / abs(direction)
            ).min(axis=1)
            backward = (
                np.where(direction > 0, current, 1 - current) / abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _INTEGER_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray,
    aux_vars: np.ndarray,
    tolerances: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Enumerate all roundings of the remaining fractional probabilities and sample one.

    Each rounding is weighted by its likelihood under ``probs``, times a Gaussian penalty on its
    error in each total, scaled by ``tolerances``.
    """
    indices = _fractional_indices(probs)
    frac_probs = probs[indices]
    roundings = np.arange(2 ** len(indices))[:, None] >> np.arange(len(indices)) & 1
    errors = (roundings - frac_probs) @ aux_vars[:, indices].T / tolerances
    log_odds = (
        roundings @ np.log(frac_probs / (1 - frac_probs)) - (errors**2).sum(axis=1) / 2
    )
    rounded = probs.copy()
    rounded[indices] = roundings[np.argmax(log_odds + rng.gumbel(size=len(roundings)))]
    return rounded


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))
