"""Test mixing targets against exact fractions, and the cube method's two invariants.

The cube method must preserve both the balancing totals and the inclusion probabilities.
"""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from starkiln.llm.mixing import LANDING_UNITS, run_flight_phase, mix_sources, plan_mix
from tests.builders import create_dataframe
from tests.comparison import sort_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def compute_expected_targets(source_sizes: Counter) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    remaining_budget, targets = Fraction(3, 2) * source_sizes.total(), {}
    while True:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    balancing_matrix = np.stack(
        [rng.choice([0, 5, 5, 40, 300], 60), np.ones(60)]
    ).astype(float)
    inclusion_probs = rng.uniform(0.1, 0.9, 60)
    samples = np.array(
        [run_flight_phase(inclusion_probs, balancing_matrix, rng) for _ in range(1500)]
    )
    assert np.allclose(samples @ balancing_matrix.T, balancing_matrix @ inclusion_probs)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert np.abs(samples.mean(axis=0) - inclusion_probs).max() < 0.05


def test_sources_meet_word_and_document_targets(spark, spread_spark):
    rng = random.Random(1)
    names = ["hot", "Z", "é", "\U0001f600", "～", "", None]
    sources = rng.choices(names, [30, 9, 9, 3, 9, 1, 9], k=3000)
    rows = [
        (n, "word\t" * int(rng.lognormvariate(4, 1)), name)
        for n, name in enumerate(sources)
    ]
    plan = plan_mix(
        create_dataframe(spread_spark, DOCS_SCHEMA, rows), block_size=100
    ).collect()

    source_sizes = Counter()
    sampled_words = Counter()
    sampled_docs = Counter()
    for row in plan:
        assert row.size == len(rows[row.doc_id][1].split()) and row.copies in (0, 1, 2)
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        sampled_docs[row.source] += row.copies
    targets = compute_expected_targets(source_sizes)
    assert len(plan) == len(rows) and any(
        targets[name] == 2 * source_sizes[name] for name in names
    )
    assert all(row.target == pytest.approx(targets[row.source]) for row in plan)
    for name in names:
        assert abs(sampled_words[name] - targets[name]) <= 0.002 * targets[name]
        assert (
            abs(
                sampled_docs[name]
                - sources.count(name) * targets[name] / source_sizes[name]
            )
            <= 4
        )
    reordered_df = create_dataframe(spark, DOCS_SCHEMA, rows[::-1]).repartition(3)
    assert sort_rows(plan_mix(reordered_df, block_size=100)) == sort_rows(plan)


def test_explicit_weights_with_edge_case_rows(spark):
    edge_case_rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "w " * 300_000, "a"),
        *[(None, "x y", None)] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, [*edge_case_rows, (4, "left out", "b")])
    )
    mixed_rows = mix_sources(docs_df, {"a": 1, None: 1}, budget=3).collect()
    assert Counter((row.doc_id, row.copy) for row in mixed_rows) == {
        (doc_id, copy): 1 + (doc_id is None)
        for doc_id in (None, 1, 2, 3)
        for copy in (1, 2)
    }
    assert_conflicting_columns_preserved(mixed_rows)


def test_empty_or_blank_corpus_samples_nothing(spark):
    assert plan_mix(create_dataframe(spark, DOCS_SCHEMA, [])).collect() == []
    (row,) = plan_mix(create_dataframe(spark, DOCS_SCHEMA, [(1, " ")])).collect()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0, 0)
