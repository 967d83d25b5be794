"""Tests for Bradley-Terry quality ranking on held-out labels and deliberately corrupted text."""

import pytest

from starkiln.llm.quality import (
    STATISTICS,
    fit_preferences,
    fit_quality,
    rank_quality,
    compute_text_statistics,
)
from starkiln.llm.queries import quality_scores
from tests.builders import create_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.held_out import assert_generalises


def generate_repetitive_text(seed) -> str:
    return " ".join(word for word in generate_text(seed, 20).split() for _ in range(5))


@pytest.fixture(scope="module")
def model(spark):
    pairs = [
        (generate_text(n, 100), generate_repetitive_text(n)) for n in range(40)
    ] + [(generate_text(0, 100), None)]
    return fit_preferences(
        create_dataframe(spark, "preferred string, rejected string", pairs)
    )


def test_text_statistics_match_expected_values_regardless_of_batch():
    single, batched = compute_text_statistics(
        ["Go go go #1."]
    ), compute_text_statistics(["go", "", "Go go go #1.", "#1."])
    assert (single[0] == batched[2]).all()
    stats = dict(zip(STATISTICS, single[0]))
    assert (
        stats["stutter"] == stats["repeated_words"] == stats["sentence_ends"] == 1 / 4
    )
    assert stats["capitals"] == stats["symbols"] == stats["digits"] == 1 / 13


def test_drops_lowest_scoring_fraction_of_unseen_texts(spark, model):
    texts = [generate_repetitive_text(n) for n in range(100, 125)] + [
        generate_text(n, 100) for n in range(125, 200)
    ]
    ranked_rows = rank_quality(
        documents(spark, texts), model, drop_share=0.25
    ).collect()
    assert sorted(row.doc_id for row in ranked_rows if not row.kept) == list(range(25))
    assert all(
        row.kept == (row.score >= 0.7) == (row.quantile >= 0.25) for row in ranked_rows
    )


def test_scores_null_empty_long_and_tied_rows(spark, model):
    edge_case_rows = [
        (None, None),
        (1, ""),
        (2, generate_text(2, 100_000)),
        *[(3, generate_text(3, 50))] * 3,
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, edge_case_rows)
    )
    ranked_rows = rank_quality(docs, model, drop_share=0.5).collect()
    scores = {row.doc_id: row.score for row in ranked_rows}
    assert len(ranked_rows) == 6 and len(set(ranked_rows)) == 4
    assert scores[None] == scores[1] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert rank_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, labels):
    docs = documents(spark, ["one text", "another"])
    model = fit_quality(
        docs, create_dataframe(spark, "doc_id bigint, quality int", labels)
    )
    assert [row.kept for row in rank_quality(docs, model).collect()] == [True, True]


def test_held_out_accuracy(spark, data_dir, tmp_path):
    assert_generalises(spark, quality_scores, "quality", (4, 2), data_dir, tmp_path)
