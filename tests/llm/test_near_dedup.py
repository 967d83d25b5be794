"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from starkiln.llm import near_dedup
from starkiln.llm.hyperminhash import HyperMinHash
from starkiln.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from starkiln.llm.queries import near_duplicates, read_table
from tests.builders import create_dataframe
from tests.comparison import assert_same_rows, sort_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def extract_shingles(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def compute_expected_groups(texts: dict[int, str | None], size: int) -> list[tuple]:
    shingles = {doc_id: extract_shingles(text, size) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if (
            components[left_id] != components[right_id]
            and 100 * min_size >= 80 * max_size > 0
        ):
            intersection_size = len(shingles[left_id] & shingles[right_id])
            if 100 * intersection_size >= 80 * (
                min_size + max_size - intersection_size
            ):
                min_root, max_root = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in components.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


@pytest.mark.parametrize("words", [10, 100, 20_000])
def test_estimates_are_unbiased_for_small_and_large_sets(words):
    minhash, estimates = HyperMinHash(), []
    for seed in range(100):
        hashes = np.random.default_rng(seed).integers(
            2**63, size=2 * words, dtype=np.uint64
        )
        hash_sets = [
            hashes[: words * 9 // 10],
            hashes[words // 10 : words],
            hashes[words:],
        ]
        registers = minhash.registers(hash_sets)
        sizes = np.array([len(hash_set) for hash_set in hash_sets])
        estimates.append(
            minhash.estimates(registers[0], sizes[0], registers[1:], sizes[1:])
        )
        bands = minhash.band_hashes(registers)
        assert (bands[0] == bands[1]).any() and not (bands[0] == bands[2]).any()
    similar, disjoint = np.transpose(estimates)
    assert abs(similar.mean() - 0.8) < 0.008 and similar.min() >= minhash.least_estimate
    assert abs(disjoint.mean()) < 0.0002


def test_groups_match_brute_force_with_small_blocks(spread_spark):
    base_text = generate_text("base", 120)
    passage = generate_text("passage", 60)
    rng = random.Random(0)
    texts = [
        replace_random_words(base_text, rng.randint(1, 5), n) for n in range(150)
    ] + [generate_text(1, 50)] * 60
    texts += [
        f"{passage} {generate_text(n, rng.randint(3, 25))}" for n in range(100, 160)
    ]
    chain_words = generate_text("chain", 600).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 500, 10)]
    texts += [None, "", " \n", "One", "one\t", "É", "é", "a b"]
    texts += ["a b c d e f g h", "a b c d e f g h i"]
    rng.shuffle(texts)
    expected = compute_expected_groups(dict(enumerate(texts)), size=5)
    assert 50 < sum(row[3] for row in expected) < 250
    assert_same_rows(
        near_duplicate_groups(documents(spread_spark, texts), block_size=8), expected
    )


@pytest.fixture
def cell_sizes(monkeypatch):
    """Record the number of texts in each comparison cell."""
    original_confirmed_links = near_dedup._confirmed_links
    sizes = []

    def record_cell_sizes(cells_df, texts_df, minhash):
        joined_df = cells_df.join(texts_df, "doc_id")
        sizes.extend(size for _, size in joined_df.groupBy("cell").count().collect())
        return original_confirmed_links(cells_df, texts_df, minhash)

    monkeypatch.setattr(near_dedup, "_confirmed_links", record_cell_sizes)
    return sizes


def test_cells_stay_small_for_large_groups_above_and_just_below_threshold(
    spark, cell_sizes
):
    near_duplicate_texts = [
        replace_random_words(generate_text(0, 150), 1, n) for n in range(1500)
    ]
    templated_texts = [
        f"{generate_text('template', 100)} {generate_text(n, 16)}"
        for n in range(1, 1501)
    ]
    groups_df = near_duplicate_groups(
        documents(spark, near_duplicate_texts + templated_texts), block_size=50
    )
    singletons = [(doc_id, 1) for doc_id in range(1500, 3000)]
    assert sort_rows(groups_df.groupBy("component_id").count()) == [
        (0, 1500),
        *singletons,
    ]
    assert max(cell_sizes) < 150 and sum(cell_sizes) < 3 * 3000


def test_hot_row_is_deduplicated_within_cell_without_losing_matches(spark, cell_sizes):
    hot_text = generate_text(0, 150)
    other_text = generate_text(1, 150)
    rows = [
        *[(3, hot_text)] * 2000,
        (3, other_text),
        (1, replace_random_words(other_text, 1, 0)),
        (7, replace_random_words(hot_text, 1, 0)),
    ]
    groups_df = near_duplicate_groups(
        create_dataframe(spark, DOCS_SCHEMA, [*rows, (9, generate_text(2, 150))])
    )
    assert sort_rows(groups_df.groupBy("component_id").count()) == [(1, 2003), (9, 1)]
    assert max(cell_sizes) <= 4


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(0, 100_000)
    short_text = generate_text(1, 30)
    edge_case_rows = [
        (None, short_text),
        (5, short_text),
        (5, short_text),
        (6, short_text),
        (-1, long_text),
        (2, replace_random_words(long_text, 100, 0)),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(
            spark,
            DOCS_SCHEMA,
            [*edge_case_rows, (7, None), (8, None), (9, long_text[:9000])],
        )
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert [doc_id for doc_id, *_ in sort_rows(deduplicated_rows)] == [
        None,
        -1,
        5,
        5,
        7,
        8,
        9,
    ]
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert near_duplicate_groups(docs_df.limit(0)).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        near_duplicates(spark, data_dir), compute_expected_groups(texts, size=4)
    )
