"""Test SimHash and its index against brute force, and leak detection on synthetic benchmarks."""

import random

import numpy as np
import pytest

from starkiln.llm.decontamination import (
    HammingIndex,
    BenchmarkIndex,
    MatchConfig,
    SimHashVotes,
    decontaminate,
    find_leaks,
)
from starkiln.llm.queries import benchmark_leaks, read_table
from starkiln.llm.words import TokenizedTexts, is_alphanumeric
from tests.builders import create_dataframe
from tests.comparison import sort_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def embed_in_random_text(passage: str, seed: int) -> str:
    return f"{generate_text(f'before {seed}', seed % 23)} {passage} {generate_text(f'after {seed}', seed % 7)}"


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    stored = [rng.getrandbits(64) for _ in range(50)] * 2
    bit_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 14)) for n in range(3000)
    ]
    queries = [rng.choice(stored) ^ mask for mask in bit_masks]
    pairs = ((q, s) for q in range(len(queries)) for s in range(len(stored)))
    expected = {
        (q, s) for q, s in pairs if (queries[q] ^ stored[s]).bit_count() <= radius
    }
    index = HammingIndex(np.array(stored, np.uint64), radius)
    assert index.within_radius(np.array(queries, np.uint64)) == expected


def test_window_fingerprint_matches_weighted_majority_after_overflow():
    words = TokenizedTexts([generate_text(0, 40_000)], is_alphanumeric)
    (fingerprint,) = (
        SimHashVotes(words, 0, 40_000).fingerprints(np.array([39_000]), 25).tolist()
    )
    votes = [
        (int(words.hashes[n]), min(len(words[n]), 8)) for n in range(39_000, 39_025)
    ]
    for bit in range(64):
        weighted_sum = sum(
            weight if word_hash >> bit & 1 else -weight for word_hash, weight in votes
        )
        assert fingerprint >> bit & 1 == (weighted_sum > 0)


def test_detects_verbatim_copies_at_any_length_and_offset():
    items = [generate_text(length, length) for length in [*range(5, 120), 700, 6000]]
    index = BenchmarkIndex(list(range(len(items))), items, MatchConfig())
    for offset in range(4):
        reformatted_items = [item.upper().replace(" ", "!\n ") for item in items]
        texts = [
            embed_in_random_text(item, item_id + offset)
            for item_id, item in enumerate(reformatted_items)
        ]
        assert index.leaks(texts) == [[(item_id, 1.0)] for item_id in range(len(items))]


def test_detects_edited_copies_but_not_partial_or_reversed_items():
    items = [generate_text(item_id, 50 + item_id % 30) for item_id in range(100)]
    index = BenchmarkIndex(list(range(100)), items, MatchConfig())
    leaks_per_text = index.leaks(
        [
            embed_in_random_text(replace_random_words(item, 1, n), n)
            for n, item in enumerate(items)
        ]
    )
    assert (
        sum(len(leaks) == 1 and 0.8 <= leaks[0][1] < 1 for leaks in leaks_per_text)
        >= 99
    )
    partial_copies = [
        embed_in_random_text(item[: len(item) // 2], n) for n, item in enumerate(items)
    ]
    reversed_items = [" ".join(item.split()[::-1]) for item in items]
    assert not any(
        index.leaks([*partial_copies, *reversed_items, items[0][:150], items[0][150:]])
    )


def test_benchmark_sharding_does_not_change_leaks(spread_spark):
    items = [(n, generate_text(n, 20)) for n in range(6)] + [
        (None, generate_text(0, 20)),
        (1, generate_text(1, 21)),
    ]
    docs_df = documents(
        spread_spark,
        [
            f"{generate_text(1, 20)} {generate_text(0, 20)}",
            generate_text(5, 20),
            "clean",
            None,
        ],
    )
    expected = [[(None, 1.0), (0, 1.0), (1, 1.0)], [(5, 1.0)], [], []]
    for shard_size in (400, 10_000):
        leaks_df = find_leaks(
            docs_df,
            create_dataframe(spread_spark, BENCHMARK_SCHEMA, items),
            shard_characters=shard_size,
        )
        assert sort_rows(leaks_df.select("doc_id", "leaks")) == list(
            enumerate(expected)
        )


def test_handles_edge_case_rows_and_empty_tables(spark):
    item = generate_text("item", 30)
    edge_case_rows = [
        (None, None),
        (1, ""),
        *[(2, "a short one")] * 2,
        (3, f"{generate_text(3, 100_000)} {item}"),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, edge_case_rows)
    ).selectExpr("*", "7 AS leaks")
    items = [(1, item), (1, item), (2, None), (3, "?"), (4, "short one")]
    benchmark_df = create_dataframe(spark, BENCHMARK_SCHEMA, items)
    clean_rows = decontaminate(docs_df, benchmark_df).collect()
    assert [(row.doc_id, row.leaks) for row in clean_rows] == [
        (None, 7),
        (1, 7),
        (2, 7),
        (2, 7),
    ]
    assert_conflicting_columns_preserved(clean_rows)
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == 5
    assert decontaminate(docs_df.limit(0), benchmark_df).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        item.text.lower() for item in read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = read_table(spark, data_dir, "documents").collect()
    expected = [
        (doc.doc_id, any(item in doc.text.lower() for item in items)) for doc in docs
    ]
    flagged_df = benchmark_leaks(spark, data_dir).select("doc_id", "contaminated")
    assert sort_rows(flagged_df) == sort_rows(expected)
