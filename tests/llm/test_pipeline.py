"""Tests for each corpus pipeline stage on a synthetic corpus with known defects and edge cases."""

from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from starkiln.session import get_checkpoint_dir
from starkiln.sources.folders import Folder
from tests.builders import create_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

FOOTER = generate_text("footer", 12)
BENCHMARK_ITEM = "\n".join(generate_text(f"item line {n}", 12) for n in range(3))


def write_corpus(spark, corpus_dir, rows) -> str:
    docs = create_dataframe(spark, DOCS_SCHEMA, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_conflicting_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    create_dataframe(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = create_dataframe(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (2, None)]
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [(n, f"{generate_text(n, 80)}\n{FOOTER}", "web") for n in range(6)]
    rows += [(10, f"{generate_text(10, 50)} you stupid idiot", "web")]
    rows += [
        (20, generate_text(20, 200), "books"),
        (21, replace_random_words(generate_text(20, 200), 1, 0), "books"),
    ]
    rows += [
        (
            n,
            f"{generate_text(n, 60)} {BENCHMARK_ITEM} {generate_text(-n / 2, 60)}",
            "web",
        )
        for n in range(30, 36)
    ]
    rows += [
        (40, None, None),
        (41, "", "web"),
        (None, "no id", None),
        *[(42, "twice", "web")] * 2,
    ]
    rows += [(43, " ".join(f"word{n}" for n in range(50_000)), "books")]
    corpus_dir = write_corpus(spark, tmp_path, rows)

    docs, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.schema == input_docs.schema
        id_counts = [
            Counter(row.doc_id for row in df.collect()) for df in (input_docs, docs)
        ]
        removed_ids[name] = sorted(id_counts[0] - id_counts[1])
    assert list(removed_ids.values()) == [[10], [], [21], list(range(30, 36))]
    cleaned_rows = docs.where("text IS NOT NULL").collect()
    assert [row.doc_id for row in cleaned_rows if FOOTER in row.text] == [5]
    assert all(row.n_chars == len(row.text) for row in cleaned_rows)

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert Counter(row.doc_id for row in mixed_rows if row.source == "web")[0] == 2
    assert_conflicting_columns_preserved(mixed_rows)


def test_detects_benchmark_leaks_after_line_deduplication(spark, tmp_path):
    separators = [(" ", " "), ("\n", " "), (" ", "\n"), ("\n", "\n")]
    rows = [
        (
            n,
            f"{generate_text(n, 30)}{before}{BENCHMARK_ITEM}{after}{generate_text(n + 100, 30)}",
            "web",
        )
        for n, (before, after) in enumerate(separators * 5)
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    deduplicated_df = corpus_pipeline.remove_repeated_lines(spark, docs, corpus_dir)
    retained_rows = corpus_pipeline.remove_benchmark_leaks(
        spark, deduplicated_df, corpus_dir
    ).collect()
    assert sorted(row.doc_id for row in retained_rows) == [3, 7, 11, 15]
    assert not any(
        line in row.text for row in retained_rows for line in BENCHMARK_ITEM.split("\n")
    )


def test_empty_corpus_returns_empty_mix_and_cleans_up_intermediate_output(
    spark, tmp_path
):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    entries_before = set(checkpoint_dir.entries())
    mixed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert mixed_df.columns[-1] == "copy" and mixed_df.collect() == []
    # Ignore the RDD checkpoint used to index the sources; Spark's ContextCleaner handles it.
    assert (
        sum(
            not entry.name.startswith("rdd-")
            for entry in set(checkpoint_dir.entries()) - entries_before
        )
        == 1
    )
