"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables.
Stage output is checkpointed to Parquet and read by the next stage, so losing an executor recomputes
at most one stage. Every stage except the last preserves its input columns, whatever their names.
Null or empty text is treated as clean and never as a duplicate, long text is not truncated, rows
with the same id count as one document, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, when

from starkiln.llm.columns import packed, unpack_columns
from starkiln.llm.decontamination import decontaminate
from starkiln.llm.line_dedup import dedup_lines, possible_dedup_fragments
from starkiln.llm.mixing import mix_sources
from starkiln.llm.near_dedup import drop_near_duplicates
from starkiln.llm.queries import read_table, toxicity_model
from starkiln.llm.toxicity import drop_toxic
from starkiln.session import build_session
from starkiln.sources.folders import ScratchFolder, scratch_scope

# Shorter benchmark fragments would match ordinary prose and cause false positives.
MIN_FRAGMENT_CHARACTERS = 50


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on ``labels``."""
    return drop_toxic(
        docs, toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by 5+ documents from all but the last, and update ``n_chars``."""
    packed_df = packed(docs, doc_id=col("doc_id"), text=col("text"))
    # Blank the text in the packed struct to avoid shuffling a second copy of it.
    deduped_df = dedup_lines(
        packed_df.withColumn("row", packed_df.row.withField("text", lit("")))
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        is_modified = col("n_dropped") > 0
        updates["n_chars"] = when(is_modified, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_columns(deduped_df, **updates)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (5-word shingles, 0.8 similarity threshold)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Line deduplication has already removed some lines from items that leaked into many documents,
    so the fragments it can leave behind are matched as well.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    fragments_df = benchmark_df.withColumn(
        "text", explode(possible_dedup_fragments("text"))
    )
    fragments_df = fragments_df.where(length("text") >= MIN_FRAGMENT_CHARACTERS)
    return decontaminate(docs, benchmark_df.union(fragments_df))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice to match source weights that cycle through 5, 2 and 1."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, with one row per ``copy`` of a cleaned document.

    After each stage is written, its intermediate tables and the previous stage's output are
    deleted, so shared storage never holds the output of more than two stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchFolder(spark)
        with scratch_scope():
            docs = checkpoint.store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and mix it for training."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
