"""Builders for small test corpora. All text is synthetic."""

import random
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.builders import create_dataframe

DOCS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, or that need quoting.
CONFLICTING_COLUMNS = """
    row key lines kept size label features probability block cell bucket component document content
    weight target position rule _salt odd.name
""".split()


def generate_text(seed, num_words: int) -> str:
    """Generate random words in which a 4-gram is very unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng.random(), 1)
    return " ".join(words)


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return create_dataframe(spark, DOCS_SCHEMA, list(enumerate(texts)))


def create_hot_row_dataframe(spark, num_rows: int, text: str) -> DataFrame:
    """Create skewed rows that all share ``text``; only every tenth has a non-null ``doc_id``."""
    doc_id = when(col("id") % 10 == 0, col("id")).alias("doc_id")
    range_df = spark.range(num_rows, numPartitions=16)
    return range_df.select(doc_id, lit(text).alias("text"), lit("web").alias("source"))


def measure_max_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    rows: Iterable, replaced: Iterable[str] = ()
) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(replaced)
    )
