"""Test that a heavily duplicated row gives correct results without causing partition skew."""

from starkiln.llm.line_dedup import dedup_lines
from starkiln.llm.mixing import mix_sources
from tests.comparison import sort_rows
from tests.llm.corpora import (
    measure_max_task_share,
    create_hot_row_dataframe,
    generate_text,
)

TEXT = f"title\n{generate_text(0, 12)}"


def test_line_dedup_avoids_skew_on_duplicate_rows(spread_spark):
    deduplicated_df = dedup_lines(
        create_hot_row_dataframe(spread_spark, 10_000, TEXT), batches=1
    )
    assert sort_rows(deduplicated_df.groupBy("text").count()) == [
        ("title", 9_999),
        (TEXT, 1),
    ]
    assert measure_max_task_share(deduplicated_df) < 0.6


def test_mixing_avoids_skew_on_null_ids(spread_spark):
    mixed_df = mix_sources(
        create_hot_row_dataframe(spread_spark, 10_000, TEXT), budget=2
    )
    assert sort_rows(mixed_df.groupBy("copy").count()) == [(1, 10_000), (2, 10_000)]
    assert measure_max_task_share(mixed_df) < 0.6
