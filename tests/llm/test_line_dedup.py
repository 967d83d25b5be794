"""Test line deduplication against reference SQL, across batches and on edge cases."""

import random
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest

from starkiln.llm.line_dedup import LineHistory, dedup_lines
from starkiln.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from tests.builders import create_dataframe
from tests.comparison import assert_same_rows, sort_rows, measure_exchange_row_counts
from tests.faults import SimulatedCrash
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "This footer is made up, and is long enough to count."


def test_query_matches_reference_sql(spread_spark, tmp_path):
    lines = [generate_text(n, 12) for n in range(150)] + ["", " ", "short"] * 10
    lines += [FOOTER, f" \t{FOOTER.upper()}\r", f"\xa0{FOOTER}", "É" * 40, "é" * 40]
    lines += [
        "\U0001f600" * 39,
        "\U0001f600" * 40,
        " " + "x" * 39,
        "X" * 40 + "é",
        "x" * 40 + "é",
    ]
    rng = random.Random(0)
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)] + [
        None
    ]
    edge_case_df = create_dataframe(
        spread_spark,
        DOCS_SCHEMA,
        [*enumerate(texts[:9]), *((None, text) for text in texts[:30])],
    )
    documents(spread_spark, texts).union(edge_case_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        expected = connection.sql(DEDUPLICATED_LINES_SQL).fetchall()
    assert 100 < sum(row[2] for row in expected) < sum(row[1] for row in expected) - 400
    assert_same_rows(deduplicated_lines(spread_spark, str(tmp_path)), expected)


def test_batch_ingest_compacts_is_idempotent_and_recovers_from_crash(spark, tmp_path):
    def open_history() -> LineHistory:
        return LineHistory(spark, str(tmp_path), min_docs=3, fan_out=2, buckets=2)

    def ingest(history: LineHistory, doc_id: int) -> int:
        unique_lines = [generate_text((doc_id + 1) / n, 12) for n in range(1, 9)]
        batch_df = create_dataframe(
            spark, DOCS_SCHEMA, [(doc_id, "\n".join([FOOTER, *unique_lines, FOOTER]))]
        )
        return history.ingest(batch_df, f"crawl {doc_id}").first().n_dropped

    assert [ingest(open_history(), doc_id) for doc_id in (90, 80, 80)] == [0, 0, 0]
    failing_history = open_history()
    with patch.object(
        failing_history.runs, "_save", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        ingest(failing_history, 70)
    assert ingest(open_history(), 70) == 2

    runs = open_history().runs
    assert (
        sorted(runs.manifest.levels.values()) == [0, 1]
        and len(runs.unused_folders()) == 3
    )
    for path in tmp_path.glob("runs/*/*.parquet"):
        hashes = pq.read_table(path)["high"].to_pylist()
        assert hashes == sorted(hashes)
    probe_df = create_dataframe(spark, "high bigint, low bigint", [(1, 1)] * 5)
    assert measure_exchange_row_counts(
        probe_df.join(runs.read()[0].hint("merge"), probe_df.columns, "anti")
    ) == [5]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join([FOOTER, "stays"] * 30_000)
    edge_case_rows = [
        (None, FOOTER),
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, FOOTER)] * 2,
        (4, f"a\n{FOOTER}"),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, edge_case_rows)
    )
    rows = dedup_lines(
        docs_df.selectExpr("*", "'old' AS n_lines"), batches=1, min_docs=3
    ).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows
    ) == [
        (None, "", 1, 1),
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "\n".join(["stays"] * 30_000), 60_000, 30_000),
        *[(4, FOOTER, 1, 0)] * 2,
        (4, f"a\n{FOOTER}", 2, 0),
    ]
    assert_conflicting_columns_preserved(rows)
    assert dedup_lines(docs_df.limit(0), batches=2, fan_out=2).collect() == []
