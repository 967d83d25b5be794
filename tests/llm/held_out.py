"""Evaluation of a classifier against held-out labels."""

from zlib import crc32

from pyspark.sql.functions import col, when

from starkiln.llm.queries import read_table
from tests.comparison import sort_rows


def assert_generalises(
    spark, query, label_column: str, fold: tuple[int, int], data_dir, tmp_dir
) -> None:
    """Assert at least 90% held-out recall for both classes, with no data leakage.

    Flipping the held-out labels and dropping document metadata must not change any score.
    """
    scores = query(spark, data_dir).collect()
    labels_df = read_table(spark, data_dir, "labels")
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        for row in scores
    )
    predictions = {row.doc_id: row.predicted for row in scores if row.held_out}
    held_out_rows = [row for row in labels_df.collect() if row.doc_id in predictions]
    for label in (0, 1):
        is_correct = [
            predictions[row.doc_id] == label
            for row in held_out_rows
            if row[label_column] == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    is_held_out = col("doc_id").isin(*predictions)
    flipped_label = when(is_held_out, 1 - col(label_column)).otherwise(
        col(label_column)
    )
    labels_df.withColumn(label_column, flipped_label).write.parquet(
        f"{tmp_dir}/labels.parquet"
    )
    text_only_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_only_df.repartition(3).write.parquet(f"{tmp_dir}/documents.parquet")
    assert sort_rows(query(spark, str(tmp_dir))) == sort_rows(scores)
