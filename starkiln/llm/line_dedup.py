"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Previously seen lines are stored in levelled sorted runs as 128-bit hashes, each with its document
count and largest document id. A new batch merges its counts with the existing runs, is written as
a new run, and is then filtered by a sort-merge anti-join against each run. Everything runs in Spark
SQL, and line text is never used as a shuffle key.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from starkiln.functions.nulls import isin_null_safe
from starkiln.llm.columns import lower_ascii, packed, unpack_columns
from starkiln.llm.sorted_runs import SortedRuns
from starkiln.operators.joins import HotKeys, frequent_keys, salted_left_join
from starkiln.sources.folders import create_scratch_folder, truncate_lineage

MIN_LENGTH = 40

_RUN_SCHEMA = "high bigint, low bigint, n_docs bigint, keeper bigint"
_HASH_COLUMNS = ["high", "low"]
_WHITESPACE = " \t\n\x0b\x0c\r"


def dedup_lines(docs: DataFrame, batches: int = 4, **options) -> DataFrame:
    """Deduplicate lines across a corpus. See ``LineHistory`` for the rules, options and output.

    The corpus is ingested into a new history in ``batches`` batches, which bounds the shuffle size
    when counting lines. A later batch can make a line frequent, so lines are filtered only after
    all batches are ingested, and the number of batches does not affect the result.
    """
    spark = docs.sparkSession
    return LineHistory(spark, create_scratch_folder(spark), **options).ingest(
        docs, "corpus", batches
    )


class LineHistory:
    """Persistent index of the long lines in all ingested batches, stored under ``location``.

    Texts are split on line feeds. Each line is normalized by trimming ASCII whitespace and
    lowercasing A-Z. A normalized line of at least ``min_length`` code points that occurs in at
    least ``min_docs`` documents is removed from all but the one with the largest ``doc_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_length: int = MIN_LENGTH,
        min_docs: int = 5,
        fan_out: int = 3,
        buckets: int | None = None,
    ):
        self.min_length = min_length
        self.min_docs = min_docs
        self.runs = SortedRuns(
            spark, location, _RUN_SCHEMA, _HASH_COLUMNS, fan_out, buckets
        )

    def ingest(self, docs: DataFrame, name: str, batches: int = 1) -> DataFrame:
        """Add new documents to the history and return them with frequent lines removed.

        Ingestion is idempotent per ``name``, so an interrupted job can be rerun with the same
        arguments. Documents returned by earlier calls are not reprocessed.

        Returns every row with its cleaned ``text``, ``n_lines`` (the original count) and
        ``n_dropped``. Existing columns with those names are overwritten; the rest are preserved.
        Null text counts as one empty line and stays null, and long text is not truncated. Rows with
        the same id count as one document, and null ids sort first. Empty input gives empty output.
        """
        hot_keys = _find_hot_documents(docs)
        lines = truncate_lineage(
            self._long_lines(
                _deduplicate_hot_documents(docs.select("doc_id", "text"), hot_keys)
            )
        )
        for batch_idx in range(batches):
            batch_name = f"{name} {batch_idx + 1}/{batches}"
            if batch_name not in self.runs.manifest.batches:
                batch_lines = lines.where(
                    pmod(xxhash64("doc_id"), batches) == batch_idx
                )
                self.runs.add(self._counted(batch_lines), batch_name)
        return self._rebuilt(docs, self._survivors(lines), hot_keys)

    def _long_lines(self, docs: DataFrame) -> DataFrame:
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
        )
        exploded = posexplode(_split_lines("text")).alias("position", "line")
        lines = texts.select("doc_id", "text_hash", exploded)
        trimmed = lines.where(_is_long("line", self.min_length)).withColumn(
            "line", _trim_line("line")
        )
        normalized = trimmed.withColumn("line", lower_ascii(col("line")))
        hashes = {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
        return normalized.withColumns(hashes).drop("line")

    def _counted(self, lines: DataFrame) -> DataFrame:
        """Build a batch's run entries. Counts are cumulative, so each run can be applied alone."""
        line_doc_pairs = lines.select(*_HASH_COLUMNS, "doc_id").distinct()
        entries = line_doc_pairs.groupBy(_HASH_COLUMNS).agg(
            count("*").alias("new"),
            lit(0).alias("old"),
            F.max("doc_id").alias("largest"),
        )
        for run in self.runs.read():
            entries = entries.join(run.hint("merge"), _HASH_COLUMNS, "left").select(
                *_HASH_COLUMNS,
                "new",
                greatest("old", "n_docs").alias("old"),
                greatest("largest", "keeper").alias("largest"),
            )
        return entries.selectExpr(
            *_HASH_COLUMNS, "old + new AS n_docs", "largest AS keeper"
        )

    def _survivors(self, lines: DataFrame) -> DataFrame:
        """Drop lines that any run records as frequent with a ``keeper`` above their ``doc_id``.

        The hottest keys are handled first by a broadcast anti-join to limit skew. After twice as
        many keys as there are buckets, no remaining key can fill more than half a merge join task.
        """
        frequent_by_run = [
            run.where(col("n_docs") >= self.min_docs) for run in self.runs.read()
        ]
        hot_lines = reduce(DataFrame.union, frequent_by_run).orderBy(
            desc("n_docs"), *_HASH_COLUMNS
        )
        hot_lines = hot_lines.limit(
            2 * self.runs.manifest.buckets * len(frequent_by_run)
        )
        is_duplicate = expr(
            "line.high = run.high AND line.low = run.low "
            "AND coalesce(keeper > doc_id, keeper IS NOT NULL)"
        )
        for run in [
            broadcast(hot_lines),
            *(run.hint("merge") for run in frequent_by_run),
        ]:
            lines = lines.alias("line").join(
                run.alias("run"), is_duplicate, "left_anti"
            )
        return lines

    def _rebuilt(
        self, docs: DataFrame, retained_lines: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Reassemble each text from its short lines and its retained long lines."""
        by_doc = retained_lines.groupBy(
            _document_key(col("text_hash")).alias("document")
        ).agg(collect_set("position").alias("spared"))
        rows = packed(docs, document=_document_key(xxhash64("text")))
        rows = salted_left_join(
            rows, by_doc, "document", hot_left=hot_keys, hot_right={}
        )
        rows = rows.withColumn("lines", _split_lines("row.text"))
        short_positions = transform(
            "lines", lambda line, i: when(~_is_long(line, self.min_length), i)
        )
        positions = concat(array_compact(short_positions), coalesce("spared", array()))
        text = array_join(
            transform("kept", lambda position: get("lines", position)), "\n"
        )
        return unpack_columns(
            rows.withColumn("kept", sort_array(positions)),
            text=when(isnotnull("row.text"), text),
            n_lines=size("lines").cast("long"),
            n_dropped=(size("lines") - size("kept")).cast("long"),
        )


def possible_dedup_fragments(text_col: str, min_length: int = MIN_LENGTH) -> Column:
    """Return the distinct fragments of a widely quoted passage that can remain after deduplication.

    Long interior lines are always removed. A long first or last line is also removed, unless the
    quoting document has additional text on that line.
    """
    first = lit(0)
    last = size(_split_lines(text_col)) - 1

    def fragment(*retained_positions: Column) -> Column:
        def is_retained(line: Column, position: Column) -> Column:
            return position.isin(*retained_positions) | ~_is_long(line, min_length)

        return array_join(F.filter(_split_lines(text_col), is_retained), "\n")

    return array_distinct(
        array(fragment(first, last), fragment(first), fragment(last), fragment())
    )


def _is_long(line: Column | str, min_length: int) -> Column:
    return length(substring(_trim_line(line), 1, min_length)) >= min_length


def _document_key(text_hash: Column) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    return concat_ws(":", col("doc_id").cast("long"), text_hash)


def _find_hot_documents(docs: DataFrame) -> HotKeys:
    """Find document keys frequent enough to fill a task. Text is read only if some id is hot."""
    doc_keys = docs.select(_document_key(xxhash64("text")).alias("document"))
    return frequent_keys(doc_keys, "document") if frequent_keys(docs, "doc_id") else {}


def _deduplicate_hot_documents(texts: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate hot rows. They count once, so their lines skew joins without being frequent."""
    if not hot_keys:
        return texts
    is_hot = isin_null_safe(_document_key(xxhash64("text")), hot_keys)
    return texts.where(~is_hot).union(texts.where(is_hot).distinct())


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _trim_line(line: Column | str) -> Column:
    return btrim(line, lit(_WHITESPACE))
