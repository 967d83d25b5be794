"""Discover CSV extracts and validate each line against the source schema.

The first line of an extract is always treated as a header and skipped. Fields map to columns by
position. Quoting is not supported, so quotes are literal characters. Whitespace is preserved and
empty fields become null. Lines that are empty or contain only spaces are skipped; every other line
is either loaded or rejected.

Files are read as text because Spark's CSV reader silently drops lines of control characters and
treats the first non-blank line as the header.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    rlike,
    split,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType

from starkiln.schemas import SOURCES, ColumnTypes, to_storage_schema
from starkiln.sources.folders import Folder
from starkiln.sources.formats import line_pattern

SOURCE_FILE = "source_file"
IN_FIRST_SPLIT = "in_first_split"

# The regex and the Hadoop glob match the same file names.
_CSV_FILE = re.compile(r"\.(csv|txt)(\.(gz|bz2|zst))?$", re.IGNORECASE)
_CSV_GLOB = "*.{[cC][sS][vV],[tT][xX][tT]}{,.[gG][zZ],.[bB][zZ]2,.[zZ][sS][tT]}"
_CHUNK_SUFFIX_PATTERN = r"\.piece[0-9]+/[^/]+$"
_ROWS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class ValidatedLines:
    """Lines from one source that can be split into typed rows and rejected records.

    ``lines`` contains ``line_text``, a string array ``fields``, and any lineage columns. Pass
    lineage column names to a method to include them in its output.
    """

    lines: DataFrame
    columns: ColumnTypes
    sep: str = ","

    def accepted(self, *lineage_cols: str) -> DataFrame:
        """Return one typed row per valid line."""
        valid_df = self.lines.where(is_valid_line(self.columns, self.sep))
        return valid_df.select(*lineage_cols, *self._typed())

    def rejected(self, *lineage_cols: str) -> DataFrame:
        """Return invalid lines with their first failed check: field_count, bad_value or too_long."""
        invalid_df = self.lines.where(~is_valid_line(self.columns, self.sep))
        return invalid_df.select(*lineage_cols, "line_text", self._reason())

    def judged(self, *lineage_cols: str) -> DataFrame:
        """Return typed columns and a ``reject`` struct (null for valid lines) in a single pass."""
        reject_struct = struct(*lineage_cols, "line_text", self._reason())
        reject_col = when(~is_valid_line(self.columns, self.sep), reject_struct).alias(
            "reject"
        )
        return self.lines.select(*self._typed(), reject_col)

    def _typed(self) -> list[Column]:
        return [
            expr(
                f"try_cast(nullif(get(fields, {index}), '') AS {field.dataType.simpleString()})"
                f" AS `{field.name}`"
            )
            for index, field in enumerate(to_storage_schema(self.columns))
        ]

    def _reason(self) -> Column:
        return reject_reason(self.columns, self.sep).alias("reason")


def is_valid_line(columns: ColumnTypes, sep: str = ",") -> Column:
    """Return a predicate that checks ``line_text`` against the declared column types."""
    return rlike("line_text", lit(line_pattern(columns, sep)))


def reject_reason(columns: ColumnTypes, sep: str = ",") -> Column:
    """Classify an invalid line by validating it against progressively looser schemas."""
    unbounded_types = {
        field.name: field.dataType for field in to_storage_schema(columns)
    }
    string_types = dict.fromkeys(columns, StringType())
    return (
        when(is_valid_line(unbounded_types, sep), "too_long")
        .when(is_valid_line(string_types, sep), "bad_value")
        .otherwise("field_count")
    )


def read_extract(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: ColumnTypes,
    sep: str = ",",
) -> ValidatedLines:
    """Read CSV lines tagged with their ``source_file``, splitting large files across tasks.

    LF and CRLF line endings are supported. Chunks delivered in folders named ``<file>.piece<n>``
    are treated as one logical file. Within a folder, only ``.csv`` and ``.txt`` files are read,
    including compressed ones.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    all_paths_are_files = all(Folder(spark, path).is_file() for path in paths)
    lines_df = read_file_lines(
        single_split_session(spark).read, paths, any_name=all_paths_are_files
    )
    data_df = lines_df.withColumn("header", is_header()).where(
        "NOT header AND trim(line_text) <> ''"
    )
    return validate_lines(
        data_df.select(logical_file_path().alias(SOURCE_FILE), "line_text"),
        columns,
        sep,
    )


def single_split_session(spark: SparkSession) -> SparkSession:
    """Return a session configured like ``spark`` that reads only one file split per task."""
    return _create_single_split_session(spark, frozenset(spark.conf.getAll.items()))


@lru_cache(maxsize=8)
def _create_single_split_session(
    spark: SparkSession, settings: frozenset
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings:
        if name.startswith(("fs.", "spark.starkiln.")) or session.conf.isModifiable(
            name
        ):
            session.conf.set(name, value)
    max_partition_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def read_file_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    any_name: bool = False,
) -> DataFrame:
    """Read every physical line with its ``file_path`` and an ``in_first_split`` flag."""
    reader = reader if any_name else reader.option("pathGlobFilter", _CSV_GLOB)
    line_without_cr = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        (col("_metadata.file_block_start") == 0).alias(IN_FIRST_SPLIT),
        line_without_cr.alias("line_text"),
    )


def logical_file_path() -> Column:
    """Return the ``file_path`` from ``read_file_lines`` with any chunk suffix removed."""
    return regexp_replace("file_path", _CHUNK_SUFFIX_PATTERN, "")


def is_header() -> Column:
    """Flag each file's first line. Requires ``read_file_lines`` in a ``single_split_session``."""
    return (monotonically_increasing_id() % _ROWS_PER_PARTITION == 0) & col(
        IN_FIRST_SPLIT
    )


def ingest_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: ColumnTypes,
    sep: str = ",",
) -> DataFrame:
    """Read CSV files and return the valid lines as typed rows."""
    return read_extract(spark, paths, columns, sep).accepted()


def validate_lines(
    lines_df: DataFrame, columns: ColumnTypes, sep: str = ","
) -> ValidatedLines:
    """Validate the ``line_text`` column of an existing DataFrame."""
    fields = split("line_text", re.escape(sep))
    return ValidatedLines(lines_df.withColumn("fields", fields), columns, sep)


def find_extract_paths(
    spark: SparkSession, folder: str, table: str, max_depth: int = 1
) -> list[str]:
    """Find a table's extracts in ``folder`` or up to ``max_depth`` levels below it.

    An extract is a file or folder named after its table (case-insensitive), with or without the
    source system prefix: ``crm_cust_info.csv``, ``Cust_Info.csv.gz``, ``crm_cust_info/``,
    ``source_table=crm_cust_info/``. Empty folders, backups and checksum files are ignored.
    """
    paths = []
    for name, is_folder in Folder(spark, folder).entries():
        path = f"{folder}/{name}"
        source_table = _resolve_source_table(name)
        if source_table == table:
            paths += [path] if Folder(spark, path).has_files(_CSV_FILE) else []
        elif source_table is None and is_folder and max_depth:
            paths += find_extract_paths(spark, path, table, max_depth - 1)
    return paths


def _resolve_source_table(name: str) -> str | None:
    stem = name.lower().rpartition("=")[2].partition(".")[0]
    return next(
        (table for table in SOURCES if stem in (table, table.partition("_")[2])), None
    )
