"""Column helpers for ASCII lowercasing and packing input columns to avoid name collisions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lower,
    octet_length,
    struct,
    translate,
    when,
)


def packed(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to add ``temp_cols`` without name collisions."""
    aliased_cols = [column.alias(name) for name, column in temp_cols.items()]
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only for pure ASCII strings.
    """
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
