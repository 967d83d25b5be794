"""Null-safe comparisons."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Null-safe ``isin``: ``None`` in ``values`` matches null, and the result is never null."""
    non_null_values = [item for item in values if item is not None]
    if not non_null_values:
        return isnull(column) if values else lit(False)
    return coalesce(column.isin(non_null_values), lit(None in values))
