"""String helpers for padding, names and source keys. Only spaces (U+0020) count as padding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    substr,
    substring,
    trim,
    upper,
    when,
)


def trim_text(column: str) -> Column:
    """Trim leading and trailing spaces, preserving tabs and non-breaking spaces."""
    return trim(column)


def is_padded(column: str) -> Column:
    """Check for leading or trailing spaces; null input returns null."""
    return col(column) != trim(column)


def full_name(first_name: str, last_name: str) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def conform_keys(column: str, prefix: str = "", remove: str = "") -> Column:
    """Normalize a join key from another source system.

    Strip one leading ``prefix`` (case-insensitive), then delete every occurrence of ``remove``.
    """
    key = col(column)
    if prefix:
        has_prefix = upper(substring(key, 1, len(prefix))) == prefix.upper()
        key = when(has_prefix, substr(key, lit(len(prefix) + 1))).otherwise(key)
    return replace(key, lit(remove)) if remove else key


def split_composite_key(column: str, category_width: int = 5) -> tuple[Column, Column]:
    """Split ``KG-TN-WI-0308`` into the category id ``KG_TN`` and the product number ``WI-0308``."""
    category_id = replace(substring(column, 1, category_width), lit("-"), lit("_"))
    return category_id, substr(column, lit(category_width + 2))
