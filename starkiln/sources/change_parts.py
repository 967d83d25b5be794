"""Merge-on-read support: keyed changes are stored alongside a table's rows and applied on read.

A change part holds replacement rows for a set of keys. Reads use only the latest part for each
key, so write cost scales with the size of the change rather than the size of the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

PREFIX = "change-"


def with_change_metadata(schema: StructType) -> StructType:
    """Return ``schema`` plus ``_change`` and ``_deleted``, which are null outside change parts."""
    return StructType(list(schema)).add("_change", "long").add("_deleted", "boolean")


def tag_changes(
    changes_df: DataFrame, schema: StructType, sequence_number: int, is_deleted: Column
) -> DataFrame:
    sequence_number = lit(sequence_number).cast("long")
    return changes_df.select(
        *schema.names, sequence_number.alias("_change"), is_deleted.alias("_deleted")
    )


def merge_on_read_sql(schema: StructType, key: str) -> str:
    """Build a merge-on-read SQL template over all ``{stored}`` rows and their ``{changes}`` subset.

    When few keys have changed, Spark broadcasts them and avoids shuffling the table.
    """
    return f"""
        SELECT {", ".join(f"`{name}`" for name in schema.names)}
        FROM {{stored}}
        ANTI JOIN (SELECT {key} AS _key, max(_change) AS _newest FROM {{changes}} GROUP BY {key})
            ON {key} <=> _key AND coalesce(_change, 0) < _newest
        WHERE _deleted IS NOT TRUE
    """
