"""Upsert into a table by key, at a cost that scales with the changes rather than the table size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from starkiln.sources.tables import Table

CHANGES_PER_COMPACTION = 20
MAX_CHANGED_FRACTION = 0.2


def upsert(
    table: Table, changes: DataFrame, key: str, deleted: Column | None = None
) -> None:
    """Replace all existing rows of each key in ``changes``, using null-safe key matching.

    Rows where ``deleted`` is true are treated as deletes. ``changes`` is read twice, so pass a
    checkpointed DataFrame. The operation is idempotent.
    """
    if changes.isEmpty():
        return
    version = table.version()
    deleted = lit(False) if deleted is None else deleted
    if not version.folders:
        table.replace(changes.where(~deleted).select(version.columns.names))
        return
    table.append_changes(changes, key, deleted)
    if len(table.change_parts()) >= CHANGES_PER_COMPACTION:
        compact(table)


def compact(table: Table) -> None:
    """Merge the change parts to keep reads fast, or rewrite the table once they grow too large.

    A full rewrite happens only when change rows exceed ``MAX_CHANGED_FRACTION`` of the stored rows.
    """
    change_parts = table.change_parts()
    stored_row_count = table.read_parts(table.version().folders).count()
    if table.read_parts(change_parts).count() > MAX_CHANGED_FRACTION * stored_row_count:
        table.replace(table.read(hidden=True))
    elif len(change_parts) > 1:
        table.merge_parts(change_parts)
