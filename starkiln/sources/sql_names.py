"""Register a layer's stored tables in the SQL catalog.

A table stored as one folder, or one folder per partition, is registered as an external table of
the same name. A table of appended parts is exposed as a view that hides the metadata columns of an
external table in ``<namespace>_files``. Tables that must be updated atomically are views over a
shared ``release`` view in that namespace.
"""

import re
import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starkiln.sources import catalog, change_parts
from starkiln.sources.tables import (
    APPEND_PARTITION_SCHEMA,
    FULL_TABLE_PART,
    Table,
    TableVersion,
    get_hidden_column_names,
)

RETAINED_RELEASES = 3


class CatalogNamespace:
    """Manages the tables and views in ``namespace``, creating it at ``location`` if missing."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.namespace = namespace
        self._spark, self._location = spark, location
        self._files = f"{namespace}_files"
        self._external: dict[str, catalog.ExternalTable] = {}
        self._shown: dict[str, TableVersion | str] = {}
        self._released: dict[str, TableVersion] = {}
        self._release_lock = threading.Lock()
        catalog.create_namespace(spark, namespace, location)

    def show(self, name: str, table: Table) -> None:
        """Register the table's current version as ``name``."""
        version = table.version()
        qualified_name = f"{self.namespace}.{name}"
        if version.partition_column == APPEND_PARTITION_SCHEMA:
            self._define(qualified_name, self._query(name, table, version))
        else:
            self._point(
                qualified_name, table, version, _visible_schema(version.columns)
            )

    def show_together(self, tables: Mapping[str, Table]) -> None:
        """Publish the current versions of all ``tables`` in one atomic catalog update.

        The release view is a union with one branch per table. Each table's view filters on a
        constant, so Spark prunes the other branches before planning any scans.
        """
        with self._release_lock:
            versions = {name: table.version() for name, table in tables.items()}
            if versions == self._released:
                return
            names = [name for name, version in versions.items() if version.schema]
            branches = []
            for name in names:
                select_exprs = [
                    f"{'struct(*)' if alias == name else 'NULL'} AS {alias}"
                    for alias in names
                ]
                query = self._query(name, tables[name], versions[name])
                branches.append(
                    f"SELECT '{name}' AS relation, {', '.join(select_exprs)} FROM ({query})"
                )
            self._define(f"{self._files}.release", " UNION ALL ".join(branches))
            for name in names:
                view_sql = f"SELECT {name}.* FROM {self._files}.release WHERE relation = '{name}'"
                self._define(f"{self.namespace}.{name}", view_sql)
            self._drop_old_releases()
            self._released = versions

    def clear(self) -> None:
        """Drop all tables and views in this namespace and its ``_files`` namespace."""
        self._shown, self._released = {}, {}
        for namespace in (self.namespace, self._files):
            catalog.clear_namespace(self._spark, namespace)

    def _query(self, name: str, table: Table, version: TableVersion) -> str:
        """Register the backing table and return the SQL for a version's visible rows.

        Each release and layout has its own external table.
        """
        if not self._spark.catalog.databaseExists(self._files):
            catalog.create_namespace(
                self._spark, self._files, f"{self._location}/_files"
            )
        is_appended = version.partition_column == APPEND_PARTITION_SCHEMA
        backing_table = f"{self._files}.{name}_{'parts' if is_appended else 'rows'}_{version.release or 0}"
        schema = _visible_schema(version.columns)
        if version.key:
            self._point(
                backing_table,
                table,
                version,
                change_parts.with_change_metadata(version.columns),
            )
            changes_sql = f"(SELECT * FROM {backing_table} WHERE load_part LIKE '{change_parts.PREFIX}%')"
            merge_sql = change_parts.merge_on_read_sql(schema, version.key)
            return merge_sql.format(stored=backing_table, changes=changes_sql)
        self._point(backing_table, table, version, schema)
        return f"SELECT * {'EXCEPT (load_part)' if is_appended else ''} FROM {backing_table}"

    def _point(
        self, name: str, table: Table, version: TableVersion, schema: StructType
    ) -> None:
        if self._is_shown(name, version):
            return
        empty_location = f"{table.location}/empty"
        external_table = self._external.setdefault(
            name, catalog.ExternalTable(self._spark, name, empty_location)
        )
        if version.partition_column:
            external_table.point_at_partitions(
                schema, version.partition_column, table.paths(version)
            )
        else:
            external_table.point_at(schema, table.paths(version).get(FULL_TABLE_PART))
        self._shown[name] = version

    def _define(self, name: str, query: str) -> None:
        if not self._is_shown(name, query):
            catalog.create_or_alter_view(self._spark, name, query)
            self._shown[name] = query

    def _is_shown(self, name: str, state: TableVersion | str) -> bool:
        return self._shown.get(name) == state and self._spark.catalog.tableExists(name)

    def _drop_old_releases(self) -> None:
        """Drop old releases from the catalog only; running queries have already listed their files."""
        names = catalog.list_relations(self._spark, self._files)
        release_matches = {name: re.search(r"\d{19}_\w+$", name) for name in names}
        retained_ids = sorted(
            {match[0] for match in release_matches.values() if match}
        )[-RETAINED_RELEASES:]
        for name, match in release_matches.items():
            if match and match[0] not in retained_ids:
                catalog.drop_relation(self._spark, f"{self._files}.{name}")


def _visible_schema(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if field.name not in get_hidden_column_names(schema)]
    )
