"""Catalog registration for stored tables. All are external, so dropping one deletes no data."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starkiln.sources.folders import Folder

_DROPPABLE_RELATION_TYPES = {"VIEW": "VIEW", "EXTERNAL": "TABLE"}


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_literal(location)}"
    )


def list_relations(spark: SparkSession, namespace: str) -> list[str]:
    """Return the names of the namespace's tables and views, excluding temporary views."""
    relations = spark.sql(f"SHOW TABLES IN {namespace}").collect()
    return [relation.tableName for relation in relations if not relation.isTemporary]


def clear_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop a namespace's views and external tables. Skip managed tables to preserve their data."""
    if not spark.catalog.databaseExists(namespace):
        return
    for relation in spark.catalog.listTables(namespace):
        relation_type = _DROPPABLE_RELATION_TYPES.get(relation.tableType)
        if relation_type:
            spark.sql(f"DROP {relation_type} IF EXISTS {namespace}.`{relation.name}`")


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view with schema evolution, or alter the existing view in a single statement."""
    if _get_relation_type(spark, name) == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        drop_relation(spark, name)
        spark.sql(f"CREATE VIEW {name} WITH SCHEMA EVOLUTION AS {query}")


def drop_relation(spark: SparkSession, name: str) -> None:
    if relation_type := _get_relation_type(spark, name):
        spark.sql(f"DROP {relation_type} {name}")


class ExternalTable:
    """An external catalog table over Parquet directories; ``default_location`` stays empty.

    If the schema is unchanged, the table is altered in place so it stays available to SQL users.
    """

    def __init__(self, spark: SparkSession, name: str, default_location: str):
        self._spark = spark
        self._name = name
        self._home = Folder(spark, default_location)
        self._partitions: Mapping[str, str] | None = None

    def point_at(self, schema: StructType, path: str | None) -> None:
        """Set the table location to ``path``, or to the empty default location if it is None."""
        location_clause = f"LOCATION {_quote_literal(path or self._home.create())}"
        if self._has_columns(schema):
            self._alter(f"SET {location_clause}")
        else:
            self._create(schema, location_clause)

    def point_at_partitions(
        self, schema: StructType, partition_ddl: str, partition_paths: Mapping[str, str]
    ) -> None:
        """Sync the table's partitions with ``partition_paths``, a mapping of value to directory.

        ``partition_ddl`` is the DDL definition of the single partition column.
        """
        (column,) = StructType.fromDDL(partition_ddl)
        if self._partitions is None or not self._has_columns(
            StructType([*schema, column])
        ):
            default_location = _quote_literal(self._home.create())
            self._create(
                schema, f"PARTITIONED BY ({partition_ddl}) LOCATION {default_location}"
            )
            self._partitions = {}
        existing_partitions, self._partitions = self._partitions, None

        def format_partition_spec(value: str) -> str:
            return f"PARTITION ({column.name} = {_quote_literal(value)})"

        add_clauses = [
            f"{format_partition_spec(value)} LOCATION {_quote_literal(path)}"
            for value, path in partition_paths.items()
            if value not in existing_partitions
        ]
        if add_clauses:
            self._alter(f"ADD {' '.join(add_clauses)}")
        for value, path in existing_partitions.items():
            if value not in partition_paths:
                self._alter(f"DROP {format_partition_spec(value)}")
            elif partition_paths[value] != path:
                self._alter(
                    f"{format_partition_spec(value)} SET LOCATION {_quote_literal(partition_paths[value])}"
                )
        self._partitions = partition_paths

    def _has_columns(self, schema: StructType) -> bool:
        is_table = _get_relation_type(self._spark, self._name) == "TABLE"
        return is_table and self._spark.table(self._name).schema == schema

    def _create(self, schema: StructType, clauses: str) -> None:
        drop_relation(self._spark, self._name)
        self._spark.sql(
            f"CREATE TABLE {self._name} ({schema.toDDL()}) USING parquet {clauses}"
        )

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {clause}")


def _get_relation_type(spark: SparkSession, name: str) -> str | None:
    """Return "VIEW" or "TABLE", or None if the relation does not exist.

    Raises ValueError for a managed table, because dropping it would delete its data.
    """
    if not spark.catalog.tableExists(name):
        return None
    relation_type = _DROPPABLE_RELATION_TYPES.get(
        spark.catalog.getTable(name).tableType
    )
    if relation_type is None:
        raise ValueError(f"{name} is taken; choose another name for the warehouse")
    return relation_type


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
