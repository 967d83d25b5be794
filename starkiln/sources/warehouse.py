"""A warehouse of tables organized by layer under one location, with optional catalog registration."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkiln.schemas import GOLD_TABLES, LOAD_TIME_COLUMN
from starkiln.sources.folders import Folder
from starkiln.sources.layers import Layer
from starkiln.sources.sql_names import CatalogNamespace
from starkiln.sources.tables import Table

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"

DATA_LAYERS = (BRONZE, SILVER, GOLD)
LAYERS = (*DATA_LAYERS, AUDIT)


class Warehouse:
    """A collection of tables stored at ``<location>/<layer>/<table>``.

    Tables are registered as ``<name>_<layer>.<table>``, or as ``<layer>.<table>`` if ``name`` is
    empty. If ``name`` is None, the catalog is not modified. The audit layer holds the run log,
    quarantined records and data quality results, and is created on first use.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = Folder(spark, location).path
        self.name = name and _validate_identifier(name)
        self._tables: dict[tuple[str, str], Table] = {}
        self._sql_names: dict[str, CatalogNamespace] = {}

    def table(self, layer: str, table: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        if (layer, table) not in self._tables:
            location = f"{self.location}/{layer}/{_validate_identifier(table)}"
            if self.name is None:
                handle = Table(self.spark, location)
            else:
                register_callback = partial(self._announce, layer, table)
                handle = Table(
                    self.spark, location, self.sql_name(layer, table), register_callback
                )
            self._tables.setdefault((layer, table), handle)
        return self._tables[layer, table]

    def read(self, layer: str, table: str) -> DataFrame:
        return self.table(layer, table).read()

    def layer(self, layer: str) -> Layer:
        """Return the stored bronze or silver tables with only their business columns."""
        return Layer(lambda table: self.read(layer, table).drop(LOAD_TIME_COLUMN))

    def tables(self, layer: str) -> dict[str, Table]:
        """Return every table that has files in the layer, including dropped tables."""
        entries = Folder(self.spark, f"{self.location}/{layer}").entries()
        return {
            name: self.table(layer, name) for name, is_folder in entries if is_folder
        }

    def namespace(self, layer: str) -> str:
        """Return the name of the layer's SQL namespace, creating the namespace if missing."""
        return self.sql_names(layer).namespace

    def sql_names(self, layer: str) -> CatalogNamespace:
        """Return the ``CatalogNamespace`` that manages the layer's catalog entries."""
        if self.name is None:
            raise ValueError("a warehouse without a name has no SQL namespaces")
        if layer not in self._sql_names:
            namespace = f"{self.name}_{layer}" if self.name else layer
            catalog_namespace = CatalogNamespace(
                self.spark, namespace, f"{self.location}/{layer}"
            )
            self._sql_names.setdefault(layer, catalog_namespace)
        return self._sql_names[layer]

    def sql_name(self, layer: str, relation: str) -> str:
        """Return the qualified SQL name of a table or view in the layer."""
        return f"{self.namespace(layer)}.{_validate_identifier(relation)}"

    def query(self, layer: str, relation: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.sql_name(layer, relation))

    def resolve(self, statement: str) -> str:
        """Replace ``{bronze}``, ``{silver}``, ``{gold}`` and ``{audit}`` with their namespaces."""
        placeholder_pattern = rf"\{{({'|'.join(LAYERS)})\}}"
        return re.sub(
            placeholder_pattern, lambda match: self.namespace(match[1]), statement
        )

    def register(self) -> None:
        """Register every stored table in this session's catalog."""
        for layer in LAYERS:
            for table in self.tables(layer).values():
                table.register()

    def _announce(self, layer: str, table: str) -> None:
        """Publish the table's current version to the catalog.

        The star schema and its reports share surrogate keys, so they are published atomically.
        """
        catalog_namespace = self.sql_names(layer)
        if layer == GOLD and table in GOLD_TABLES:
            catalog_namespace.show_together(
                {name: self.table(GOLD, name) for name in GOLD_TABLES}
            )
        else:
            catalog_namespace.show(table, self.table(layer, table))


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a letter, then letters, digits or underscores"
        )
    return name
