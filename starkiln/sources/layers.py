"""Source-independent access to the six tables of the bronze or silver layer."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate

from starkiln.schemas import BRONZE_SCHEMAS
from starkiln.session import run_concurrently


class Layer:
    """Tables keyed by name and loaded lazily, so a plan opens only the tables it needs."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def collated(self, collation: str) -> "Layer":
        """Return a layer whose string columns use ``collation`` for joins, grouping and sorting.

        Strings use binary comparison by default. ``UTF8_LCASE_RTRIM`` ignores case and trailing
        spaces, as many relational databases do.
        """

        def apply_collation(table: str) -> DataFrame:
            df = self[table]
            string_cols = [
                name for name, data_type in df.dtypes if data_type == "string"
            ]
            return df.withColumns(
                {name: collate(name, collation) for name in string_cols}
            )

        return Layer(apply_collation)


def read_bronze(spark: SparkSession, data_dir: str) -> Layer:
    """Read bronze tables from ``<data_dir>/<table>.parquet``, each a file or a folder."""

    def read_table(table: str) -> DataFrame:
        return spark.read.schema(BRONZE_SCHEMAS[table]).parquet(
            table_path(data_dir, table)
        )

    return Layer(read_table)


def check_bronze_columns(spark: SparkSession, data_dir: str) -> None:
    """Raise if bronze columns differ from the schema, since missing columns are read as nulls."""

    def check_columns(table: str) -> None:
        actual_cols = [
            name.lower()
            for name in spark.read.parquet(table_path(data_dir, table)).columns
        ]
        if actual_cols != BRONZE_SCHEMAS[table].names:
            raise ValueError(
                f"{table} has columns {actual_cols}, not {BRONZE_SCHEMAS[table].names}"
            )

    run_concurrently(spark, [partial(check_columns, table) for table in BRONZE_SCHEMAS])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
