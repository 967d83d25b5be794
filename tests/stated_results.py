"""Discover queries that have reference SQL and build the datasets used to check them against it."""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path

from starkiln import Warehouse, load_silver, publish_gold, queries, run_analysis
from starkiln.analyses import ANALYSES
from starkiln.schemas import ARCHIVE, SOURCES
from starkiln.sources.layers import read_bronze
from starkiln.sources.warehouse import BRONZE
from tests.builders import TODAY, write_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql


def discover_queries_with_sql() -> dict:
    """Return ``{name: (function, sql)}`` for each query with a matching ``<NAME>_SQL`` constant."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, member in members.items():
            reference_sql = members.get(f"{name.upper()}_SQL")
            if (
                reference_sql
                and getattr(member, "__module__", None) == module_info.name
            ):
                queries_by_name[name] = member, reference_sql
    return queries_by_name


QUERIES_WITH_SQL = discover_queries_with_sql()
CASES = [
    (dataset, name)
    for dataset in ("usual", "awkward", "empty")
    for name in QUERIES_WITH_SQL
]
CASES += [("stored", name) for name in ANALYSES if name in QUERIES_WITH_SQL]


def build_warehouse(spark, location: Path, raw_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, str(location))
    bronze = read_bronze(spark, raw_dir)
    for table in SOURCES:
        warehouse.table(BRONZE, table).replace(bronze[table])
    load_silver(warehouse, TODAY)
    publish_gold(warehouse, TODAY)
    return warehouse


def make_case_checker(
    spark, spread_spark, data_dir: str, work_dir: Path
) -> Callable[[str, str], None]:
    """Prepare the inputs in ``work_dir`` and return a function that checks one of ``CASES``."""
    header_rows = [(n, 1, 1, table, "header") for n, table in enumerate(SOURCES)]
    edge_case_dir = write_edge_case_tables(work_dir / "awkward", seed=1)
    inputs = {
        "usual": (spark, data_dir),
        "awkward": (spread_spark, edge_case_dir),
        "empty": (spark, write_tables(work_dir / "empty", {ARCHIVE: header_rows})),
    }
    warehouse = build_warehouse(spark, work_dir / "stored", edge_case_dir)

    def check_case(dataset: str, name: str) -> None:
        query, reference_sql = QUERIES_WITH_SQL[name]
        if dataset == "stored":
            assert_matches_sql(
                run_analysis(warehouse, name, TODAY), reference_sql, edge_case_dir
            )
        else:
            session, raw_dir = inputs[dataset]
            assert_matches_sql(query(session, raw_dir), reference_sql, raw_dir)

    return check_case
