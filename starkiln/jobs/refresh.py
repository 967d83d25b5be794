"""Run a full warehouse refresh, from source files to reports."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from starkiln.jobs.bronze import DEFAULT_MAX_ERRORS, load_bronze
from starkiln.jobs.gold import publish_gold
from starkiln.jobs.runs import Run
from starkiln.jobs.setup import create_layers
from starkiln.jobs.silver import load_silver
from starkiln.sources.warehouse import Warehouse


def refresh_warehouse(
    warehouse: Warehouse,
    source_dir: str,
    as_of: date,
    max_errors: int | None = DEFAULT_MAX_ERRORS,
    strict: bool = False,
    **gold_options,
) -> DataFrame:
    """Load bronze from the CSV extracts in ``source_dir``, then silver, then gold.

    Returns the run log entries. The first failure raises ``LoadError`` and leaves downstream
    layers unchanged, so reports still reflect the last complete load. ``strict`` is passed to
    ``load_silver``, and ``gold_options`` to ``publish_gold``.
    """
    run = Run(source_dir=str(source_dir))
    create_layers(warehouse)
    log_dfs = [
        load_bronze(warehouse, source_dir, max_errors, run),
        load_silver(warehouse, as_of, run=run, strict=strict),
        publish_gold(warehouse, as_of, run=run, **gold_options),
    ]
    return reduce(DataFrame.union, log_dfs)
