"""Run all data quality checks and persist their findings for review."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starkiln.plans.quality import QualityCheck, build_quality_checks
from starkiln.session import run_concurrently
from starkiln.sources.layers import Layer
from starkiln.sources.literals import create_literal_df
from starkiln.sources.warehouse import AUDIT, BRONZE, SILVER, Warehouse

SUMMARY_SCHEMA = "check_name string, layer string, result_rows bigint, status string"


class ChecksNotRun(ExceptionGroup):
    """Raised when quality checks fail to execute. Findings of the other checks are still saved."""


def run_quality_checks(
    warehouse: Warehouse,
    as_of: date,
    bronze: Layer | None = None,
    silver: Layer | None = None,
) -> DataFrame:
    """Check the warehouse's layers, or the given ones, and return one status row per check.

    Each check's findings are written to an audit table named after it. An error in one check does
    not stop the others; ``ChecksNotRun`` is raised once they have all finished.
    """
    bronze, silver = bronze or warehouse.layer(BRONZE), silver or warehouse.layer(
        SILVER
    )
    errors: dict[str, Exception] = {}

    def run_check(name: str, check: QualityCheck) -> dict | None:
        try:
            findings_table = warehouse.table(AUDIT, name)
            findings_table.replace(check.findings(bronze, silver))
            row_count = findings_table.read().count()
        except Exception as error:
            errors[name] = error
            return None
        status = check.status(row_count)
        return {
            "check_name": name,
            "layer": check.layer,
            "result_rows": row_count,
            "status": status,
        }

    tasks = [
        partial(run_check, *entry) for entry in build_quality_checks(as_of).items()
    ]
    summaries = run_concurrently(warehouse.spark, tasks)
    if errors:
        raise ChecksNotRun(
            f"could not run: {', '.join(sorted(errors))}", list(errors.values())
        )
    return create_literal_df(warehouse.spark, summaries, SUMMARY_SCHEMA)
