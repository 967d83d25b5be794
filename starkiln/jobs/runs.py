"""Orchestrate a layer's table loads and record the results in the run log."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull

from starkiln.session import run_concurrently
from starkiln.sources.literals import create_literal_df
from starkiln.sources.tables import StagedWrite, commit_atomically
from starkiln.sources.warehouse import AUDIT, Warehouse

RUN_LOG = "run_log"
RUN_LOG_SCHEMA = """
    run_id string, attempt int, source_dir string, layer string, step_no int, table_name string,
    status string, rows_read bigint, rows_written bigint, rows_rejected bigint, null_cells bigint,
    started_at timestamp_ntz, seconds double, error string
"""

RUNNING = "running"
LOADED = "loaded"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"

CANCEL_INTERVAL_SECONDS = 0.1

logger = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when a table fails to load. See the run log and ``__cause__`` for details."""


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single load run. A retry reuses the ``run_id`` and increments ``attempt``."""

    run_id: str = field(default_factory=lambda: uuid4().hex)
    attempt: int = 1
    source_dir: str | None = None


@dataclass(frozen=True)
class StepResult:
    """A step's staged writes, in commit order, along with its status and metrics."""

    drafts: Sequence[StagedWrite] = ()
    status: str = LOADED
    rows_read: int | None = None
    rows_written: int | None = None
    rows_rejected: int | None = None
    null_cells: int | None = None
    started_at: datetime | None = None
    seconds: float | None = None
    error: Exception | None = None


Steps = Mapping[str, Callable[[], StepResult]]


def load_layer(
    warehouse: Warehouse,
    run: Run,
    layer: str,
    *waves: Steps,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Run one step per table and return their log entries, or log the first failure and raise it.

    Steps within a wave run concurrently and may read the staged writes of earlier waves. Tables
    are then committed in step order up to the first failure; later steps are cancelled and their
    tables left unchanged. With ``all_or_nothing``, all tables are committed atomically, or none
    if a step fails.
    """
    started_at = utc_now()
    timer_start = time.monotonic()
    write_log = partial(_write_run_log, warehouse, run, layer)
    skipped = StepResult(status=SKIPPED, started_at=started_at)
    outcomes = {table: skipped for wave in waves for table in wave}
    log_start = partial(
        write_log, {}, StepResult(status=RUNNING, started_at=started_at)
    )
    _, finished = run_concurrently(
        warehouse.spark, [log_start, partial(_run_waves, warehouse, waves)]
    )

    failed_table = next(
        (table for table, outcome in finished.items() if outcome.error), None
    )
    outcomes.update(
        {failed_table: finished[failed_table]}
        if failed_table and all_or_nothing
        else finished
    )
    staged_writes = [
        staged for outcome in outcomes.values() for staged in outcome.drafts
    ]
    if all_or_nothing and staged_writes:
        commit_atomically(
            warehouse.spark, f"{warehouse.location}/{layer}", staged_writes
        )
    else:
        for staged in staged_writes:
            staged.commit()
    for table, outcome in outcomes.items():
        warehouse.table(layer, table).register()
        warehouse.table(layer, table).discard_drafts()
        logger.info(
            "%s.%s: %s, %s rows", layer, table, outcome.status, outcome.rows_written
        )

    error = outcomes[failed_table].error if failed_table else None
    status = FAILED if failed_table else LOADED
    seconds = time.monotonic() - timer_start
    log_df = write_log(
        outcomes, StepResult((), status, started_at=started_at, seconds=seconds)
    )
    if failed_table:
        raise LoadError(f"{layer}.{failed_table} was not loaded: {error}") from error
    return log_df


def run_log(warehouse: Warehouse) -> DataFrame:
    """Read the run log: per attempt, one row per table and a layer row with a null table name."""
    if not warehouse.table(AUDIT, RUN_LOG).exists():
        return create_literal_df(warehouse.spark, [], RUN_LOG_SCHEMA)
    return warehouse.read(AUDIT, RUN_LOG)


def last_run(warehouse: Warehouse, layer: str) -> Run:
    """Return the layer's latest attempt, even if its process crashed before finishing."""
    attempts_df = run_log(warehouse).where(
        (col("layer") == layer) & isnull("table_name")
    )
    latest = attempts_df.orderBy(desc("started_at")).first()
    if latest is None:
        raise LookupError(f"{layer} has never been loaded at {warehouse.location}")
    return Run(latest.run_id, latest.attempt, latest.source_dir)


def _run_waves(warehouse: Warehouse, waves: Sequence[Steps]) -> dict[str, StepResult]:
    """Run the waves in order and return step results up to and including the first failure."""
    outcomes = {}
    for wave in waves:
        for table, outcome in zip(
            wave, _run_wave(warehouse.spark, list(wave.values()))
        ):
            outcomes[table] = outcome
            if outcome.error:
                return outcomes
    return outcomes


def _run_wave(
    spark: SparkSession, steps: Sequence[Callable[[], StepResult]]
) -> list[StepResult]:
    """Run steps concurrently. If one fails, cancel the Spark jobs of all later steps."""
    sc = spark.sparkContext
    tags = [uuid4().hex for _ in steps]

    def run_with_tag(tag: str, step: Callable[[], StepResult]) -> StepResult:
        sc.addJobTag(tag)
        return _run_timed_step(step)

    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        targets = [inheritable_thread_target(spark)(run_with_tag) for _ in steps]
        futures = list(map(pool.submit, targets, tags, steps))
        while pending := [future for future in futures if not future.done()]:
            failed_indices = (
                i
                for i, future in enumerate(futures)
                if future.done() and future.result().error
            )
            for tag in tags[next(failed_indices, len(tags)) + 1 :]:
                sc.cancelJobsWithTag(tag)
            wait(pending, CANCEL_INTERVAL_SECONDS, FIRST_COMPLETED)
    return [future.result() for future in futures]


def _run_timed_step(step: Callable[[], StepResult]) -> StepResult:
    started_at = utc_now()
    timer_start = time.monotonic()
    try:
        outcome = step()
    except Exception as error:
        outcome = StepResult(status=FAILED, error=error)
    return replace(
        outcome, started_at=started_at, seconds=time.monotonic() - timer_start
    )


def _write_run_log(
    warehouse: Warehouse,
    run: Run,
    layer: str,
    outcomes: Mapping[str, StepResult],
    overall: StepResult,
) -> DataFrame:
    """Write the attempt's log for this layer as one small file, replacing its earlier entries."""
    steps = [(step_no, *step) for step_no, step in enumerate(outcomes.items(), start=1)]
    entries = [
        {
            **asdict(run),
            **vars(outcome),
            "layer": layer,
            "step_no": step_no,
            "table_name": table,
            "seconds": outcome.seconds and round(outcome.seconds, 3),
            "error": outcome.error and str(outcome.error),
        }
        for step_no, table, outcome in [*steps, (None, None, overall)]
    ]
    log_df = create_literal_df(warehouse.spark, entries, RUN_LOG_SCHEMA).coalesce(1)
    staged = warehouse.table(AUDIT, RUN_LOG).draft_part(
        log_df, f"{run.run_id}-{run.attempt}-{layer}"
    )
    staged.commit()
    return staged.read()
