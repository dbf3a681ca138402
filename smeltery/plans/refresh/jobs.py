"""Orchestrate the refresh of the six silver tables, the department mart and the quality report."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import DEPARTMENTS, EMPLOYEES, SOURCES
from smeltery.functions.sql import literal, array_of_structs
from smeltery.lake import Lake, Tables
from smeltery.plans.gold.mart import run_gold_job
from smeltery.plans.quality.report import run_quality_job
from smeltery.plans.silver.jobs import ingest_to_bronze, run_silver_job
from smeltery.rules import TableSpec
from smeltery.session import run_concurrently
from smeltery.sources import folders
from smeltery.sources.tables import RowCounts, StoredTable

log = logging.getLogger(__name__)

GOLD_JOB = "gold_department_analytics"
QUALITY_JOB = "data_quality_report"

_OUTCOME_TYPES = {
    "job": "string",
    "layer": "string",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "succeeded": "boolean",
    "seconds": "double",
    "error": "string",
}


@dataclass(frozen=True)
class JobOutcome:
    """The result of one refresh job. ``error`` is set if the job failed or was skipped."""

    job: str
    layer: str
    rows_in: int | None = None
    rows_out: int | None = None
    seconds: float = 0.0
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the job wrote its table successfully."""
        return self.error is None


@dataclass(frozen=True)
class Job:
    """A refresh step with its target table and upstream job dependencies."""

    layer: str
    table: StoredTable
    work: Callable[[], RowCounts]
    needs: Sequence[str] = ()


def land_sources(
    source: Tables, lake: Lake, specs: Iterable[TableSpec] = SOURCES
) -> None:
    """Ingest the raw tables into the bronze layer, each in its source format."""
    run_concurrently(
        lake.spark, lambda spec: ingest_to_bronze(source, lake, spec), specs
    )


def build_lake_jobs(
    lake: Lake,
    specs: Sequence[TableSpec] = SOURCES,
    grain: str = "day",
    as_of: datetime | None = None,
) -> dict[str, Job]:
    """Return the jobs that build a lake from its bronze layer, keyed by name."""
    job_names = {spec.name: f"silver_{spec.silver_name}" for spec in specs}
    silver_tables = {spec.name: lake.silver_table(spec) for spec in specs}

    def build_silver_job(spec: TableSpec) -> Job:
        parents = {name: silver_tables[name] for name in spec.references.values()}
        options = {"parents": parents, "quarantine": lake.quarantine_table(spec)}
        source_path = lake.raw_path(spec)
        table = silver_tables[spec.name]
        silver_fn = partial(
            run_silver_job,
            spec,
            source_path,
            table,
            grain=grain,
            as_of=as_of,
            **options,
        )
        return Job(
            "silver", table, silver_fn, [job_names[parent] for parent in parents]
        )

    gold_inputs = (EMPLOYEES.name, DEPARTMENTS.name)
    export_paths = list(map(lake.raw_path, specs))
    gold_fn = partial(
        run_gold_job,
        *(silver_tables[name] for name in gold_inputs),
        lake.gold_table,
        as_of,
    )
    quality_fn = partial(run_quality_job, export_paths, lake.quality_table)
    return {
        **{job_names[spec.name]: build_silver_job(spec) for spec in specs},
        GOLD_JOB: Job(
            "gold", lake.gold_table, gold_fn, [job_names[name] for name in gold_inputs]
        ),
        QUALITY_JOB: Job("quality", lake.quality_table, quality_fn),
    }


def refresh_lake(
    lake: Lake,
    specs: Sequence[TableSpec] = SOURCES,
    *,
    resume: bool = False,
    grain: str = "day",
    as_of: datetime | None = None,
) -> list[JobOutcome]:
    """Rebuild silver, gold and the quality report from bronze, and log the run under ``runs``.

    Independent jobs run concurrently, and a failure in one does not stop the others. A job is
    skipped if an upstream job failed, so it never mixes fresh and stale tables. With ``resume``, a
    job is not rerun if it succeeded last time, its table is complete and no upstream job is rerun.
    """
    jobs = build_lake_jobs(lake, specs, grain, as_of)
    job_order = list(
        TopologicalSorter(
            {name: job.needs for name, job in jobs.items()}
        ).static_order()
    )
    previous_successes = {
        outcome.job: outcome
        for outcome in read_last_run(lake)
        if resume and outcome.succeeded
    }
    reused_outcomes: dict[str, JobOutcome] = {}
    for name in job_order:
        upstream_unchanged = reused_outcomes.keys() >= set(jobs[name].needs)
        if (
            name in previous_successes
            and upstream_unchanged
            and jobs[name].table.is_complete()
        ):
            reused_outcomes[name] = previous_successes[name]
    run_log_path = (
        f"{lake.root}/runs/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}.json"
    )
    # Write the log up front so that, if this run is killed, the next cannot resume from a stale one.
    folders.write_marker(
        lake.spark, run_log_path, {"jobs": list(map(asdict, reused_outcomes.values()))}
    )
    success_futures: dict[str, Future[bool]] = {name: Future() for name in job_order}

    def run_when_ready(name: str) -> JobOutcome:
        job, outcome = jobs[name], None
        try:
            if failed_deps := " and ".join(
                dep for dep in job.needs if not success_futures[dep].result()
            ):
                log.error("%s skipped because %s failed", name, failed_deps)
                return JobOutcome(
                    name, job.layer, error=f"skipped because {failed_deps} failed"
                )
            outcome = reused_outcomes.get(name) or _run_job(name, job.layer, job.work)
            return outcome
        finally:
            success_futures[name].set_result(outcome is not None and outcome.succeeded)

    # Jobs start in topological order, so each only waits on jobs that have already started.
    outcomes = run_concurrently(lake.spark, run_when_ready, job_order)
    folders.write_marker(
        lake.spark, run_log_path, {"jobs": list(map(asdict, outcomes))}
    )
    return outcomes


def _run_job(job_name: str, layer: str, job_fn: Callable[[], RowCounts]) -> JobOutcome:
    start_time = time.monotonic()
    try:
        counts = job_fn()
    except Exception as error:
        error_message = f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
        log.error("%s failed: %s", job_name, error_message)
        return JobOutcome(
            job_name,
            layer,
            seconds=round(time.monotonic() - start_time, 2),
            error=error_message,
        )
    elapsed_seconds = round(time.monotonic() - start_time, 2)
    log.info("%s finished in %s s", job_name, elapsed_seconds)
    return JobOutcome(job_name, layer, counts.read, counts.written, elapsed_seconds)


def read_last_run(lake: Lake) -> list[JobOutcome]:
    """Return the job outcomes logged by the latest refresh, or an empty list if there was none."""
    run_log_paths = folders.list_children(lake.spark, f"{lake.root}/runs")
    run_log = (
        folders.read_marker(lake.spark, run_log_paths[-1]) if run_log_paths else None
    )
    return [JobOutcome(**outcome) for outcome in run_log["jobs"]] if run_log else []


def outcomes_to_df(spark: SparkSession, outcomes: Iterable[JobOutcome]) -> DataFrame:
    """Convert the job outcomes of a refresh to a DataFrame."""
    rows_expr = array_of_structs(
        {
            name: f"{dtype}({literal(getattr(outcome, name))})"
            for name, dtype in _OUTCOME_TYPES.items()
        }
        for outcome in outcomes
    )
    return spark.sql(f"SELECT inline({rows_expr})")
