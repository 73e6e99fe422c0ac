"""Daily pipeline. Each stage reads the previous stage's output and uses persisted state to decide whether to run.

The land stage runs while files are pending. Later stages run unless they have consumed the latest successful upstream
run. Any of these jobs can therefore be restarted after an interruption, and a failed stage blocks downstream stages.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from nimbostar.ledger import Stage
from nimbostar.operators.calendar import Calendar
from nimbostar.plans.extract import Extracted, extract
from nimbostar.plans.land import land
from nimbostar.plans.publish import publish
from nimbostar.plans.strict import transform_strictly
from nimbostar.plans.transform import BeforeFactsHook, transform
from nimbostar.sources.feed import has_files
from nimbostar.sources.jdbc import Database
from nimbostar.sources.transport import Transport
from nimbostar.workspace import Workspace

# Called after each stage completes, even if the stage had nothing to process.
ProgressCallback = Callable[[Stage], None]


def _noop_progress(_: Stage) -> None:
    pass


def load_day(
    space: Workspace,
    run_date: date,
    before_facts: BeforeFactsHook | None = None,
    again: bool = False,
    strict: bool = False,
    database: Database | None = None,
    progress: ProgressCallback = _noop_progress,
    reversible: bool = False,
) -> None:
    """Land, transform and publish the day's pending files. ``again`` also reloads its archived files.

    With ``strict``, one invalid value blocks its entire batch. If given, ``database`` hosts the warehouse.
    Rows from a ``reversible`` load can be withdrawn until the next load.
    """
    if strict and reversible:
        raise ValueError("a strict load cannot be reversible")
    land(space, run_date, again=again)
    progress(Stage.LAND)
    transform_fn = (
        transform_strictly if strict else partial(transform, reversible=reversible)
    )
    transform_fn(space, run_date, before_facts=before_facts)
    progress(Stage.TRANSFORM)
    publish(space, run_date, database=database)
    progress(Stage.PUBLISH)


def run_day(
    space: Workspace,
    run_date: date,
    transport: Transport,
    service_url: str | None = None,
    recorded_runs: DataFrame | None = None,
    default_target: str | None = None,
    strict: bool = False,
    database: Database | None = None,
    progress: ProgressCallback = _noop_progress,
) -> Extracted:
    """Run all four stages. A rerun retries the failed sites and loads only those that now succeed."""
    extracted = extract(
        space, run_date, transport, service_url, recorded_runs, default_target
    )
    progress(Stage.EXTRACT)
    load_day(space, run_date, strict=strict, database=database, progress=progress)
    return extracted


def backfill(
    space: Workspace,
    first_day: date,
    last_day: date,
    strict: bool = False,
    database: Database | None = None,
) -> list[date]:
    """Load a date range, oldest first, and return the days for which no file was ever received."""
    missing_days = []
    for day in Calendar(first_day, last_day):
        if has_files(space.spark, space.folders.inbox, day) or space.ledger.history(
            day
        ).last_success(Stage.LAND):
            load_day(space, day, strict=strict, database=database)
        else:
            missing_days.append(day)
    return missing_days
