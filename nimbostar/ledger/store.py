"""Persistent storage for the run ledger.

Both tables are append-only: closing a run appends a new revision of its row. Recording a run never
rewrites the history, so a job interrupted at any point leaves it intact.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import takewhile
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, inline, lit, to_date

from nimbostar.functions.times import timestamp_ntz_lit
from nimbostar.ledger import FAILED, RUNNING, SUCCESS, Job, Stage, MaintenanceJob
from nimbostar.ledger.runs import (
    mark_started,
    apply_run_outcomes,
    succeeded,
    with_next_run,
)
from nimbostar.operators.latest import get_latest_per_key
from nimbostar.operators.merge import find_missing_rows
from nimbostar.operators.numbering import assign_surrogate_keys
from nimbostar.schema import RUN_CONFIGS
from nimbostar.sources.scratch import materialize, new_scratch_path, save
from nimbostar.sources.tables import StagedMerge, Table

# Site value for runs that cover all sites.
ALL_SITES = "ALL"

# run_date is the logical date that a run processes; in a backfill it differs from the start date.
# consumed is the execution ID of the upstream run whose output this run read.
_LOG_SCHEMA = (
    "execution_id string, config_id bigint, status string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "records_inserted bigint, records_failed bigint, error_message string, run_date date, "
    "row_counts array<struct<table_name: string, inserted: bigint, updated: bigint, removed: bigint>>, "
    "consumed string, revision int"
)


class RowCounts(NamedTuple):
    table_name: str
    inserted: int
    updated: int = 0
    removed: int = 0

    @classmethod
    def of(cls, merge: StagedMerge) -> "RowCounts":
        return cls(merge.table.name, merge.inserted, merge.updated, merge.removed)


@dataclass(frozen=True)
class Outcome:
    """The result of a successful run: row counts per table and the number of rejected rows."""

    tables: list[RowCounts]
    rejected: int

    @property
    def written(self) -> int:
        return sum(table.inserted + table.updated for table in self.tables)


SomeOutcome = TypeVar("SomeOutcome", bound=Outcome)


@dataclass(frozen=True)
class DayHistory:
    """The latest revision of each all-sites attempt for one day, grouped by stage and ordered oldest first."""

    attempts: dict[Job, list[Row]]

    def last_success(self, stage: Job) -> str | None:
        return next(
            (
                run.execution_id
                for run in reversed(self.attempts[stage])
                if run.status == SUCCESS
            ),
            None,
        )

    def since_last_success(self, stage: Job) -> list[str]:
        return [
            run.execution_id
            for run in takewhile(
                lambda run: run.status != SUCCESS, self.attempts[stage][::-1]
            )
        ]

    def is_done(self, stage: Job, after: Stage | None = None) -> bool:
        """Return whether the last attempt succeeded and a successful run consumed the latest output of ``after``."""
        upstream_id = after and self.last_success(after)
        up_to_date = (
            run.status == SUCCESS and upstream_id in (None, run.consumed)
            for run in self.attempts[stage]
        )
        return any(up_to_date) and not self.since_last_success(stage)


class Ledger:
    def __init__(
        self, spark: SparkSession, folder: str, clock: Callable[[], datetime]
    ) -> None:
        self.spark = spark
        self.clock = clock
        self.configs = Table(spark, f"{folder}/run_configs", RUN_CONFIGS)
        self.log = Table(spark, f"{folder}/run_log", _LOG_SCHEMA)
        self.log.recover()
        self.configs.recover()

    def adopt_runs(self, log: DataFrame) -> None:
        """Import another ledger's log, using each run's start date as its ``run_date``."""
        self.log.append(
            log.withColumns({"run_date": to_date("start_time"), "revision": lit(0)})
        )

    def runs(self) -> DataFrame:
        """Return the latest revision of each run. Filters on execution and config ID are pushed down to the scan."""
        return _latest_revisions(self.log.read())

    def row_counts(self) -> DataFrame:
        """Return the row counts of all-sites runs, with one row per ``execution_id`` and table."""
        return self.runs().select("execution_id", inline("row_counts"))

    def finished_sites(self, stage: Stage, run_date: date) -> DataFrame:
        """Return the sites with a successful run of ``stage`` for ``run_date``."""
        log = self.log.read()
        matches_date = col("run_date") == run_date
        revisions = log.select(
            "execution_id", "config_id", "revision", "run_date", "status"
        )
        candidate_revisions = revisions.join(
            log.filter(matches_date), "execution_id", "left_semi"
        )
        successes = _latest_revisions(candidate_revisions).filter(
            matches_date & succeeded()
        )
        configs = self.configs.read().filter(col("process_type") == stage.process_type)
        return (
            configs.join(successes, "config_id", "left_semi").select("site").distinct()
        )

    def register(self, requested: DataFrame) -> DataFrame:
        """Get or create configs by name, flagging new ones as ``created``. Existing configs keep their values."""
        stored = self.configs.read()
        created = assign_surrogate_keys(
            requested, stored, "config_name", "config_id"
        ).select(*stored.columns)
        if not created.isEmpty():
            self.configs.append(created)
        existing = get_latest_per_key(
            stored.join(requested, "config_name", "left_semi"),
            ["config_name"],
            ["config_id"],
        )
        return created.withColumn("created", lit(True)).unionByName(
            existing.withColumn("created", lit(False))
        )

    def open_next(
        self,
        configs: DataFrame,
        run_date: date | Column,
        retries_only: bool = False,
        keep_at: str | None = None,
    ) -> DataFrame:
        """Open the next numbered run of each config. With ``retries_only``, skip configs that have ever succeeded.

        Pass a directory as ``keep_at`` if the job needs to recover these runs after an interruption.
        """
        pending = with_next_run(configs, self.runs())
        if retries_only:
            pending = pending.filter(~col("has_succeeded"))
        opened_runs = save(
            mark_started(pending.drop("has_succeeded"), self.clock()),
            keep_at or new_scratch_path(self.spark, "runs"),
        )
        self._append_started(opened_runs, run_date)
        return opened_runs

    def open_named(self, runs: DataFrame, run_date: date) -> None:
        """Open runs with explicit IDs (``execution_id``, ``config_id``), skipping those already in the log."""
        self._append_started(
            mark_started(
                find_missing_rows(self.log.read(), runs, ["execution_id"]), self.clock()
            ),
            run_date,
        )

    def close(self, outcomes: DataFrame, run_date: date | None = None) -> None:
        """Record the status, counts and error message of finished runs, optionally overriding their ``run_date``."""
        closed_runs = get_latest_per_key(
            apply_run_outcomes(self.log.read(), outcomes, self.clock()),
            ["execution_id"],
            ["revision"],
        )
        run_date_col = lit(run_date) if run_date else col("run_date")
        self.log.append(
            closed_runs.withColumns(
                {"revision": col("revision") + 1, "run_date": run_date_col}
            )
        )

    def fail(self, runs: DataFrame, cause: Exception | str) -> None:
        """Close the given runs as failed."""
        outcome = {name: lit(value) for name, value in _failure_fields(cause).items()}
        self.close(runs.select("execution_id").withColumns(outcome))

    @contextmanager
    def failing_on_error(self, runs: DataFrame) -> Iterator[None]:
        """Close the given open runs as failed if the block raises."""
        try:
            yield
        except Exception as error:
            self.fail(runs, error)
            raise

    def expire(self, timeout: timedelta) -> DataFrame:
        """Fail runs that have been running for longer than ``timeout`` and return their IDs.

        A killed job cannot close its own run, which would otherwise stay in the running state forever.
        """
        is_timed_out = (col("status") == RUNNING) & (
            col("start_time") < timestamp_ntz_lit(self.clock() - timeout)
        )
        abandoned = materialize(
            self.runs().filter(is_timed_out).select("execution_id"), "abandoned"
        )
        self.fail(abandoned, "abandoned")
        return abandoned

    def compact(self) -> None:
        """Compact small files in both tables. The log keeps one row per run, sorted by date for fast lookups."""
        self.log.rewrite(self.runs().orderBy("run_date", "execution_id"))
        self.configs.rewrite(self.configs.read().orderBy("config_id"))

    def history(self, run_date: date) -> DayHistory:
        """Load the all-sites attempts for ``run_date`` with a single filtered scan of the log."""
        prefixes = {
            stage: f"{_all_sites_config_name(stage, run_date)}_"
            for stage in (*Stage, *MaintenanceJob)
        }
        is_all_sites_run = col("execution_id").rlike(
            rf"\A(?:{'|'.join(prefixes.values())})[0-9]+\z"
        )
        revisions = self.log.read().filter(
            (col("run_date") == run_date) & is_all_sites_run
        )
        revisions = revisions.select(
            "execution_id", "revision", "config_id", "status", "consumed"
        ).collect()
        sorted_revisions = sorted(
            revisions,
            key=lambda run: (len(run.execution_id), run.execution_id, run.revision),
        )
        runs = {run.execution_id: run for run in sorted_revisions}
        return DayHistory(
            {
                job: [
                    runs[run_id] for run_id in runs if run_id.startswith(prefixes[job])
                ]
                for job in prefixes
            }
        )

    def run_once(
        self,
        stage: Job,
        run_date: date,
        run_stage: Callable[[str], SomeOutcome],
        again: bool = False,
        after: Stage | None = None,
        history: DayHistory | None = None,
    ) -> SomeOutcome | None:
        """Run a stage for all sites as one logged attempt, calling ``run_stage`` with the execution ID.

        If the stage is already done and ``again`` is false, write nothing and return None. ``after`` is the
        upstream stage, if any; each new successful upstream run makes this stage pending again. Pass a freshly
        loaded ``history`` to avoid reading it twice.
        """
        history = history or self.history(run_date)
        config_name = _all_sites_config_name(stage, run_date)
        if history.is_done(stage, after) and not again:
            return None
        if attempts := history.attempts[stage]:
            config_id = attempts[-1].config_id
            run_number = int(attempts[-1].execution_id.rpartition("_")[2]) + 1
        else:
            config_id = self._register_one(config_name, stage)
            run_number = 1

        execution_id = f"{config_name}_{run_number:03d}"
        run = {
            "execution_id": execution_id,
            "config_id": config_id,
            "run_date": run_date,
            "start_time": self.clock(),
        }
        run["consumed"] = after and history.last_success(after)
        self.log.append_row(run | {"status": RUNNING, "revision": 0})
        try:
            outcome = run_stage(execution_id)
        except Exception as error:
            self.log.append_row(
                run | _failure_fields(error) | {"end_time": self.clock(), "revision": 1}
            )
            raise
        self.log.append_row(
            run | _success_fields(outcome) | {"end_time": self.clock(), "revision": 1}
        )
        return outcome

    def _register_one(self, config_name: str, stage: Job) -> int:
        """Return the ID of an all-sites config, creating it with the next available ID if it does not exist."""
        ids = self.configs.read().select(
            (col("config_name") == config_name).alias("is_own"), "config_id"
        )
        exists, config_id = ids.orderBy(desc("is_own"), desc("config_id")).first() or (
            False,
            0,
        )
        if exists:
            return config_id
        config = {
            "config_name": config_name,
            "site": ALL_SITES,
            "process_type": stage.process_type,
            "is_active": True,
        }
        self.configs.append_row(config | {"config_id": config_id + 1})
        return config_id + 1

    def _append_started(self, runs: DataFrame, run_date: date | Column) -> None:
        started_runs = runs.withColumns({"run_date": lit(run_date), "revision": lit(0)})
        self.log.append(
            started_runs.select(
                "execution_id",
                "config_id",
                "status",
                "start_time",
                "run_date",
                "revision",
            )
        )


def _latest_revisions(revisions: DataFrame) -> DataFrame:
    return get_latest_per_key(revisions, ["execution_id", "config_id"], ["revision"])


def _all_sites_config_name(stage: Job, run_date: date) -> str:
    return f"{stage.prefix}_{ALL_SITES}_{run_date:%Y%m%d}"


def _failure_fields(cause: Exception | str) -> dict:
    message = cause if isinstance(cause, str) else f"{type(cause).__name__}: {cause}"
    return {
        "status": FAILED,
        "records_inserted": 0,
        "records_failed": 0,
        "error_message": message,
    }


def _success_fields(outcome: Outcome) -> dict:
    return {
        "status": SUCCESS,
        "records_inserted": outcome.written,
        "records_failed": outcome.rejected,
        "row_counts": [table._asdict() for table in outcome.tables],
    }
