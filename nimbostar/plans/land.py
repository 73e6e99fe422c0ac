"""Land stage: ingest one day's feed files, of any header version, into the four raw tables.

A landing overwrites the raw tables and registers its files in the file index. If no transform has consumed it yet, the
next landing for that day re-reads those files from the archive, so overwriting never loses rows.

The state needed for the post-commit steps (closing site runs and archiving files) is persisted before success is
logged, so the next run can complete those steps after an interruption.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    substring_index,
)

from nimbostar.functions.payload import row_payload
from nimbostar.ledger import SUCCESS, Stage
from nimbostar.ledger.runs import config_requests
from nimbostar.ledger.store import Outcome, RowCounts
from nimbostar.operators.merge import find_missing_rows
from nimbostar.plans.archive import (
    archive,
    get_archived_files,
    get_files_for_load,
    index_files,
)
from nimbostar.plans.raw import ENTITY_COLUMNS, RawTables, to_raw_schema, bad_columns
from nimbostar.session import run_in_parallel
from nimbostar.sources import feed
from nimbostar.sources.files import find_files, read_marker, write_marker
from nimbostar.sources.scratch import (
    new_scratch_path,
    save,
    save_with_metrics,
    scratch_scope,
)
from nimbostar.sources.tables import Table
from nimbostar.workspace import Workspace

UNCLOSED_RECORDS = "unclosed_records"

_UNCLOSED = "file_path string, line_no bigint, batch_id string, unclosed_text string"


def land(
    space: Workspace,
    run_date: date,
    again: bool = False,
    skip_finished: bool = True,
    log_sites: bool = False,
    waiting: DataFrame | None = None,
) -> Outcome | None:
    """Land the day's pending files as one logged run, then archive them. Return None if there is nothing to land.

    Raises if no file was ever received for the day. Unless ``skip_finished`` is False, sites whose own ledger run
    already landed the day are skipped and their files stay in the inbox. ``log_sites`` records such a run per site.
    ``again`` reprocesses the entire day, both archived and pending files. Callers that have already listed the
    inbox can pass the day's pending files as ``waiting``.
    """
    spark, ledger = space.spark, space.ledger
    history = ledger.history(run_date)
    previous_load_id = history.last_success(Stage.LAND)
    transform_pending = previous_load_id and not history.is_done(
        Stage.TRANSFORM, after=Stage.LAND
    )
    with scratch_scope(spark):
        if (
            previous_load_id
            and _LandingAttempt(space, run_date, previous_load_id).finish()
        ):
            waiting = None
        files = (
            feed.list_files(spark, space.folders.inbox, run_date)
            if waiting is None
            else waiting
        )
        finished_sites = ledger.finished_sites(Stage.LAND, run_date)
        if again:
            files = files.unionByName(
                find_missing_rows(files, get_archived_files(space, run_date), ["path"])
            )
        elif skip_finished:
            files = files.join(
                finished_sites, _site_from_path() == finished_sites["site"], "left_anti"
            )
        if transform_pending and not again:
            if is_day_landed(space, run_date) and files.isEmpty():
                return None
            previous_files = find_files(
                get_files_for_load(space, run_date, previous_load_id),
                space.folders.archive,
            )
            files = files.unionByName(
                find_missing_rows(files, previous_files, ["path"])
            )
        files, metrics = save_with_metrics(
            files, new_scratch_path(spark, "files"), size=count("*")
        )
        if not metrics["size"] and (previous_load_id or not finished_sites.isEmpty()):
            return None
        attempts: list[_LandingAttempt] = []

        def run_attempt(execution_id: str) -> Outcome:
            if not metrics["size"]:
                raise FileNotFoundError(
                    f"{space.folders.inbox} has no feed file for {run_date}"
                )
            attempts.append(attempt := _LandingAttempt(space, run_date, execution_id))
            return attempt.write(files, log_sites)

        outcome = ledger.run_once(
            Stage.LAND, run_date, run_attempt, again=True, history=history
        )
        attempts[0].finish()
        return outcome


class _LandingAttempt:
    """A single landing attempt: the writes required before success is logged, and the post-commit steps."""

    def __init__(self, space: Workspace, run_date: date, execution_id: str) -> None:
        self.space = space
        self.run_date = run_date
        self.execution_id = execution_id
        self.folder = f"{space.folders.ledger}/landings/{execution_id}"
        self.site_runs = Table(
            space.spark, f"{self.folder}/site_runs", "site string, execution_id string"
        )
        self.site_rows = Table(
            space.spark, f"{self.folder}/site_rows", "site string, count bigint"
        )

    def write(self, files: DataFrame, log_sites: bool) -> Outcome:
        try:
            outcome, *_ = run_in_parallel(
                self.space.spark,
                lambda: self._replace_raw_tables(files, log_sites),
                lambda: index_files(self.space, files, self.execution_id),
                lambda: log_sites and self._open_site_runs(files),
            )
        except Exception as error:
            if self.site_runs.is_stored():
                self.space.ledger.fail(self.site_runs.read(), error)
            raise
        return outcome

    def finish(self) -> bool:
        """Close the site runs and archive the files. Return False if this was already done."""
        space = self.space
        marker_path = f"{self.folder}/_finished"
        if read_marker(space.spark, marker_path):
            return False
        files = get_files_for_load(space, self.run_date, self.execution_id)
        run_in_parallel(
            space.spark, self._close_site_runs, partial(archive, space, files)
        )
        write_marker(space.spark, marker_path, "yes")
        return True

    def _open_site_runs(self, files: DataFrame) -> None:
        ledger = self.space.ledger
        site_paths = files.groupBy(_site_from_path()).agg(F.min("path").alias("path"))
        configs = build_landing_configs(
            site_paths.select(feed.to_captured_path("path").alias("file_path"))
        )
        ledger.open_next(
            ledger.register(configs), self.run_date, keep_at=self.site_runs.path
        )

    def _close_site_runs(self) -> None:
        if self.site_runs.is_stored():
            outcomes = (
                self.site_runs.read()
                .join(self.site_rows.read(), "site", "left")
                .select(
                    "execution_id",
                    lit(SUCCESS).alias("status"),
                    coalesce("count", lit(0)).alias("records_inserted"),
                    lit(0).alias("records_failed"),
                    lit(None).cast("string").alias("error_message"),
                )
            )
            self.space.ledger.close(outcomes)

    def _replace_raw_tables(self, files: DataFrame, log_sites: bool) -> Outcome:
        space = self.space
        records = feed.read_records(files)
        lineage = {
            "site": feed.site_from_path("file_path"),
            "arrival": col("line_no"),
            "raw_payload": row_payload(
                records.field_names(), "values", lit(self.execution_id)
            ),
            "bad_columns": bad_columns(),
        }
        raw_df = (
            feed.align_by_name(records).withColumns(lineage).drop("header", "values")
        )
        raw_df, counts = store_records(space, to_raw_schema(raw_df), self.execution_id)
        write_marker(space.spark, _day_marker_path(space), "")
        run_in_parallel(
            space.spark,
            lambda: RawTables.split(raw_df).write(space.folders.raw),
            lambda: log_sites
            and self.site_rows.replace(raw_df.groupBy("site").count()),
        )
        write_marker(space.spark, _day_marker_path(space), self.run_date.isoformat())
        return Outcome(
            [RowCounts(table, counts["whole"]) for table in ENTITY_COLUMNS],
            rejected=counts["unclosed"],
        )


def unclosed_records(space: Workspace, load_id: str) -> Table:
    """Return the quarantine table for a load's lines with unclosed quotes, each with a best-effort batch ID."""
    return Table(space.spark, space.quarantine(UNCLOSED_RECORDS, load_id), _UNCLOSED)


def store_records(
    space: Workspace, records: DataFrame, load_id: str
) -> tuple[DataFrame, dict[str, int]]:
    """Parse records once and quarantine those with unclosed quotes. Return the well-formed records and both counts."""
    is_well_formed = isnull("unclosed_text")
    path = new_scratch_path(space.spark, "records")
    records, counts = save_with_metrics(
        records,
        path,
        whole=count_if(is_well_formed),
        unclosed=count_if(~is_well_formed),
    )
    if counts["unclosed"]:
        table = unclosed_records(space, load_id)
        malformed_df = records.filter(~is_well_formed)
        save(
            malformed_df.withColumn("batch_id", btrim("batch_id", lit('"'))).select(
                *table.schema.names
            ),
            table.path,
        )
    return records.filter(is_well_formed), counts


def build_landing_configs(files: DataFrame) -> DataFrame:
    """Build a ledger config request for each distinct ``file_path``."""
    sites = (
        files.select("file_path")
        .distinct()
        .withColumn("site", feed.site_from_path("file_path"))
    )
    return config_requests(
        sites, Stage.LAND, feed.file_day("file_path"), "file_path", lit("raw")
    )


def is_day_landed(space: Workspace, run_date: date) -> bool:
    """Return whether all four raw tables hold a completed landing for ``run_date``."""
    return read_marker(space.spark, _day_marker_path(space)) == run_date.isoformat()


def require_landed_tables(space: Workspace, run_date: date) -> RawTables:
    """Return the raw tables, raising ``ValueError`` if they do not hold the data for ``run_date``."""
    if not is_day_landed(space, run_date):
        raise ValueError(f"the raw tables do not hold {run_date}; land that day first")
    return RawTables.read(space.spark, space.folders.raw)


def _site_from_path() -> Column:
    return substring_index("path", "/", 1)


def _day_marker_path(space: Workspace) -> str:
    return f"{space.folders.raw}/_landed_day"
