"""Strict-mode transform: one invalid value fails its whole batch, and none of that batch reaches the star schema.

A batch is all rows with the same execution id; rows without an id form one batch. Failed batches are quarantined until
they are repaired and retried. Newer batches may have been loaded by then, so every strict load records its source rows
in a merge log, and a retry skips any fact or dimension member that a newer batch has already submitted or written.
"""

from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from nimbostar.functions.naming import run_day, run_number
from nimbostar.ledger import FAILED, SUCCESS, Stage
from nimbostar.ledger.runs import succeeded
from nimbostar.ledger.store import Outcome
from nimbostar.operators.key_set import KeySet
from nimbostar.operators.lookup import join_aggregate
from nimbostar.operators.merge import ACTION, INSERT, UPDATE
from nimbostar.plans.land import require_landed_tables, unclosed_records
from nimbostar.plans.raw import RawTables
from nimbostar.plans.transform import BeforeFactsHook, StarLoad
from nimbostar.session import run_in_parallel
from nimbostar.sources.feed import parse_raw_payloads, site_from_path
from nimbostar.sources.scratch import materialize, save_with_metrics, scratch_scope
from nimbostar.sources.tables import Days, StagedMerge, Table
from nimbostar.workspace import DIMENSIONS, FACTS, Workspace

FAILED_BATCHES = "failed_batches"
SUPERSEDED = "superseded"
UNCLOSED_QUOTE = "quoting"

_BATCH_LOG_SCHEMA = (
    "execution_id string, batch_id string, attempt bigint, is_retry boolean, status string, feed_rows bigint, "
    "unsound_rows bigint, first_bad_row_id bigint, bad_columns string, weather_written bigint, air_written bigint, "
    "error_message string"
)
_QUARANTINED_ROWS_SCHEMA = "held_by string, batch_id string, site string, row_id bigint, bad_columns string, raw_payload string"
_MERGE_LOG_SCHEMA = "execution_id string, part string, sk bigint, observation_time timestamp_ntz, batch_id string, action string"
_MERGE_LOG_KEY = ["sk", "observation_time"]


def _get_batch_log(space: Workspace) -> Table:
    return Table(space.spark, f"{space.folders.ledger}/batch_log", _BATCH_LOG_SCHEMA)


def get_merge_log(space: Workspace) -> Table:
    """Return the log of every fact and dimension row submitted by a strict load, with its batch and merge action."""
    return Table(
        space.spark,
        f"{space.folders.ledger}/offers",
        _MERGE_LOG_SCHEMA,
        "to_date(observation_time)",
    )


def get_batch_results(space: Workspace) -> DataFrame:
    """Return the result of every batch load attempt in the strict runs that completed."""
    return (
        _get_batch_log(space)
        .read()
        .join(space.ledger.runs().filter(succeeded()), "execution_id", "left_semi")
    )


def get_quarantined_batches(space: Workspace) -> DataFrame:
    """Return the failed batch attempts that have not been superseded by a retry."""
    results = get_batch_results(space)
    last_retries = (
        results.filter("is_retry")
        .groupBy("batch_id")
        .agg(F.max("attempt").alias("last_retry"))
    )
    failed_attempts = join_aggregate(
        results.filter(col("status") == FAILED), last_retries, ["batch_id"], "left"
    )
    return failed_attempts.filter("last_retry is null or attempt >= last_retry").drop(
        "last_retry"
    )


def held_rows(space: Workspace) -> DataFrame:
    """Return all rows of the quarantined batches in the feed schema. A landed row's ``row_id`` is its line number."""
    quarantined_df = Table(
        space.spark,
        f"{space.folders.quarantine}/{FAILED_BATCHES}",
        _QUARANTINED_ROWS_SCHEMA,
    ).read()
    batch_keys = get_quarantined_batches(space).select(
        col("execution_id").alias("held_by"), "batch_id"
    )
    return parse_raw_payloads(
        join_aggregate(quarantined_df, batch_keys, ["held_by", "batch_id"], "left_semi")
    )


def validate_batches(raw: RawTables) -> DataFrame:
    """Return one row per batch with its row counts, status, invalid columns and error message."""
    error_groups = raw.observation.groupBy(
        "batch_id", col("bad_columns").alias("faults")
    ).agg(count("*").alias("rows"), F.min(struct("site", "arrival")).alias("place"))
    is_invalid = isnotnull("faults")
    bad_columns = sort_array(array_distinct(flatten(collect_set(split("faults", ",")))))
    batches = error_groups.groupBy("batch_id").agg(
        F.sum("rows").alias("feed_rows"),
        F.sum(when(is_invalid, col("rows")).otherwise(0)).alias("unsound_rows"),
        F.min(when(is_invalid, struct("place", "faults"))).alias("first_bad"),
        nullif(array_join(bad_columns, ","), lit("")).alias("bad_columns"),
    )
    error_position = concat_ws(
        " of ", "first_bad.place.arrival", "first_bad.place.site"
    )
    return batches.withColumns(
        {
            "status": when(isnull("first_bad"), SUCCESS).otherwise(FAILED),
            "first_bad_row_id": col("first_bad.place.arrival"),
            "error_message": concat(
                lit("row "), error_position, lit(" has a bad "), "first_bad.faults"
            ),
        }
    ).drop("first_bad")


def transform_strictly(
    space: Workspace,
    run_date: date,
    feed: DataFrame | None = None,
    before_facts: BeforeFactsHook | None = None,
    again: bool = False,
) -> Outcome | None:
    """Load the fully valid batches from the day's landed data, or from ``feed``, as one logged run.

    All batches are validated before the star schema is modified. A line rejected at landing for an unclosed quote also
    fails its batch. Failed batches are quarantined in full; see ``held_rows``.
    """

    def run_load(execution_id: str) -> Outcome:
        with scratch_scope(space.spark):
            raw = (
                _read_raw_with_rejects(space, run_date)
                if feed is None
                else RawTables.of_feed(feed, all_payloads=True)
            )
            return _StrictLoad(
                space, run_date, execution_id, is_retry=False, before_facts=before_facts
            ).run(raw)

    return space.ledger.run_once(
        Stage.TRANSFORM,
        run_date,
        run_load,
        again,
        after=Stage.LAND if feed is None else None,
    )


def retry_batches(space: Workspace, run_date: date, repaired_df: DataFrame) -> Outcome:
    """Retry the quarantined batches that appear in ``repaired_df``, as one logged run. Other batches are ignored.

    A batch's repaired rows replace all its quarantined rows. The batch is released only if they are all valid.
    Batch recency is determined by run day, then run number; a batch missing either is treated as the oldest.
    """

    def run_retry(execution_id: str) -> Outcome:
        with scratch_scope(space.spark):
            quarantined_ids = KeySet.of(
                get_quarantined_batches(space).select("batch_id")
            )
            raw = RawTables(
                *map(
                    quarantined_ids.within,
                    RawTables.of_feed(repaired_df, all_payloads=True),
                )
            )
            return _StrictLoad(space, run_date, execution_id, is_retry=True).run(raw)

    return space.ledger.run_once(Stage.TRANSFORM, run_date, run_retry, again=True)


def _read_raw_with_rejects(space: Workspace, run_date: date) -> RawTables:
    """Read the raw tables, adding an invalid observation for each line rejected at landing."""
    raw = require_landed_tables(space, run_date)
    landing = space.ledger.history(run_date).last_success(Stage.LAND)
    malformed_df = (
        unclosed_records(space, landing)
        .read()
        .select(
            "batch_id",
            site_from_path("file_path").alias("site"),
            col("line_no").alias("arrival"),
            lit(UNCLOSED_QUOTE).alias("bad_columns"),
            to_json(
                struct(col("batch_id").alias("execution_id"), "unclosed_text")
            ).alias("raw_payload"),
        )
    )
    return raw._replace(
        observation=raw.observation.unionByName(malformed_df, allowMissingColumns=True)
    )


def _batch_order() -> Column:
    """Combine run day and run number (at most nine digits) into one sort key; -1 for a batch without them."""
    return coalesce(
        run_day("batch_id").cast("bigint") * 10**9 + run_number("batch_id"), lit(-1)
    )


def _with_merge_log_key(part: str, df: DataFrame) -> DataFrame:
    keyed_df = df.withColumn(
        "sk", col("condition_sk" if part == "conditions" else "location_sk")
    )
    return (
        keyed_df
        if part in FACTS
        else keyed_df.withColumn("observation_time", lit(None).cast("timestamp_ntz"))
    )


@dataclass(frozen=True)
class _StrictLoad:
    space: Workspace
    run_date: date
    execution_id: str
    is_retry: bool
    before_facts: BeforeFactsHook | None = None
    _screened: dict[str, DataFrame] = field(default_factory=dict)
    """Source rows that the fact merges do not report: all dimension rows and the superseded facts."""

    def run(self, raw: RawTables) -> Outcome:
        batches = materialize(validate_batches(raw), "batches")
        failed_ids = KeySet.of(
            batches.filter(col("status") == FAILED).select("batch_id")
        )
        valid_raw = RawTables(*map(failed_ids.outside, raw))
        load = StarLoad(
            self.space,
            valid_raw,
            self.execution_id,
            screen=self._screen,
            with_kept=True,
        )
        outcome, quarantined_count = run_in_parallel(
            self.space.spark,
            partial(load.merge, DIMENSIONS + FACTS, self._record_offers),
            partial(self._hold, failed_ids.within(raw.observation)),
        )
        self._record_verdicts(batches)
        return Outcome(outcome.tables, rejected=quarantined_count)

    def _hold(self, failed_df: DataFrame) -> int:
        quarantined_df = failed_df.select(
            lit(self.execution_id).alias("held_by"),
            "batch_id",
            "site",
            col("arrival").alias("row_id"),
            "bad_columns",
            "raw_payload",
        )
        path = self.space.quarantine(FAILED_BATCHES, self.execution_id)
        return save_with_metrics(quarantined_df, path, dense=True, size=count("*"))[1][
            "size"
        ]

    def _screen(self, part: str, df: DataFrame, days: Days) -> DataFrame:
        """Track source rows for the merge log and, on a retry, filter out those superseded by a newer batch."""
        if part in FACTS and not self.is_retry:
            return df
        source_df = _with_merge_log_key(part, df)
        is_superseded = lit(False)
        if self.is_retry:
            join_keys = _MERGE_LOG_KEY if part in FACTS else ["sk"]
            history_df = (
                get_merge_log(self.space)
                .read_days(days)
                .filter(col("part") == part)
                .select(*join_keys, "batch_id")
            )
            if part in FACTS:
                target_df = _with_merge_log_key(
                    part, getattr(self.space.star, part).read_days(days)
                )
                history_df = history_df.unionByName(
                    target_df.select(*history_df.columns)
                )
            source_df = source_df.join(
                history_df.groupBy(*join_keys).agg(
                    F.max(_batch_order()).alias("newest")
                ),
                join_keys,
                "left",
            )
            is_superseded = col("newest") > _batch_order()
        source_df = materialize(
            source_df.withColumn(ACTION, when(is_superseded, SUPERSEDED)),
            "offered",
            dense=True,
        )
        self._screened[part] = (
            source_df.filter(isnotnull(ACTION)) if part in FACTS else source_df
        )
        return source_df.filter(isnull(ACTION)).select(*df.columns)

    def _record_offers(self, merges: dict[str, StagedMerge]) -> None:
        """Append to the merge log before the facts are written; afterwards a restart could not tell what changed."""
        merge_actions = (
            (part, _with_merge_log_key(part, merge.judged))
            for part, merge in merges.items()
        )
        log_entries = (
            source_df.select(
                lit(part).alias("part"),
                *_MERGE_LOG_KEY,
                "batch_id",
                col(ACTION).alias("action"),
            )
            for part, source_df in (*self._screened.items(), *merge_actions)
        )
        log_df = reduce(DataFrame.unionByName, log_entries)
        get_merge_log(self.space).append(
            log_df.withColumn("execution_id", lit(self.execution_id))
        )
        if self.before_facts:
            self.before_facts(merges)

    def _record_verdicts(self, batches: DataFrame) -> None:
        """Log each batch's result, counting facts written by this attempt and the interrupted attempts it completes."""
        attempts = self.space.ledger.history(self.run_date).since_last_success(
            Stage.TRANSFORM
        )
        is_written = col("execution_id").isin(attempts) & col("action").isin(
            INSERT, UPDATE
        )
        written_df = (
            get_merge_log(self.space)
            .read()
            .filter(is_written)
            .select("part", *_MERGE_LOG_KEY, "batch_id")
            .distinct()
        )
        count_exprs = {
            f"{part}_written": count_if(col("part") == part) for part in FACTS
        }
        written_counts = written_df.groupBy("batch_id").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        batch_log = _get_batch_log(self.space)
        last_attempts = (
            batch_log.read().groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        )
        for batch_stats in (written_counts, last_attempts):
            batches = join_aggregate(batches, batch_stats, ["batch_id"], "left")
        run_columns = {
            "execution_id": lit(self.execution_id),
            "is_retry": lit(self.is_retry),
        }
        batch_log.append(
            batches.fillna(0, [*count_exprs, "attempt"]).withColumns(
                run_columns | {"attempt": col("attempt") + 1}
            )
        )
