"""Transform stage: load the raw tables through staging into the star schema.

All merges write their files next to the target tables before any are moved into place, so readers can see a partial
load only during those moves. Dimensions are committed before the facts that reference them. Every step is
idempotent, so an interrupted load can be completed by rerunning it.
"""

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from nimbostar.ledger import Stage
from nimbostar.ledger.store import Outcome, RowCounts
from nimbostar.plans.aliases import merged_locations, resolve_aliases
from nimbostar.plans.journal import LoadJournal, clear_last_load_marker
from nimbostar.plans.land import require_landed_tables
from nimbostar.plans.raw import RawTables
from nimbostar.plans.staging import build_staging_table
from nimbostar.plans.star import (
    StarRules,
    build_fact_rows,
    build_dimension_rows,
    build_member_keys,
)
from nimbostar.session import run_in_parallel, map_in_parallel
from nimbostar.sources.files import small_splits
from nimbostar.sources.scratch import save, save_with_metrics, scratch_scope
from nimbostar.sources.tables import Days, StagedMerge, parse_days
from nimbostar.workspace import DIMENSIONS, FACTS, Workspace

INVALID_ROWS = "unsound_rows"

# The source staging table for each table in the star schema.
STAGING_TABLES = {
    "locations": "stg_location",
    "conditions": "stg_weather_condition",
    "weather": "stg_weather_observation",
    "air": "stg_air_quality",
}

# Called after the dimensions are written, with the fact merges that are computed but not yet applied.
BeforeFactsHook = Callable[[dict[str, StagedMerge]], None]

# Takes a table name, its keyed source rows and their date partitions, and returns the rows to merge.
StagingFilter = Callable[[str, DataFrame, Days], DataFrame]


class StagedTable(NamedTuple):
    """A staging table with its row count and, for facts, its out-of-calendar row count and date partitions."""

    rows: DataFrame
    size: int
    outside_calendar: int
    days: Days


@dataclass(frozen=True)
class LoadOutcome(Outcome):
    merges: dict[str, StagedMerge]


@dataclass(frozen=True)
class StarLoad:
    """A single load of raw rows into the star schema. ``load_id`` identifies its quarantined rows.

    A *part* is the name of a table in the star schema: locations, conditions, weather or air.
    """

    space: Workspace
    raw: RawTables
    load_id: str
    rules: StarRules = StarRules()
    screen: StagingFilter | None = None
    journal: LoadJournal | None = None
    with_kept: bool = False
    """Whether the merges also report source rows that leave the target unchanged."""

    def run(
        self,
        parts: Sequence[str] = DIMENSIONS + FACTS,
        before_facts: BeforeFactsHook | None = None,
    ) -> LoadOutcome:
        """Quarantine the invalid rows and merge the valid ones."""
        outcome, invalid_count = run_in_parallel(
            self.space.spark, partial(self.merge, parts, before_facts), self.quarantine
        )
        return dataclasses.replace(outcome, rejected=invalid_count)

    def merge(
        self, parts: Sequence[str], before_facts: BeforeFactsHook | None = None
    ) -> LoadOutcome:
        """Overwrite and merge the staging tables for ``parts``, which must include each fact's dimensions."""
        spark, star = self.space.spark, self.space.star
        rules = self.rules.promoting(star.promoted)
        retired_locations = merged_locations(self.space)
        star.recover()
        clear_last_load_marker(self.space)
        dimension_keys: dict[str, DataFrame] = {}

        def stage_and_assign_keys(part: str) -> StagedTable:
            staged_table = self.stage(part)
            if part in DIMENSIONS:
                retired_df = (
                    retired_locations.read()
                    if part == "locations" and retired_locations.is_stored()
                    else None
                )
                (natural_key,) = getattr(rules, part).keys
                dimension_keys[part] = build_member_keys(
                    staged_table.rows,
                    getattr(star, part).read(),
                    natural_key,
                    retired_df,
                )
            elif staged_table.outside_calendar:
                dropped_df = staged_table.rows.filter(
                    ~self.space.calendar.holds("observation_time")
                ).drop("recency")
                save(
                    dropped_df,
                    self.space.quarantine(f"{part}_outside_calendar", self.load_id),
                    dense=True,
                )
            return staged_table

        def prepare_merge(part: str) -> StagedMerge:
            staged_df = staged_tables[part].rows
            days = staged_tables[part].days
            if part in DIMENSIONS:
                source_df = build_dimension_rows(
                    staged_df, dimension_keys[part], self.space.now()
                )
            else:
                source_df = build_fact_rows(
                    staged_df, self.space.calendar, self.space.now(), **dimension_keys
                )
            if self.screen:
                source_df = self.screen(part, source_df, days)
            return getattr(star, part).prepare_merge(
                source_df, getattr(rules, part), days, with_kept=self.with_kept
            )

        with small_splits(spark):
            staged_tables = map_in_parallel(spark, stage_and_assign_keys, parts)
            merges = map_in_parallel(spark, prepare_merge, parts)
        fact_merges = {part: merge for part, merge in merges.items() if part in FACTS}
        if self.journal:
            self.journal.remember(merges)
        run_in_parallel(
            spark,
            *(merge.apply for part, merge in merges.items() if part in DIMENSIONS),
        )
        if before_facts:
            before_facts(fact_merges)
        run_in_parallel(spark, *(merge.apply for merge in fact_merges.values()))

        staging_counts = [
            RowCounts(STAGING_TABLES[part], staged_tables[part].size) for part in parts
        ]
        return LoadOutcome(
            [*staging_counts, *map(RowCounts.of, merges.values())],
            rejected=0,
            merges=merges,
        )

    def quarantine(self) -> int:
        """Quarantine the invalid rows with their rejection reasons and return the row count."""
        path = self.space.quarantine(INVALID_ROWS, self.load_id)
        return save_with_metrics(self.raw.unsound(), path, dense=True, size=count("*"))[
            1
        ]["size"]

    def stage(self, part: str) -> StagedTable:
        """Overwrite the staging table for ``part`` and return it as read back from storage."""
        star = self.space.star
        raw_df = resolve_aliases(self.space, self.raw.of_part(part))
        is_loadable = (
            self.space.calendar.holds("observation_time")
            if part in FACTS
            else lit(True)
        )
        staged_df, metrics = save_with_metrics(
            build_staging_table(part, raw_df, self.space.zone, star.promoted),
            f"{self.space.folders.staging}/{STAGING_TABLES[part]}",
            dense=True,
            size=count("*"),
            outside=count_if(~is_loadable),
            days=getattr(star, part).days_among(is_loadable),
        )
        return StagedTable(
            staged_df, metrics["size"], metrics["outside"], parse_days(metrics["days"])
        )


def transform(
    space: Workspace,
    run_date: date,
    feed: DataFrame | None = None,
    rules: StarRules = StarRules(),
    before_facts: BeforeFactsHook | None = None,
    again: bool = False,
    reversible: bool = False,
) -> LoadOutcome | None:
    """Load the day's latest landed rows into the star schema as one logged run; return None if already loaded.

    If given, ``feed`` is loaded instead of the raw tables and must have a ``row_id`` column. A ``reversible`` load
    writes a journal, which allows rows to be withdrawn until the star schema is next modified.
    """

    def run_load(execution_id: str) -> LoadOutcome:
        with scratch_scope(space.spark):
            attempts = (
                space.ledger.history(run_date).since_last_success(Stage.TRANSFORM)
                if reversible
                else None
            )
            journal = attempts and LoadJournal(space, attempts[-1])
            if feed is None:
                raw = require_landed_tables(space, run_date)
            else:
                raw = journal.keep_feed(feed) if journal else RawTables.of_feed(feed)
            outcome = StarLoad(space, raw, execution_id, rules, journal=journal).run(
                before_facts=before_facts
            )
            if journal:
                journal.finish(raw if feed is None else None)
            return outcome

    return space.ledger.run_once(
        Stage.TRANSFORM,
        run_date,
        run_load,
        again,
        after=Stage.LAND if feed is None else None,
    )
