"""Roll back incorrect feed rows from the last load, leaving the star schema and warehouse as if they never arrived.

Deleting their facts is not enough. A withdrawn row may have overwritten an existing fact, or displaced another row
during deduplication, possibly one with a different observation time. The load is therefore replayed from its journal
for only the dimension members and facts a withdrawn row could have affected, and any differences are corrected.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, to_date

from nimbostar.functions.times import timestamp_ntz_lit, parse_time
from nimbostar.ledger import MaintenanceJob
from nimbostar.ledger.store import Outcome, RowCounts
from nimbostar.operators.key_set import KeySet
from nimbostar.operators.lookup import join_aggregate, lookup_required
from nimbostar.operators.merge import (
    ACTION,
    MergeRule,
    conditional_upsert,
    find_missing_rows,
)
from nimbostar.plans.aliases import resolve_aliases
from nimbostar.plans.journal import LoadJournal
from nimbostar.plans.publish import UnpublishedDays
from nimbostar.plans.raw import RawTables
from nimbostar.plans.staging import air_time, build_staging_table
from nimbostar.plans.star import StarRules, build_fact_rows, build_dimension_rows
from nimbostar.schema import FACT_KEY
from nimbostar.session import map_in_parallel
from nimbostar.sources.files import small_splits
from nimbostar.sources.scratch import materialize, scratch_scope
from nimbostar.sources.tables import StagedMerge, Table
from nimbostar.workspace import DIMENSIONS, FACTS, ROW_KEYS, Workspace

_WITHDRAWN_SCHEMA = (
    "load_id string, site string, row_id bigint, batch_id string, location_name string, raw_payload string, "
    "reason string, withdrawn_at timestamp_ntz"
)
_ROW_KEY = ["site", "arrival"]
_AUDIT_TIMESTAMP_COLUMNS = ("updated_at", "loaded_at")


def withdrawn_rows(space: Workspace) -> Table:
    """Return the table of withdrawn feed rows, each with its full payload, load id and withdrawal reason."""
    return Table(
        space.spark, f"{space.folders.quarantine}/withdrawn_rows", _WITHDRAWN_SCHEMA
    )


def withdraw(
    space: Workspace,
    run_date: date,
    row_ids: DataFrame,
    reason: str,
    rules: StarRules = StarRules(),
) -> Outcome:
    """Withdraw rows from the last load as a logged run. The load must be reversible and have used the same ``rules``.

    ``row_ids`` needs a ``row_id`` column; for a landed load, this is the line number and ``site`` is also required. Ids not
    in the load are ignored. Withdrawals are cumulative and idempotent. A fact may fall back to another source row or
    to its previous values, be deleted, or be inserted. Dimension members fall back in the same way, but are never
    deleted and keep their keys. Days with changed facts are republished to the warehouse.
    """

    def run_withdrawal(_: str) -> Outcome:
        journal = LoadJournal.of_last_load(space)
        unpublished_days = UnpublishedDays(space)
        with scratch_scope(space.spark), small_splits(space.spark):
            space.star.recover()
            raw = journal.raw()
            withdrawn_keys = _record_withdrawn_rows(journal, raw, row_ids, reason)
            replay = _LoadReplay(
                journal,
                raw,
                KeySet.of(withdrawn_keys),
                rules.promoting(space.star.promoted),
            )
            merges = map_in_parallel(space.spark, replay.correction, DIMENSIONS + FACTS)
            journal.remember(merges)
            unpublished_days.add({part: merges[part] for part in FACTS})
            for merge in merges.values():
                merge.apply()
            unpublished_days.publish()
        return Outcome(
            [*map(RowCounts.of, merges.values())], rejected=withdrawn_keys.count()
        )

    return space.ledger.run_once(
        MaintenanceJob.WITHDRAW, run_date, run_withdrawal, again=True
    )


def _record_withdrawn_rows(
    journal: LoadJournal, raw: RawTables, row_ids: DataFrame, reason: str
) -> DataFrame:
    """Record newly withdrawn rows and return the ``site`` and ``arrival`` of all rows withdrawn from this load."""
    table = withdrawn_rows(journal.space)
    now = timestamp_ntz_lit(journal.space.now())

    def read_withdrawn_keys() -> DataFrame:
        return (
            table.read()
            .filter(col("load_id") == journal.load_id)
            .select("site", "row_id")
            .toDF(*_ROW_KEY)
        )

    requested_keys = row_ids.selectExpr(
        "site" if "site" in row_ids.columns else "string(null)", "bigint(row_id)"
    ).toDF(*_ROW_KEY)
    matched_df = KeySet.of(
        join_aggregate(requested_keys, read_withdrawn_keys(), _ROW_KEY, "left_anti")
    ).within(raw.observation)
    new_df = matched_df.withColumnRenamed("arrival", "row_id")
    if not new_df.isEmpty():
        audit_df = new_df.withColumns(
            {
                "load_id": lit(journal.load_id),
                "reason": lit(reason),
                "withdrawn_at": now,
            }
        )
        table.append(audit_df.select(*table.schema.names))
    return read_withdrawn_keys()


@dataclass(frozen=True)
class _LoadReplay:
    """A replay of the load that excludes the ``withdrawn`` rows."""

    journal: LoadJournal
    raw: RawTables
    withdrawn: KeySet
    rules: StarRules

    def correction(self, part: str) -> StagedMerge:
        """Prepare the merge that reconciles the ``part`` table with the result of the replay."""
        space = self.journal.space
        member_column = "condition_code" if part == "conditions" else "location_name"
        table = getattr(space.star, part)
        rule = getattr(self.rules, part)
        raw_df = resolve_aliases(
            space, self.raw.of_part(part).filter(isnull("bad_columns"))
        )
        withdrawn_df = self.withdrawn.within(raw_df)

        def restage(candidates: DataFrame) -> DataFrame:
            return build_staging_table(
                part,
                self.withdrawn.outside(candidates),
                space.zone,
                space.star.promoted,
            )

        if part in DIMENSIONS:
            members = KeySet.of(withdrawn_df.select(member_column).dropna())
            affected_keys, days, target_df = (
                members.named(*rule.keys),
                None,
                table.read(),
            )
            source_df = build_dimension_rows(
                restage(members.within(raw_df)), self._keys(part), space.now()
            )
        else:
            affected_keys, candidates = self._facts_decided_by(
                part, withdrawn_df, raw_df
            )
            days = [
                day
                for (day,) in affected_keys.keys.select(to_date("observation_time"))
                .distinct()
                .collect()
            ]
            target_df = table.read_days(days)
            source_df = build_fact_rows(
                restage(candidates),
                space.calendar,
                space.now(),
                *map(self._keys, DIMENSIONS),
            )
        target_df = affected_keys.within(target_df)
        source_df = affected_keys.within(source_df)
        replayed_df = conditional_upsert(
            self.journal.as_before(part, target_df), source_df.to(table.schema), rule
        )
        replayed_df = materialize(replayed_df.drop(ACTION), "replayed")

        value_columns = tuple(
            name for name in table.schema.names if name not in ROW_KEYS[part]
        )
        sync_rule = MergeRule(
            ROW_KEYS[part],
            tuple(
                name for name in value_columns if name not in _AUDIT_TIMESTAMP_COLUMNS
            ),
            value_columns,
        )
        if part in DIMENSIONS:
            return table.prepare_merge(replayed_df, sync_rule)
        keys_to_delete = find_missing_rows(replayed_df, affected_keys.keys, FACT_KEY)
        return table.prepare_merge(
            replayed_df, sync_rule, days, keys_to_delete, among=affected_keys
        )

    def _facts_decided_by(
        self, part: str, withdrawn_df: DataFrame, raw_df: DataFrame
    ) -> tuple[KeySet, DataFrame]:
        """Return the keys of the facts ``withdrawn_df`` could have affected, and the raw rows needed to recompute them."""
        space = self.journal.space
        locations = self._keys("locations").withColumnRenamed(
            "location_id", "location_name"
        )
        time_col = (
            parse_time("last_updated") if part == "weather" else air_time(space.zone)
        ).alias("observation_time")

        def expand_dedup_groups(df: DataFrame) -> DataFrame:
            """Add air rows with the same location and batch: only one is kept, so a row can affect facts at other times."""
            return (
                KeySet.of(df.select("location_name", "batch_id").dropna()).within(
                    raw_df
                )
                if part == "air"
                else df
            )

        affected_df = (
            expand_dedup_groups(withdrawn_df)
            .select("location_name", time_col)
            .filter(space.calendar.holds("observation_time"))
        )
        fact_keys = KeySet.of(
            lookup_required(
                affected_df, locations, "location_name", "location_sk"
            ).select(*FACT_KEY)
        )
        natural_keys = KeySet.of(
            lookup_required(
                fact_keys.keys, locations, "location_sk", "location_name"
            ).drop("location_sk")
        )
        return fact_keys, expand_dedup_groups(
            natural_keys.within(raw_df.select("*", time_col)).drop("observation_time")
        )

    def _keys(self, part: str) -> DataFrame:
        (surrogate_key,), members = (
            ROW_KEYS[part],
            getattr(self.journal.space.star, part).read(),
        )
        return members.groupBy(*getattr(self.rules, part).keys).agg(
            F.min(surrogate_key).alias(surrogate_key)
        )
