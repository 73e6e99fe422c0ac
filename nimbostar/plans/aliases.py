"""Merge duplicate location members caused by renames in the star schema, and propagate the merges to the warehouse.

Merges are recorded permanently in ``merged_locations``: later loads resolve a removed name to its survivor, and removed
keys are never reused. Members are deleted only after their facts are reassigned, so an interrupted merge can be rerun.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    max_by,
    min_by,
    struct,
)

from nimbostar.ledger import MaintenanceJob
from nimbostar.ledger.store import Outcome, RowCounts
from nimbostar.operators.lookup import join_aggregate, lookup_optional, lookup_required
from nimbostar.operators.merge import MergeRule, find_missing_rows
from nimbostar.plans.journal import clear_last_load_marker
from nimbostar.plans.publish import discover, insert_missing
from nimbostar.schema import FACT_KEY
from nimbostar.session import run_in_parallel, map_in_parallel
from nimbostar.sources.jdbc import Change, Database, Removal
from nimbostar.sources.scratch import (
    materialize,
    new_scratch_path,
    save_with_metrics,
    scratch_scope,
)
from nimbostar.sources.staged_files import FILE
from nimbostar.sources.tables import Table
from nimbostar.workspace import FACTS, StarSchema, Workspace

_MERGES_SCHEMA = (
    "location_sk bigint, location_id string, survivor_sk bigint, survivor_id string"
)
_SURVIVOR_COLUMNS = ("survivor_sk", "survivor_id")
_SURVIVOR_MERGE_RULE = MergeRule(
    ("location_sk",), compare=_SURVIVOR_COLUMNS, update=_SURVIVOR_COLUMNS
)
_KEY_ONLY_MERGE_RULE = MergeRule(("location_sk",), compare=(), update=())


class Moves(NamedTuple):
    """The key reassignments and duplicate removals that location merges cause in one fact table."""

    involved: DataFrame
    """Maps each removed ``location_sk`` to its ``survivor_sk``, and each survivor to itself."""
    meetings: DataFrame
    """Per (``survivor_sk``, time) receiving facts: the retained fact's ``former_sk`` and the ``source_facts`` count."""
    moved: int
    removed: int

    @classmethod
    def of(cls, facts: DataFrame, merges: DataFrame) -> "Moves":
        """Compute the reassignments. When facts collide, keep the latest loaded, breaking ties by lowest key."""
        affected_keys = _get_affected_keys(merges)
        priority = struct("loaded_at", bitwise_not("location_sk"))
        resolutions = (
            lookup_required(facts, affected_keys, "location_sk", "survivor_sk")
            .groupBy("survivor_sk", "observation_time")
            .agg(
                max_by("location_sk", priority).alias("former_sk"),
                count("*").alias("source_facts"),
            )
            .filter("former_sk <> survivor_sk or source_facts > 1")
        )
        resolutions, metrics = save_with_metrics(
            resolutions,
            new_scratch_path(facts.sparkSession, "meetings"),
            moved=count_if(expr("former_sk <> survivor_sk")),
            removed=F.sum(col("source_facts") - 1),
        )
        return cls(
            affected_keys, resolutions, metrics["moved"], metrics["removed"] or 0
        )

    def changing(self, facts: DataFrame) -> DataFrame:
        """Return the facts that will be reassigned or removed as duplicates."""
        return (
            self._with_new_key(facts)
            .filter("not new_sk <=> location_sk")
            .drop("new_sk")
        )

    def applied(self, facts: DataFrame) -> DataFrame:
        retained = self._with_new_key(facts).dropna(subset="new_sk")
        return retained.withColumn("location_sk", col("new_sk")).drop("new_sk")

    def counts(self, table_name: str) -> RowCounts:
        return RowCounts(
            table_name, inserted=0, updated=self.moved, removed=self.removed
        )

    def _with_new_key(self, facts: DataFrame) -> DataFrame:
        joined = lookup_optional(facts, self.involved, "location_sk", "survivor_sk")
        joined = joined.join(self.meetings, ["survivor_sk", "observation_time"], "left")
        new_sk = "case when former_sk is null then location_sk when former_sk = location_sk then survivor_sk end"
        return joined.select(*facts.columns, expr(new_sk).alias("new_sk"))


def _get_affected_keys(merges: DataFrame) -> DataFrame:
    keys = explode(array("location_sk", "survivor_sk")).alias("location_sk")
    return merges.select(keys, "survivor_sk").distinct()


def merged_locations(space: Workspace) -> Table:
    """Return the table mapping each removed name and key to its current survivor, even after chained merges."""
    return Table(space.spark, f"{space.folders.star}/merged_locations", _MERGES_SCHEMA)


def resolve_aliases(space: Workspace, df: DataFrame) -> DataFrame:
    """Feed rows in which a ``location_name`` that was merged away, if they have one, is replaced by its survivor's."""
    if (
        "location_name" not in df.columns
        or not (merge_log := merged_locations(space)).is_stored()
    ):
        return df
    aliases = (
        merge_log.read()
        .groupBy(col("location_id").alias("location_name"))
        .agg(F.min("survivor_id").alias("_survivor"))
    )
    joined = lookup_optional(df, aliases, "location_name", "_survivor")
    return joined.withColumn(
        "location_name", coalesce("_survivor", "location_name")
    ).drop("_survivor")


def merge_aliases(space: Workspace, alias_groups: DataFrame) -> dict[str, Moves]:
    """Fold the members of each group of names (``location_name``, ``group_name``) into the one with the lowest key.

    Their facts move to that survivor; only the files that hold such a fact, or one that gives way, are rewritten.
    """
    star = space.star
    merge_log = merged_locations(space)
    star.recover()
    merge_log.recover()
    members = star.locations.read().join(
        alias_groups, col("location_id") == col("location_name")
    )
    survivors = members.groupBy("group_name").agg(
        F.min("location_sk").alias("survivor_sk"),
        min_by("location_id", "location_sk").alias("survivor_id"),
    )
    removed = join_aggregate(members, survivors, ["group_name"]).filter(
        "location_sk <> survivor_sk"
    )
    if not (
        removed := materialize(removed.select(*merge_log.schema.names), "removed")
    ).isEmpty():
        prior_merges = merge_log.read().selectExpr(
            "location_sk", "location_id", "survivor_sk as went_to"
        )
        remapped = prior_merges.join(
            removed.selectExpr("location_sk as went_to", *_SURVIVOR_COLUMNS), "went_to"
        ).drop("went_to")
        clear_last_load_marker(space)
        merge_log.merge(
            removed.unionByName(find_missing_rows(removed, remapped, ["location_sk"])),
            _SURVIVOR_MERGE_RULE,
        )
    moves = map_in_parallel(
        space.spark,
        lambda fact_attr: _reassign_facts(getattr(star, fact_attr), merge_log.read()),
        FACTS,
    )
    star.locations.merge(
        star.locations.empty(), _KEY_ONLY_MERGE_RULE, removals=merge_log.read()
    )
    return moves


def _reassign_facts(table: Table, merges: DataFrame) -> Moves:
    staged = table.stage()
    facts = table.read(with_file=True)
    moves = Moves.of(facts, merges)
    if moves.moved or moves.removed:
        files = [
            file for (file,) in moves.changing(facts).select(FILE).distinct().collect()
        ]
        staged.rewrite(files, moves.applied(table.read_files(files)))
        table.commit(staged)
    return moves


def publish_merges(
    space: Workspace, run_date: date, database: Database | None = None
) -> Outcome:
    """Propagate all recorded merges to the warehouse as a logged, idempotent run.

    Missing members are inserted first so that every survivor exists. Warehouse facts are then reassigned by the same
    rule as in the star schema, without republishing any day. Removed members are deleted last. With a ``database``,
    all changes are applied in one transaction.
    """

    def run_job(_: str) -> Outcome:
        with scratch_scope(space.spark):
            (merge_log := merged_locations(space)).recover()
            propagate = (
                partial(_propagate_to_database, database)
                if database
                else _propagate_to_tables
            )
            return Outcome(propagate(space, merge_log.read()), rejected=0)

    return space.ledger.run_once(
        MaintenanceJob.PUBLISH_MERGES, run_date, run_job, again=True
    )


def _find_missing_survivors(
    star: StarSchema, published: DataFrame, merges: DataFrame
) -> DataFrame:
    star_members, published_members = (
        find_missing_rows(merges, df, ["location_sk"])
        for df in (star.locations.read(), published)
    )
    return find_missing_rows(published_members, star_members, ["location_id"])


def _propagate_to_tables(space: Workspace, merges: DataFrame) -> list[RowCounts]:
    star, warehouse = discover(space)
    locations = warehouse.locations
    conditions = warehouse.conditions
    if inserted_count := (
        missing_survivors := _find_missing_survivors(star, locations.read(), merges)
    ).count():
        locations.append(missing_survivors)
    condition_counts = RowCounts(
        conditions.name,
        insert_missing(conditions, star.conditions.read(), "condition_id"),
    )
    fact_tables = [getattr(warehouse, fact_attr) for fact_attr in FACTS]
    moves = run_in_parallel(
        space.spark, *(partial(_reassign_facts, table, merges) for table in fact_tables)
    )
    removed_count = locations.merge(
        locations.empty(), _KEY_ONLY_MERGE_RULE, removals=merges
    ).removed
    fact_counts = (
        table_moves.counts(table.name) for table, table_moves in zip(fact_tables, moves)
    )
    return [
        RowCounts(locations.name, inserted_count, removed=removed_count),
        condition_counts,
        *fact_counts,
    ]


def _propagate_to_database(
    database: Database, space: Workspace, merges: DataFrame
) -> list[RowCounts]:
    space.star.recover()
    star = space.star.as_stored()
    published = materialize(
        database.read(star.locations.name, "location_sk"), "published"
    )
    keys_to_remove = published.join(merges, "location_sk", "left_semi").select(
        "location_sk"
    )
    changes = [
        Change(star.locations.name, _find_missing_survivors(star, published, merges)),
        database.insert_missing(
            star.conditions.name, star.conditions.read(), "condition_id"
        ),
    ]
    fact_counts = []
    for table_name in (getattr(star, fact_attr).name for fact_attr in FACTS):
        facts = database.read(table_name, "location_sk").join(
            _get_affected_keys(merges), "location_sk", "left_semi"
        )
        moves = Moves.of(facts := materialize(facts, "facts"), merges)
        affected_facts = moves.changing(facts)
        changes += [
            Removal(table_name, affected_facts.select(*FACT_KEY)),
            Change(table_name, moves.applied(affected_facts)),
        ]
        fact_counts.append(moves.counts(table_name))
    inserted_count, condition_count, *_, removed_count = database.apply(
        *changes, Removal(star.locations.name, keys_to_remove)
    )
    return [
        RowCounts(star.locations.name, inserted_count, removed=removed_count),
        RowCounts(star.conditions.name, condition_count),
        *fact_counts,
    ]
