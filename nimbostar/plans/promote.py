"""Promote a new feed column to a weather measure in the star schema and warehouse, and backfill its history.

The column is added to both table schemas without a rewrite, and every later load stages, merges and publishes it like
the other measures. A change in this column alone does not trigger an update.

The backfill traces each stored fact to its archived source line. The fact's ``loaded_at`` falls within the transform of
one landing, the file index lists that landing's files, and the source line is the latest one in them that matches the
fact's key, batch and compare columns. The warehouse is traced separately, since it may hold an older version of a fact.
"""

import re
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, struct

from nimbostar.functions.cells import guarded_decimal
from nimbostar.functions.times import parse_time
from nimbostar.ledger import Stage, MaintenanceJob
from nimbostar.ledger.store import Outcome, RowCounts
from nimbostar.operators.latest import get_latest_per_key
from nimbostar.operators.lookup import lookup_required
from nimbostar.operators.merge import MergeRule
from nimbostar.plans.aliases import resolve_aliases
from nimbostar.plans.archive import get_archived_files, get_file_index
from nimbostar.plans.journal import clear_last_load_marker
from nimbostar.plans.raw import split_invalid_rows
from nimbostar.plans.staging import RESERVED_NAMES
from nimbostar.schema import FACT_KEY
from nimbostar.session import run_in_parallel
from nimbostar.sources import feed
from nimbostar.sources.scratch import materialize, scratch_scope
from nimbostar.sources.tables import Table
from nimbostar.workspace import Workspace

_COMPARE_COLUMNS = ("temp_c", "pressure_mb", "wind_kph")


def promote_column(space: Workspace, run_date: date, name: str) -> Outcome:
    """Add the measure ``name`` and backfill it from the archive, as a logged run. This is idempotent.

    The value is null if the source field is not a valid decimal or the fact has no archived source line.
    Only files containing backfilled facts are rewritten, and no other column changes.
    """
    is_available = name.lower() not in (
        *RESERVED_NAMES,
        *map(str.lower, space.star.weather.schema.names),
    )
    if name not in space.star.promoted and not (
        is_available and re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name)
    ):
        raise ValueError(f"{name!r} is not a plain name for a new reading")

    def run_promotion(_: str) -> Outcome:
        with scratch_scope(space.spark):
            clear_last_load_marker(space)
            # Alter the warehouse first, because publishing rejects a column that exists only in the star schema.
            for layer in (space.warehouse, space.star):
                layer.recover()
                layer.add_columns("weather", {name: "double"})
            candidates = materialize(
                _get_candidate_values(space, name), "offered-values"
            )
            targets = {
                "star": space.star.weather,
                "warehouse": space.warehouse.weather.as_stored(),
            }
            counts = run_in_parallel(
                space.spark,
                *(
                    partial(_backfill_column, table, candidates, name)
                    for table in targets.values()
                ),
            )
        table_names = (f"{layer}/{table.name}" for layer, table in targets.items())
        return Outcome(
            [
                RowCounts(table, inserted=0, updated=count)
                for table, count in zip(table_names, counts)
            ],
            rejected=0,
        )

    return space.ledger.run_once(
        MaintenanceJob.PROMOTE, run_date, run_promotion, again=True
    )


def _get_load_intervals(space: Workspace) -> DataFrame:
    """Return each ``file_path`` per ``load_id``, with the load's transform interval as ``since`` and ``until``."""
    transform_runs = space.ledger.runs().filter(
        col("execution_id").startswith(Stage.TRANSFORM.prefix)
    )
    intervals = transform_runs.groupBy(col("consumed").alias("load_id")).agg(
        F.min("start_time").alias("since"), F.max("end_time").alias("until")
    )
    files = get_file_index(space).read().join(intervals, "load_id")
    return materialize(
        files.select(
            feed.to_captured_path("path").alias("file_path"), *intervals.columns
        ),
        "load-times",
    )


def _get_candidate_values(space: Workspace, name: str) -> DataFrame:
    """Return the ``value`` from the latest archived line for each fact key, ``version`` and load."""
    records = feed.read_records(get_archived_files(space))
    valid_df = split_invalid_rows(
        feed.align_by_name(records).filter(isnull("unclosed_text"))
    ).passed
    compare_columns = (
        guarded_decimal(column).alias(column) for column in _COMPARE_COLUMNS
    )
    lines = resolve_aliases(space, valid_df).select(
        "file_path",
        "line_no",
        col("location_name").alias("location_id"),
        parse_time("last_updated").alias("observation_time"),
        struct(col("execution_id").alias("batch_id"), *compare_columns).alias(
            "version"
        ),
        guarded_decimal(records.cell(name)).alias("value"),
    )
    keyed_df = lookup_required(
        lines, space.star.locations.read(), "location_id", "location_sk"
    ).drop("location_id")
    with_intervals_df = keyed_df.join(_get_load_intervals(space), "file_path")
    return get_latest_per_key(
        with_intervals_df, [*FACT_KEY, "version", "load_id"], ["file_path", "line_no"]
    )


def _backfill_column(table: Table, lines: DataFrame, name: str) -> int:
    """Backfill nulls in column ``name``. If several loads match a fact, use the earliest, as the rest were no-ops."""
    version = struct("batch_id", *_COMPARE_COLUMNS).alias("version")
    facts = (
        table.read()
        .filter(isnull(name))
        .select(*FACT_KEY, version, "observation_date", "loaded_at")
    )
    updates = (
        facts.join(lines, [*FACT_KEY, "version"])
        .filter("loaded_at between since and coalesce(until, loaded_at)")
        .groupBy(*FACT_KEY, "observation_date")
        .agg(min_by("value", struct("since", "load_id")).alias(name))
        .dropna(subset=name)
    )
    return table.merge(
        materialize(updates, "values"),
        MergeRule(FACT_KEY, compare=(name,), update=(name,)),
    ).updated
