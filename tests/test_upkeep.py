"""Tests for alias merges, row retraction, column promotion and star schema migration. All test data is synthetic."""

import csv
import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from nimbostar import schema
from nimbostar.plans.aliases import merge_aliases, publish_merges
from nimbostar.plans.promote import promote_column
from nimbostar.plans.transform import transform
from nimbostar.queries.publishing import session_database
from nimbostar.sources.tables import Table
from nimbostar.workspace import FACTS, StarSchema, Workspace
from tests.samples import DAY, deliver, feed_row, feed_table
from tests.support import file_mtimes, table, collect_sorted_tuples
from tests.test_stages import stop
from tests.test_streaming import interrupt_after


def stored_file_mtimes(space: Workspace) -> list[dict]:
    return [
        file_mtimes(stored_table.path)
        for stored_table in (*space.star, *space.warehouse)
    ]


def counts(space: Workspace, execution_id: str) -> dict[str, tuple]:
    rows = collect_sorted_tuples(
        space.ledger.row_counts()
        .filter(col("execution_id") == execution_id)
        .drop("execution_id")
    )
    return {table_name: tuple(row_counts) for table_name, *row_counts in rows}


def run_interrupted_after_commit(monkeypatch, job) -> None:
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "commit", interrupt_after(Table.commit))
        job()


def make_alias_group(space: Workspace, *names: str):
    return table(
        space.spark,
        "location_name string, group_name string",
        [(name, "one") for name in names],
    )


def seed_location_aliases(space: Workspace) -> None:
    """Load readings for three location names, with Alder and Birch sharing a timestamp."""
    rows = [
        feed_row(temp_c="1.0"),
        feed_row(location_name="Birch", temp_c="2.0"),
        feed_row(
            location_name="Cedar",
            temp_c="3.0",
            last_updated="2025-03-09 03:00",
            localtime_epoch="1741464000",
        ),
    ]
    transform(space, DAY, feed_table(space.spark, rows))


def test_alias_merges_are_published_to_warehouse_database(space, machine_in_new_york):
    seed_location_aliases(space)
    with session_database(space.spark) as database:
        for star_table in space.star:
            database.load(star_table.read(), star_table.name)
        merge_aliases(space, make_alias_group(space, "Alder", "Birch", "Cedar"))
        publish_merges(space, DAY, database)
        assert counts(space, "MRG_DW_ALL_20250309_001")["fact_weather_daily"] == (
            0,
            1,
            1,
        )
        for star_table in space.star:
            assert collect_sorted_tuples(
                database.read(star_table.name)
            ) == collect_sorted_tuples(star_table.read())


def collect_fact_rows(star: StarSchema) -> list[list[tuple]]:
    return [
        collect_sorted_tuples(
            star.with_natural_keys(getattr(star, fact_name).read().drop("loaded_at"))
        )
        for fact_name in FACTS
    ]


@pytest.mark.parametrize(
    "name", ["temp_c", "Humidity", "loaded_at", "site", "dew point", "a`b", ""]
)
def test_promote_column_rejects_existing_or_invalid_names(space, name):
    with pytest.raises(ValueError, match="plain name"):
        promote_column(space, DAY, name)
