"""Tests for late site deliveries, interruptions, retries and star schema repairs. The service, responses and malformed rows are synthetic."""

from datetime import datetime

import pytest

from nimbostar import schema
from nimbostar.plans import land as landing
from nimbostar.plans.aliases import merge_aliases, merged_locations
from nimbostar.plans.archive import get_archived_files, index_archive
from nimbostar.plans.daily import load_day
from nimbostar.plans.land import land, require_landed_tables
from nimbostar.plans.raw import RawTables
from nimbostar.plans.strict import get_batch_results, held_rows, transform_strictly
from nimbostar.plans.transform import StarLoad, transform
from nimbostar.sources.tables import Table
from tests.samples import DAY, deliver, feed_row, feed_table, write_text
from tests.support import file_mtimes, table, collect_sorted_tuples
from tests.test_stages import NEXT_DAY, facts, stop
from tests.test_streaming import interrupt_after


def test_second_landing_includes_untransformed_sites(space):
    for site, location_name in [("S1", "Alder"), ("S2", "Birch")]:
        deliver(space, site, [feed_row(location_name=location_name)])
        land(space, DAY, log_sites=True)
    load_day(space, DAY)
    assert facts(space.warehouse, "weather") == [("Alder",), ("Birch",)]


def test_restart_completes_interrupted_archiving_and_lands_replaced_file(
    space, monkeypatch
):
    deliver(space, "S1", [feed_row()])
    deliver(space, "S2", [feed_row(location_name="Birch", temp_c="1.0")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "archive", stop)
        land(space, DAY)
    transform(space, DAY)
    deliver(space, "S2", [feed_row(location_name="Birch", temp_c="2.0")])
    load_day(space, DAY)
    assert collect_sorted_tuples(
        require_landed_tables(space, DAY).location, "site"
    ) == [("S2",)]
    assert facts(space.warehouse, "weather", "temp_c") == [
        ("Alder", 1.0),
        ("Birch", 2.0),
    ]
    assert (
        not file_mtimes(space.folders.inbox)
        and len(file_mtimes(space.folders.archive)) == 2
    )


def test_site_runs_are_finalized_regardless_of_landing_failure_point(
    space, monkeypatch
):
    deliver(space, "S1", [feed_row(), feed_row()])
    for failure_point in ((RawTables, "write"), (landing._LandingAttempt, "finish")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*failure_point, stop)
            land(space, DAY, log_sites=True)
    assert land(space, DAY) is None and not file_mtimes(space.folders.inbox)
    site_runs_df = space.ledger.runs().filter("execution_id like '%S1%'")
    assert collect_sorted_tuples(site_runs_df, "status", "records_inserted") == [
        ("failed", 0),
        ("success", 2),
    ]


def test_reload_uses_index_without_listing_archive(space, monkeypatch):
    for day in (DAY, NEXT_DAY):
        deliver(space, "S1", [feed_row()], day)
        land(space, day)
    write_text(
        f"{space.folders.archive}/S2/feed_20250309.csv", "location_name\nAdded by hand"
    )
    assert [index_archive(space) for _ in range(2)] == [1, 0]
    assert {
        path.split("/")[-2] for path in get_archived_files(space, DAY).inputFiles()
    } == {f"day={DAY}"}

    def list_inbox_only(spark, folder, day, list_files=landing.feed.list_files):
        assert folder == space.folders.inbox
        return list_files(spark, folder, day)

    monkeypatch.setattr(landing.feed, "list_files", list_inbox_only)
    land(space, DAY, again=True)
    assert collect_sorted_tuples(
        require_landed_tables(space, DAY).location, "site", "location_name"
    ) == [("S1", "Alder"), ("S2", "Added by hand")]


def test_strict_mode_quarantines_batch_with_unclosed_quote(space):
    lines = [
        "execution_id,location_name,last_updated",
        'damaged,"Alder,{0}',
        "damaged,Birch,{0}",
        "whole,Cedar,{0}",
    ]
    write_text(
        f"{space.folders.inbox}/S1/feed_20250309.csv",
        "\n".join(lines).format("2025-03-09 02:30"),
    )
    load_day(space, DAY, strict=True)
    assert facts(space.warehouse, "weather") == [("Cedar",)]
    quarantined_rows = collect_sorted_tuples(
        held_rows(space), "execution_id", "row_id", "bad_columns"
    )
    assert quarantined_rows == [("damaged", 2, "quoting"), ("damaged", 3, None)]


def test_strict_mode_preserves_counts_when_interrupted_after_fact_write(
    space, monkeypatch
):
    feed_df = feed_table(space.spark, [feed_row(), feed_row(location_name="Birch")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StarLoad, "merge", interrupt_after(StarLoad.merge))
        transform_strictly(space, DAY, feed_df)
    transform_strictly(space, DAY, feed_df)
    assert collect_sorted_tuples(
        get_batch_results(space), "weather_written", "air_written"
    ) == [(2, 2)]


def test_merge_aliases_recovers_after_interruption(space, monkeypatch):
    noon = datetime(2025, 3, 9, 12)
    early = datetime(2025, 3, 10)
    late = datetime(2025, 3, 11)
    names = {1: "Zeta", 2: "Alder", 3: "ALDER", 0: "Birch"}
    location_rows = [
        {"location_sk": key, "location_id": name} for key, name in names.items()
    ]
    space.star.locations.replace(table(space.spark, schema.DIM_LOCATION, location_rows))
    air_rows = [(1, noon, early, 1.0), (2, noon, late, None), (3, noon, late, 3.0)]
    air_rows += [(3, early, late, 5.0), (0, noon, late, 4.0)]
    air_schema = "location_sk bigint, observation_time timestamp_ntz, loaded_at timestamp_ntz, pm2_5 double"
    space.star.air.replace(table(space.spark, air_schema, air_rows))
    alias_groups_df = table(
        space.spark,
        "location_name string, group_name string",
        [(names[key], "ALDER") for key in (1, 2, 3)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "commit", interrupt_after(Table.commit))
        merge_aliases(space, alias_groups_df)
    merge_aliases(space, alias_groups_df)
    expected = [("Birch", noon, 4.0), ("Zeta", noon, None), ("Zeta", early, 5.0)]
    assert facts(space.star, "air", "observation_time", "pm2_5") == expected
    assert collect_sorted_tuples(merged_locations(space).read()) == [
        (2, "Alder", 1, "Zeta"),
        (3, "ALDER", 1, "Zeta"),
    ]

    mtimes_before = [file_mtimes(star_table.path) for star_table in space.star]
    merge_aliases(space, alias_groups_df)
    assert [
        file_mtimes(star_table.path) for star_table in space.star
    ] == mtimes_before and space.star.locations.read().count() == 2
    transform(space, DAY, feed_table(space.spark, [feed_row(location_name="Cedar")]))
    assert collect_sorted_tuples(space.star.locations.read(), "location_sk") == [
        (0,),
        (1,),
        (4,),
    ]
