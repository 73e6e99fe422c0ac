"""Test the land, transform and publish stages individually and end to end, including failures. Invalid values are synthetic."""

import dataclasses
import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from nimbostar import schema
from nimbostar.plans.daily import load_day
from nimbostar.plans.land import land, require_landed_tables
from nimbostar.plans.raw import RawTables, with_bad_columns
from nimbostar.plans.star import StarRules
from nimbostar.plans.strict import (
    get_batch_results,
    held_rows,
    retry_batches,
    transform_strictly,
)
from nimbostar.plans.transform import INVALID_ROWS, StarLoad, transform
from nimbostar.sources.tables import Table
from nimbostar.workspace import StarSchema, Workspace
from tests.samples import DAY, deliver, feed_row, feed_table, write_text
from tests.support import file_mtimes, table, collect_sorted_tuples

NEXT_DAY = DAY + timedelta(days=1)


def facts(star: StarSchema, table_name: str, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(
        star.with_natural_keys(getattr(star, table_name).read()),
        "location_id",
        *columns,
    )


def read_quarantine(space: Workspace, kind: str):
    return space.spark.read.parquet(f"{space.folders.quarantine}/{kind}")


def attempts(space: Workspace) -> list[tuple]:
    return collect_sorted_tuples(space.ledger.runs(), "execution_id", "status")


def stop(*_):
    raise InterruptedError("stopped")


def test_row_validation_rules(spark):
    cases = [
        ({}, None),
        (
            {"temp_c": "n/a", "last_updated": "19:30", "wind_degree": "NE", "lat": "x"},
            None,
        ),
        (
            {
                "humidity": " -32768\t",
                "co": " ",
                "cloud": None,
                "pm10": "+.5",
                "last_updated": None,
            },
            None,
        ),
        ({"location_name": " \t"}, "location_name"),
        (
            {"location_name": None, "humidity": "32768", "aqi_us": "1.0"},
            "aqi_us,humidity,location_name",
        ),
        ({"wind_degree": "2147483648", "so2": "5."}, "so2,wind_degree"),
        ({"last_updated": "2025-02-30 10:00"}, "last_updated"),
        ({"humidity": None, "cloud": "70;20"}, "cloud"),
    ]
    validated_df = with_bad_columns(
        feed_table(spark, [feed_row(**overrides) for overrides, _ in cases])
    )
    assert [
        actual
        for _, actual in collect_sorted_tuples(validated_df, "row_id", "bad_columns")
    ] == [expected for _, expected in cases]


def test_landing_by_site_writes_raw_tables_logs_runs_and_archives_files(space):
    deliver(
        space,
        "S1",
        [feed_row(lat="north", is_day=None), feed_row(localtime_epoch="soon", uv=" ")],
    )
    deliver(space, "S2", [])
    next_day_file = deliver(space, "S1", [feed_row()], NEXT_DAY)
    existing_archive_file = write_text(
        f"{space.folders.archive}/S1/feed_20250309.csv", "older"
    )

    assert land(space, DAY, log_sites=True).written == 4 * 2
    raw_tables = require_landed_tables(space, DAY)
    assert [df.count() for df in raw_tables] == [2] * 4
    assert collect_sorted_tuples(raw_tables.location, "lat", "localtime_epoch") == [
        (None, "1741462260"),
        ("10.5000", None),
    ]
    payloads = [
        json.loads(row.raw_payload)
        for row in raw_tables.air.orderBy("arrival").collect()
    ]
    assert (
        payloads[0]["lat"] == "north"
        and "is_day" not in payloads[0]
        and "uv" not in payloads[1]
    )
    assert {payload["load_execution_id"] for payload in payloads} == {
        "LOD_STG_ALL_20250309_001"
    }
    assert collect_sorted_tuples(
        space.ledger.runs(), "execution_id", "status", "records_inserted"
    ) == [
        ("LOD_STG_ALL_20250309_001", "success", 8),
        ("LOD_STG_S1_20250309_001", "success", 2),
        ("LOD_STG_S2_20250309_001", "success", 0),
    ]
    assert list(file_mtimes(space.folders.inbox)) == [str(next_day_file)]
    assert existing_archive_file.read_text().startswith("execution_id")

    mtimes_before = file_mtimes(Path(space.folders.raw).parent)
    assert land(space, DAY, log_sites=True) is None
    assert file_mtimes(Path(space.folders.raw).parent) == mtimes_before

    assert land(space, NEXT_DAY, log_sites=True).written == 4
    assert [df.count() for df in require_landed_tables(space, NEXT_DAY)] == [1] * 4


def test_day_without_files_fails_and_skips_downstream_stages(space):
    with pytest.raises(FileNotFoundError):
        land(space, DAY, log_sites=True)
    with pytest.raises(FileNotFoundError):
        load_day(space, DAY)
    assert attempts(space) == [
        ("LOD_STG_ALL_20250309_001", "failed"),
        ("LOD_STG_ALL_20250309_002", "failed"),
    ]


def test_transform_rejects_raw_rows_from_another_day(space):
    deliver(space, "S1", [feed_row()])
    land(space, DAY)
    with pytest.raises(ValueError, match="land that day first"):
        transform(space, NEXT_DAY)


def test_merge_rules_over_successive_loads(space):
    def run_load(rows, rules=StarRules()):
        result = StarLoad(
            space, RawTables.of_feed(feed_table(space.spark, rows)), "test", rules
        ).run()
        return {
            table_name: (merge.inserted, merge.updated)
            for table_name, merge in result.merges.items()
        }

    run_load(
        [
            feed_row(location_name="Birch", pm2_5="7.0", condition_code=None),
            feed_row(
                temp_c="5.0",
                last_updated="2025-03-09 02:30:00",
                execution_id="EXT_S1_20250309_1000",
            ),
            feed_row(temp_c="4.0", execution_id="EXT_S1_20250309_999"),
            feed_row(location_name="Cedar", last_updated="bad", localtime_epoch=None),
            feed_row(location_name="Dogwood", humidity="wet"),
        ]
    )
    assert facts(space.star, "weather", "condition_id", "temp_c") == [
        ("Alder", "100", 5.0),
        ("Birch", None, 1.0),
    ]
    assert facts(space.star, "air", "pm2_5") == [("Alder", 2.0), ("Birch", 7.0)]
    assert collect_sorted_tuples(
        read_quarantine(space, INVALID_ROWS), "location_name", "bad_columns"
    ) == [("Dogwood", "humidity")]
    assert collect_sorted_tuples(
        read_quarantine(space, "weather_outside_calendar"), "observation_time"
    ) == [(datetime(1900, 1, 1),)]
    assert collect_sorted_tuples(
        read_quarantine(space, "air_outside_calendar"), "observation_time"
    ) == [(datetime(1970, 1, 1, 7),)]

    corrections = [
        feed_row(temp_c="5.0", humidity="11", pm10="9.0", country="Elsewhere"),
        feed_row(
            location_name="Birch", temp_c="6.0", humidity="11", pm2_5="8.0", pm10="9.0"
        ),
        feed_row(location_name="Acacia"),
    ]
    assert run_load(corrections) == {
        "locations": (1, 1),
        "conditions": (0, 0),
        "weather": (1, 1),
        "air": (1, 1),
    }
    assert collect_sorted_tuples(
        space.star.locations.read(), "location_sk", "location_id", "country"
    ) == [
        (key, name, "Utopia")
        for key, name in enumerate(["Alder", "Birch", "Cedar", "Acacia"], 1)
    ]
    assert facts(space.star, "weather", "humidity_pct")[1:] == [
        ("Alder", 70),
        ("Birch", 11),
    ]
    assert facts(space.star, "air", "pm2_5", "pm10")[1:] == [
        ("Alder", 2.0, 2.0),
        ("Birch", 8.0, 2.0),
    ]

    mtimes_before = [file_mtimes(star_table.path) for star_table in space.star]
    assert set(run_load(corrections).values()) == {(0, 0)}
    assert [file_mtimes(star_table.path) for star_table in space.star] == mtimes_before

    compare_all_rules = StarRules(
        weather=dataclasses.replace(
            StarRules().weather, compare=schema.WEATHER_READINGS
        )
    )
    assert run_load(corrections, compare_all_rules)["weather"] == (0, 1)


def test_empty_feed_loads_no_rows(space):
    deliver(space, "S1", [])
    load_day(space, DAY)
    assert [
        star_table.read().count() for star_table in (*space.star, *space.warehouse)
    ] == [0] * 8
    assert {status for _, status in attempts(space)} == {"success"}


def test_strict_mode_quarantines_entire_invalid_batch_for_retry(space):
    rows = [
        feed_row(execution_id="good"),
        feed_row(execution_id=" bad ", location_name="Birch"),
        feed_row(execution_id="bad", location_name="Cedar", cloud="grey"),
        feed_row(execution_id=None, location_name="Dogwood"),
    ]
    assert transform_strictly(space, DAY, feed_table(space.spark, rows)).rejected == 2
    assert collect_sorted_tuples(space.star.locations.read(), "location_id") == [
        ("Alder",),
        ("Dogwood",),
    ]
    assert collect_sorted_tuples(
        get_batch_results(space),
        "batch_id",
        "weather_written",
        "air_written",
        "error_message",
    ) == [
        (None, 1, 0, None),
        ("bad", 0, 0, "row 3 has a bad cloud"),
        ("good", 1, 1, None),
    ]
    repaired_df = held_rows(space).withColumn("cloud", lit("50"))
    assert retry_batches(space, DAY, repaired_df).rejected == 0
    assert space.star.weather.read().count() == 4


def test_interrupted_load_resumes_and_rerun_writes_nothing(space):
    deliver(space, "S1", [feed_row(temp_c="1.0"), feed_row(location_name="Birch")])
    deliver(space, "S2", [feed_row(temp_c="2.0"), feed_row(temp_c="3.0")])
    with pytest.raises(InterruptedError):
        load_day(space, DAY, before_facts=stop)
    location_keys = collect_sorted_tuples(
        space.star.locations.read(), "location_id", "location_sk"
    )
    assert location_keys == [("Alder", 1), ("Birch", 2)]
    assert (
        space.star.weather.read().isEmpty()
        and space.warehouse.locations.read().isEmpty()
    )

    load_day(space, DAY)
    assert (
        collect_sorted_tuples(
            space.warehouse.locations.read(), "location_id", "location_sk"
        )
        == location_keys
    )
    assert facts(space.warehouse, "weather", "temp_c") == [
        ("Alder", 3.0),
        ("Birch", 1.0),
    ]
    assert attempts(space) == [
        ("LOD_DW_ALL_20250309_001", "success"),
        ("LOD_STG_ALL_20250309_001", "success"),
        ("TRF_STG_ALL_20250309_001", "failed"),
        ("TRF_STG_ALL_20250309_002", "success"),
    ]
    mtimes_before = file_mtimes(Path(space.folders.star).parent)
    load_day(space, DAY)
    assert file_mtimes(Path(space.folders.star).parent) == mtimes_before


def test_interrupted_load_completes_after_another_day_is_landed(space):
    deliver(space, "S1", [feed_row()])
    deliver(space, "S2", [feed_row(location_name="Birch", temp_c="1.0")])
    deliver(space, "S1", [feed_row(location_name="Cedar")], NEXT_DAY)
    land(space, DAY)
    land(space, NEXT_DAY)
    deliver(space, "S2", [feed_row(location_name="Birch", temp_c="2.0")])
    load_day(space, DAY)
    assert facts(space.warehouse, "weather", "temp_c") == [
        ("Alder", 1.0),
        ("Birch", 2.0),
    ]
    assert not file_mtimes(space.folders.inbox)
