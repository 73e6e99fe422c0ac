"""Test that streaming results are unaffected by interruptions, batch replays and out-of-order data."""

import os
import random
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from nimbostar.plans.transform import StarLoad
from nimbostar.sources.feed import register_hidden_folders
from nimbostar.sources.tables import Table
from nimbostar.streaming import run_available_now, loads, views
from nimbostar.workspace import Workspace
from tests.samples import DAY, deliver, feed_row, feed_table
from tests.support import file_mtimes, table, collect_sorted_tuples


def run_job_per_batch(
    space: Workspace, job: Callable, batches: Iterable[DataFrame]
) -> None:
    """Append each batch to the source directory and restart the streaming job to process it."""
    source_path = f"{space.folders.streams}/arrivals"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(source_path)
        run_available_now(
            space.spark,
            job(space.spark.readStream.schema(batch_df.schema).parquet(source_path)),
        )


def interrupt_after(func: Callable) -> Callable:
    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise InterruptedError("stopped before the batch was committed")

    return wrapper


def test_files_are_ingested_exactly_once_on_batch_replay(space, monkeypatch):
    deliver(space, "S1", [feed_row(), feed_row()])
    deliver(space, "S2", [])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loads, "save", interrupt_after(loads.save))
        loads.ingest_files(space)
    assert loads.ingested_rows_table(space).read().count() == 2

    deliver(space, "S3", [feed_row(location_name="Birch")])
    assert loads.ingest_files(space) == 3
    assert loads.ingest_files(space) == 0
    assert collect_sorted_tuples(
        loads.ingested_rows_table(space).read(), "location_name"
    ) == [("Alder",), ("Alder",), ("Birch",)]
    assert not file_mtimes(space.folders.inbox)


def test_ingestion_resumes_archiving_accepts_old_files_and_skips_processed_paths(
    space, monkeypatch
):
    deliver(space, "S1", [feed_row()])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loads, "archive", interrupt_after(lambda *_: None))
        loads.ingest_files(space)
    os.utime(
        deliver(
            space, "S2", [feed_row(location_name="Birch")], day=DAY + timedelta(days=1)
        ),
        (10**9, 10**9),
    )
    assert loads.ingest_files(space) == 2

    deliver(space, "S1", [feed_row(location_name="Sent again")])
    assert loads.ingest_files(space) == 0
    assert collect_sorted_tuples(
        loads.ingested_rows_table(space).read(), "location_name"
    ) == [("Alder",), ("Birch",)]


def test_upsert_is_idempotent_on_batch_replay(space, monkeypatch):
    job = partial(loads.upsert_star, space)
    batch_df = feed_table(space.spark, [feed_row(), feed_row(location_name="Birch")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StarLoad, "run", interrupt_after(StarLoad.run))
        run_job_per_batch(space, job, [batch_df])
    mtimes_before = [file_mtimes(star_table.path) for star_table in space.star]
    run_available_now(
        space.spark,
        job(
            space.spark.readStream.schema(batch_df.schema).parquet(
                f"{space.folders.streams}/arrivals"
            )
        ),
    )
    assert [file_mtimes(star_table.path) for star_table in space.star] == mtimes_before
    assert space.star.weather.read().count() == 2


def test_batch_interrupted_before_publish_is_published_on_restart(space, monkeypatch):
    deliver(space, "S1", [feed_row(last_updated="2025-02-01 10:00")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StarLoad, "run", interrupt_after(StarLoad.run))
        run_available_now(space.spark, loads.feed_to_warehouse(space))
    assert (
        space.star.weather.read().count(),
        space.warehouse.weather.read().count(),
    ) == (1, 0)

    run_available_now(space.spark, loads.feed_to_warehouse(space))
    for source, target in zip(space.star, space.warehouse):
        assert (
            collect_sorted_tuples(target.read())
            == collect_sorted_tuples(source.read())
            != []
        )


def test_single_restart_also_loads_days_delivered_during_downtime(space, monkeypatch):
    deliver(space, "S1", [feed_row()])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loads, "land", interrupt_after(loads.land))
        run_available_now(space.spark, loads.feed_to_warehouse(space))
    deliver(space, "S1", [feed_row(location_name="Birch")], day=DAY + timedelta(days=1))
    run_available_now(space.spark, loads.feed_to_warehouse(space))
    assert space.warehouse.weather.read().count() == 2 and not file_mtimes(
        space.folders.inbox
    )


def test_warehouse_stream_loads_logs_and_archives_replaced_file(space):
    for temperature in (1.0, 2.0):
        deliver(space, "S1", [feed_row(temp_c=str(temperature))])
        run_available_now(space.spark, loads.feed_to_warehouse(space))
        assert collect_sorted_tuples(space.warehouse.weather.read(), "temp_c") == [
            (temperature,)
        ]
        assert (
            not file_mtimes(space.folders.inbox)
            and len(file_mtimes(space.folders.archive)) == 1
        )
    assert collect_sorted_tuples(space.ledger.runs(), "status") == [("success",)] * 6


def test_late_response_is_counted_once_per_sliding_window(space, monkeypatch):
    view = views.FetchHealth(space)
    start = datetime(2025, 3, 9, 2)
    timestamps = (
        start + timedelta(days=9),
        start + timedelta(days=10),
        start,
        start + timedelta(days=11),
    )
    batches = [
        table(space.spark, "fetched_at timestamp_ntz, http_status int", [(ts, 200)])
        for ts in timestamps
    ]
    run_job_per_batch(space, view.writer, batches[:2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "rewrite", interrupt_after(Table.rewrite))
        run_job_per_batch(space, view.writer, batches[2:3])
    run_job_per_batch(space, view.writer, batches[3:])
    assert collect_sorted_tuples(view.table.read(), "requests") == [(1,)] * 16
    assert not [path for path in file_mtimes(view.checkpoint) if "/state/" in path]


def test_late_rows_do_not_overwrite_current_conditions(space):
    view = views.CurrentConditions(space)
    latest_row = feed_row(row_id=1, execution_id="EXT_S1_20250309_002", temp_c="n/a")
    ignored_rows = [
        feed_row(row_id=2),
        feed_row(row_id=3, last_updated="2025-03-09 02:15"),
        feed_row(row_id=4, last_updated="2099-01-01 00:00"),
    ]
    run_job_per_batch(
        space,
        view.writer,
        (
            feed_table(space.spark, rows)
            for rows in ([latest_row], ignored_rows, [latest_row])
        ),
    )
    assert collect_sorted_tuples(view.table.read(), "row_id", "temp_c") == [(1, None)]


def test_current_conditions_rewrites_only_affected_day_partitions(space):
    view = views.CurrentConditions(space)
    unchanged_row = feed_row(
        row_id=1, location_name="Birch", last_updated="2025-01-01 10:00"
    )
    earlier_row = feed_row(row_id=2, last_updated="2025-03-08 10:00")
    later_row = feed_row(row_id=3)
    run_job_per_batch(
        space, view.writer, [feed_table(space.spark, [unchanged_row, earlier_row])]
    )
    partition_mtimes = file_mtimes(f"{view.table.path}/day=2025-01-01")
    run_job_per_batch(
        space, view.writer, [feed_table(space.spark, [unchanged_row, later_row])]
    )
    assert file_mtimes(f"{view.table.path}/day=2025-01-01") == partition_mtimes != {}

    table_mtimes = file_mtimes(view.table.path)
    run_job_per_batch(
        space, view.writer, [feed_table(space.spark, [earlier_row, later_row])]
    )
    assert file_mtimes(view.table.path) == table_mtimes
    assert collect_sorted_tuples(view.table.read(), "location_id", "row_id") == [
        ("Alder", 3),
        ("Birch", 1),
    ]


def test_deduplicates_across_restarts_and_keeps_rows_with_shifted_values(space):
    view = views.DeduplicatedFeed(space)
    original_row = feed_row(region="a", country=None)
    shifted_row = feed_row(region=None, country="a")
    batches = (
        [original_row, original_row],
        [feed_row(region=" a\t", country=""), shifted_row],
    )
    run_job_per_batch(
        space, view.writer, (feed_table(space.spark, rows) for rows in batches)
    )
    assert collect_sorted_tuples(view.table.read(), "region", "country") == [
        (None, "a"),
        ("a", None),
    ]


def test_hourly_aggregates_do_not_double_count_replayed_batch(space, monkeypatch):
    locations_df = table(
        space.spark, "location_id string, region string", [("Alder", "East")]
    )
    view = views.HourlyRegionWeather(space, locations_df)
    first_batch = [
        feed_row(temp_c="1.0"),
        feed_row(temp_c="2.0", precip_mm="0"),
        feed_row(location_name="?", temp_c="n/a"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "rewrite", interrupt_after(Table.rewrite))
        run_job_per_batch(space, view.writer, [feed_table(space.spark, first_batch)])
    run_job_per_batch(
        space, view.writer, [feed_table(space.spark, [feed_row(temp_c="6.0")])]
    )
    assert collect_sorted_tuples(
        view.table.read(),
        "region",
        "hour_start",
        "feed_rows",
        "mean_temp_c",
        "wet_rows",
    ) == [
        (None, datetime(2025, 3, 9, 2), 1, None, 1),
        ("East", datetime(2025, 3, 9, 2), 3, 3.0, 2),
    ]


def test_fetch_windows_are_start_inclusive_and_span_batches(space):
    view = views.FetchHealth(space)
    start = datetime(2025, 3, 9, 2)
    batches = (
        [(start, 200), (start, 429)],
        [(start + timedelta(minutes=59), None), (start + timedelta(hours=1), 500)],
    )
    schema = "fetched_at timestamp_ntz, http_status int"
    run_job_per_batch(
        space, view.writer, (table(space.spark, schema, rows) for rows in batches)
    )
    windows = collect_sorted_tuples(view.table.read().drop("last_batch"))
    assert [window[1] for window in windows] == [2, 2, 2, 3, 2, 2, 2, 1]
    assert windows[3] == (start, 3, 1, 1, 0, 1, 2 / 3)


def test_pollution_episodes_are_independent_of_arrival_order(space):
    rng, readings, expected = random.Random(8), [], []
    gaps = [timedelta(hours=2), timedelta(hours=30), timedelta(hours=30, seconds=1)]
    for location_sk in (1, 2):
        ts, episode = datetime(DAY.year, DAY.month, 1), []
        for gap in [*rng.choices(gaps, k=14), None]:
            episode.append(
                (
                    location_sk,
                    ts,
                    rng.choice([4, 6]),
                    rng.choice([None, rng.uniform(50, 300)]),
                )
            )
            readings.append(
                (location_sk, ts + timedelta(hours=1), rng.choice([3, None]), 999.0)
            )
            if gap is None or gap > timedelta(hours=30):
                _, timestamps, epa_indices, pm2_5_values = zip(*episode)
                peak_pm2_5 = max(filter(None, pm2_5_values), default=None)
                expected.append(
                    (
                        location_sk,
                        timestamps[0],
                        ts,
                        len(timestamps),
                        max(epa_indices),
                        peak_pm2_5,
                    )
                )
                readings, episode = readings + episode, []
            ts += gap or timedelta()
    rng.shuffle(readings)
    schema = "location_sk bigint, observation_time timestamp_ntz, us_epa_index int, pm2_5 double"
    view = views.PollutionEpisodes(space)
    run_job_per_batch(
        space,
        view.writer,
        (table(space.spark, schema, readings[offset::3]) for offset in range(3)),
    )
    assert collect_sorted_tuples(view.table.read()) == expected
    assert not [path for path in file_mtimes(view.checkpoint) if "/state/" in path]


def test_files_in_registered_hidden_folders_are_ingested_exactly_once(space):
    folders = ["S1", "S2/_out", "S2/_out/[new]"]
    paths = [
        (f"{folder}/feed_{DAY:%Y%m%d}.csv",)
        for folder in [*folders, "S3/.never_written"]
    ]
    register_hidden_folders(
        table(space.spark, "path string", paths), space.folders.inbox
    )
    delivered_files = [
        deliver(space, folder, [feed_row(location_name=folder)]) for folder in folders
    ]

    assert [loads.ingest_files(space) for _ in range(2)] == [3, 0]
    assert collect_sorted_tuples(
        loads.ingested_rows_table(space).read(), "location_name"
    ) == [(folder,) for folder in folders]
    assert not any(file.exists() for file in delivered_files)
