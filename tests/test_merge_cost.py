"""Tests for the shuffle and storage cost of merges, copies and reversible loads. Test data is synthetic."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from nimbostar.operators import key_set
from nimbostar.operators.key_set import KeySet
from nimbostar.plans.journal import LoadJournal
from nimbostar.plans.strict import held_rows, transform_strictly
from nimbostar.plans.transform import StarLoad, transform
from nimbostar.queries.snapshot import replay_as_stream
from nimbostar.sources.scratch import materialize
from nimbostar.sources.tables import Table
from nimbostar.streaming.loads import upsert_star
from tests.samples import DAY, feed_row, feed_table
from tests.support import (
    collect_stage_metrics,
    final_plan,
    table,
    collect_sorted_tuples,
)
from tests.test_tables import SCHEMA, MONDAY, RULE


@pytest.fixture
def wide(spark):
    columns = "int(id) as k", f"date'{MONDAY}' as on_day", "sha2(string(id), 512) as v"
    return materialize(spark.range(20_000).selectExpr(*columns), "wide")


@pytest.mark.parametrize(("broadcast_keys", "words"), [(1000, 1), (0, 1), (0, 1024)])
def test_key_set_filters_exactly_regardless_of_size(
    spark, monkeypatch, broadcast_keys, words
):
    monkeypatch.setattr(key_set, "_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(key_set, "_BITMAP_WORDS", words)
    df = table(
        spark,
        "site string, n bigint",
        [(site, n) for site in (None, "S1") for n in (None, 7, *range(99))],
    )
    key_rows = [
        (None, None),
        (None, 7),
        ("S1", None),
        *(("S1", n) for n in range(0, 200, 3)),
    ]
    keys = KeySet.of(table(spark, "site string, n int", key_rows * 2))
    assert collect_sorted_tuples(keys.within(df)) == [
        row for row in collect_sorted_tuples(df) if row in key_rows
    ]
    assert collect_sorted_tuples(keys.outside(df)) == [
        row for row in collect_sorted_tuples(df) if row not in key_rows
    ]


def test_small_merge_and_copy_do_not_shuffle_existing_rows(
    spark, tmp_path, configure, wide
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts, facts_copy = (
        Table(spark, str(tmp_path / name), SCHEMA, day="on_day")
        for name in ("facts", "copy")
    )
    full_shuffle_bytes = collect_stage_metrics(
        spark, lambda: facts.replace(wide)
    ).shuffled

    def apply_update() -> None:
        source_df = table(spark, SCHEMA, [(5, MONDAY, "new")])
        merge = facts.prepare_merge(
            source_df, RULE, among=KeySet.of(source_df.select("k"))
        )
        assert collect_sorted_tuples(merge.replaced_rows()) == collect_sorted_tuples(
            wide.filter("k = 5")
        )
        merge.apply()

    assert (
        collect_stage_metrics(spark, apply_update).shuffled < full_shuffle_bytes / 100
    )
    assert (
        collect_stage_metrics(
            spark, lambda: facts_copy.replace_days(facts.read(), [MONDAY], in_days=True)
        ).shuffled
        < full_shuffle_bytes / 100
    )
    assert collect_sorted_tuples(facts_copy.read()) == [
        (k, day, "new" if k == 5 else v) for k, day, v in collect_sorted_tuples(wide)
    ]


@pytest.mark.parametrize(
    ("broadcast_corrections", "row_group_bytes"),
    [(0, 1 << 26), (100, 1 << 26), (100, 1 << 17)],
)
def test_merge_output_is_independent_of_broadcast_threshold_and_input_splits(
    spark,
    tmp_path,
    configure,
    monkeypatch,
    wide,
    broadcast_corrections,
    row_group_bytes,
):
    monkeypatch.setattr(
        "nimbostar.sources.tables._BROADCAST_CORRECTIONS", broadcast_corrections
    )
    configure({"spark.sql.files.maxPartitionBytes": str(1 << 20)})
    facts = Table(spark, str(tmp_path / "facts"), SCHEMA)
    existing_df = wide.union(
        table(
            spark,
            SCHEMA,
            [(5, None, "twice"), (6, None, "twice"), (None, None, "no key")],
        )
    )
    existing_df.coalesce(1).write.option("parquet.block.size", row_group_bytes).parquet(
        facts.path
    )
    facts.merge(
        table(spark, SCHEMA, [(5, MONDAY, None)]),
        RULE,
        removals=table(spark, "k int", [(6,)]),
    )
    assert collect_sorted_tuples(facts.read()) == [
        (k, day, None if k == 5 else v)
        for k, day, v in collect_sorted_tuples(existing_df)
        if k != 6
    ]
    assert len(facts.read().inputFiles()) == 1


def test_journal_stores_feed_once_and_builds_payloads_on_read(space):
    transform(
        space,
        DAY,
        feed_table(space.spark, [feed_row(region=" padded ")]),
        reversible=True,
    )
    files = Path(space.folders.star, "_journal").rglob("*.parquet")
    assert not [file for file in files if b"raw_payload" in file.read_bytes()]
    ((payload,),) = collect_sorted_tuples(
        LoadJournal.of_last_load(space).raw().observation, "raw_payload"
    )
    assert '"region":" padded "' in payload


def test_merge_reports_unchanged_source_rows_once_without_extra_join(spark, tmp_path):
    facts = Table(spark, str(tmp_path / "facts"), SCHEMA)
    facts.replace(
        table(
            spark,
            SCHEMA,
            [(k, MONDAY, v) for k, v in [(1, "a"), (1, "a"), (2, "a"), (2, "b")]],
        )
    )
    merge = facts.prepare_merge(
        table(spark, SCHEMA, [(k, MONDAY, "a") for k in (1, 2, 3)]),
        RULE,
        with_kept=True,
    )
    assert collect_sorted_tuples(merge.judged, "k", "merge_action") == [
        (1, "keep"),
        (2, "update"),
        (3, "insert"),
    ]
    assert collect_sorted_tuples(merge.changes, "k") == [(2,), (3,)]
    assert "Join" not in final_plan(merge.judged)


def test_stream_merges_each_micro_batch_in_workspace_spark_session(space, monkeypatch):
    recorded_loads = []

    def record_load(load: StarLoad, _) -> None:
        recorded_loads.append(
            (
                load.raw.air.sparkSession is space.spark,
                collect_sorted_tuples(load.raw.air, "arrival"),
            )
        )

    monkeypatch.setattr(StarLoad, "run", record_load)
    replay_as_stream(
        space,
        feed_table(space.spark, [feed_row()] * 2),
        col("row_id"),
        partial(upsert_star, space),
    )
    assert recorded_loads == [(True, [(1,)]), (True, [(2,)])]


def test_strict_load_does_not_shuffle_or_store_payloads_of_valid_batches(
    space, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    random_bytes = random.Random(0).randbytes(1 << 20)
    rows = [
        feed_row(extract_time=random_bytes.hex()),
        feed_row(execution_id="bad", humidity="x"),
    ]
    metrics = collect_stage_metrics(
        space.spark,
        lambda: transform_strictly(space, DAY, feed_table(space.spark, rows)),
    )
    assert metrics.shuffled < len(random_bytes) / 2 and metrics.written < 2 * len(
        random_bytes
    )
    assert collect_sorted_tuples(held_rows(space), "execution_id", "humidity") == [
        ("bad", "x")
    ]
