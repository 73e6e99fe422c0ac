"""Tests for stored tables: partition overwrites, merges, crash recovery and scratch directories."""

from datetime import date
from pathlib import Path

import pytest

from nimbostar.operators.merge import MergeRule
from nimbostar.sources import scratch, staged_files
from nimbostar.sources.tables import Table
from tests.support import file_mtimes, table, collect_sorted_tuples

SCHEMA = "k int, on_day date, v string"
RULE = MergeRule(keys=("k",), compare=("v",), update=("v",))
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
FRIDAY = date(2025, 3, 7)
STORED_ROWS = [
    (1, MONDAY, "a"),
    (2, TUESDAY, "b"),
    (3, TUESDAY, "c"),
    (4, None, "undated"),
]


@pytest.fixture
def facts(spark, tmp_path) -> Table:
    facts = Table(spark, str(tmp_path / "facts"), SCHEMA, day="on_day")
    facts.replace(table(spark, SCHEMA, STORED_ROWS))
    return facts


def test_new_table_reads_as_empty(spark, tmp_path):
    new_table = Table(spark, str(tmp_path / "new"), SCHEMA, day="on_day")
    assert new_table.read().schema == new_table.schema
    assert (
        new_table.read().count()
        == new_table.read_days([MONDAY]).count()
        == len(new_table.days())
        == 0
    )


def test_read_days_prunes_other_partitions(facts):
    assert not [
        path
        for path in facts.read_days([MONDAY, FRIDAY]).inputFiles()
        if str(TUESDAY) in path
    ]


def test_replace_days_leaves_other_partitions_untouched(spark, facts):
    monday_mtimes = file_mtimes(f"{facts.path}/day={MONDAY}")
    source_df = table(
        spark, SCHEMA, [(2, TUESDAY, "new"), (9, MONDAY, "not asked for")]
    )
    for _ in range(2):
        assert facts.replace_days(source_df, [TUESDAY]) == 1
        assert collect_sorted_tuples(facts.read()) == [
            STORED_ROWS[0],
            (2, TUESDAY, "new"),
            STORED_ROWS[3],
        ]
    assert file_mtimes(f"{facts.path}/day={MONDAY}") == monday_mtimes


def test_replace_days_with_empty_source_clears_partition(spark, facts):
    assert facts.replace_days(table(spark, SCHEMA, []), [TUESDAY, FRIDAY]) == 0
    assert collect_sorted_tuples(facts.read()) == [STORED_ROWS[0], STORED_ROWS[3]]
    assert facts.as_stored().schema == facts.schema


def test_merge_writes_rows_once_and_rewrites_only_changed_files(spark, facts):
    original_mtimes = file_mtimes(facts.path)
    facts.merge(table(spark, SCHEMA, [(6, TUESDAY, "f"), (7, TUESDAY, "g")]), RULE)
    merge = facts.prepare_merge(
        table(spark, SCHEMA, [(1, MONDAY, "a"), (6, TUESDAY, "new"), (5, FRIDAY, "e")]),
        RULE,
    )
    assert (merge.inserted, merge.updated, merge.changed_days) == (
        1,
        1,
        {TUESDAY, FRIDAY},
    )
    assert collect_sorted_tuples(merge.changes, "k", "merge_action") == [
        (5, "insert"),
        (6, "update"),
    ]
    assert collect_sorted_tuples(merge.replaced_rows()) == [(6, TUESDAY, "f")]

    staged_paths = [*Path(facts.path).with_name("_redo").rglob("part-*.parquet")]
    assert collect_sorted_tuples(
        spark.read.schema(SCHEMA).parquet(*map(str, staged_paths)), "v"
    ) == [("e",), ("g",), ("new",)]
    staged_inodes = {file.stat().st_ino for file in staged_paths}
    merge.apply()
    assert {
        Path(file).stat().st_ino
        for file in file_mtimes(facts.path).keys() - original_mtimes
    } >= staged_inodes
    assert file_mtimes(facts.path).items() >= original_mtimes.items()
    assert collect_sorted_tuples(facts.read()) == [
        *STORED_ROWS,
        (5, FRIDAY, "e"),
        (6, TUESDAY, "new"),
        (7, TUESDAY, "g"),
    ]


def test_deletes_can_empty_a_file_and_compaction_merges_small_files(spark, facts):
    delete_keys_df = table(spark, "k int", [(2,), (3,), (4,), (99,)])
    merge = facts.merge(
        table(spark, SCHEMA, [(6, TUESDAY, "f")]), RULE, [TUESDAY], delete_keys_df
    )
    assert (merge.inserted, merge.removed, merge.changed_days) == (
        1,
        3,
        {TUESDAY, None},
    )
    for expected_file_count in (2, 1):
        assert collect_sorted_tuples(facts.read()) == [
            STORED_ROWS[0],
            (6, TUESDAY, "f"),
        ]
        assert (
            len([*Path(facts.path, f"day={TUESDAY}").glob("*.parquet")])
            == expected_file_count
        )
        facts.compact([TUESDAY])


def test_interrupted_merge_leaves_no_duplicates_and_is_recovered_by_next_merge(
    spark, facts, monkeypatch
):
    def interrupt_after_one_move(spark, moves, move_over=staged_files.move_over):
        move_over(
            spark, dict([max(moves.items(), key=lambda move: str(TUESDAY) in move[1])])
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        InterruptedError
    ), scratch.scratch_scope(spark):
        patch.setattr(staged_files, "move_over", interrupt_after_one_move)
        facts.merge(
            table(
                spark,
                SCHEMA,
                [(1, MONDAY, "new"), (2, TUESDAY, "new"), (5, FRIDAY, "e")],
            ),
            RULE,
        )
    assert [value for _, _, value in collect_sorted_tuples(facts.read())] == [
        "a",
        "new",
        "c",
        "undated",
    ]

    facts.merge(table(spark, SCHEMA, [(6, FRIDAY, "f")]), RULE)
    assert [value for _, _, value in collect_sorted_tuples(facts.read())] == [
        "new",
        "new",
        "c",
        "undated",
        "e",
        "f",
    ]


@pytest.mark.parametrize("day", ["on_day", None])
def test_interrupted_overwrite_is_recovered_without_data_loss(
    spark, tmp_path, monkeypatch, day
):
    target_table = Table(spark, str(tmp_path / "stored"), SCHEMA, day)
    target_table.replace(table(spark, SCHEMA, STORED_ROWS))

    def interrupt_after_truncate(self, *_, **__):
        table(spark, SCHEMA, []).write.mode("overwrite").parquet(
            f"{self.path}/day={TUESDAY}" if day else self.path
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        InterruptedError
    ), scratch.scratch_scope(spark):
        patch.setattr(Table, "_write", interrupt_after_truncate)
        target_table.rewrite(target_table.read().replace("b", "new"))
    assert ("c",) not in collect_sorted_tuples(target_table.read(), "v")

    target_table.merge(table(spark, SCHEMA, [(5, FRIDAY, "e")]), RULE)
    assert collect_sorted_tuples(target_table.read(), "v") == [
        ("a",),
        ("c",),
        ("e",),
        ("new",),
        ("undated",),
    ]


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    df = table(spark, SCHEMA, STORED_ROWS)
    outside_df = scratch.materialize(df, "outside")
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    with scratch.scratch_scope(spark):
        scratch.materialize(df, "inside")
        assert list(shared_dir.glob("inside-*"))
    assert not list(shared_dir.glob("inside-*"))
    assert outside_df.count() == len(STORED_ROWS)


def test_cluster_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.nimbostar.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.shared_folder(spark)
