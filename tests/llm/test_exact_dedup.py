import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from nimbostar.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_duplicates,
)
from tests.llm.corpus import assert_columns_preserved, documents
from tests.support import final_plan, table, collect_sorted_tuples

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_ignores_only_ascii_case_and_keeps_largest_id(spark, tmp_path):
    long_text = "x" * 3_000_000
    rows = [
        (1, "Abc É"),
        (7, "aBC É"),
        (3, "abc é"),
        (4, None),
        (5, ""),
        (6, " "),
        (8, long_text),
        (9, long_text + "y"),
    ]
    marked_df = mark_duplicates(
        documents(spark, rows), DigestIndex(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(marked_df, *DEDUP_RESULT_COLUMNS) == [
        (1, 7, 2, False),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]
    assert (
        dict(collect_sorted_tuples(marked_df, "doc_id", "digest"))[1]
        == hashlib.sha256("abc É".encode()).digest()
    )


def test_incremental_dedup_uses_persisted_index_and_is_idempotent(spark, tmp_path):
    folder = str(tmp_path / "it's an index")
    initial_index = DigestIndex(spark, folder, buckets=3)
    mark_duplicates(documents(spark, [(1, "old"), (2, "other")]), initial_index)
    assert not spark.catalog.listTables()

    index = DigestIndex(spark, folder, buckets=5)
    second_batch_df = documents(spark, [(10, "OLD"), (11, "new"), (12, "new")])
    for _ in range(2):
        actual = collect_sorted_tuples(
            mark_duplicates(second_batch_df, index), *DEDUP_RESULT_COLUMNS
        )
        assert actual == [(10, 1, 1, False), (11, 12, 2, False), (12, 12, 2, True)]
    assert (index.buckets, collect_sorted_tuples(index.read(), "keep_id")) == (
        3,
        [(1,), (2,), (12,)],
    )


def test_bucketed_join_avoids_index_shuffle_and_python_udfs(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    marked_df = mark_duplicates(documents(spark, [(1, "a"), (2, "b")]), index)
    plan = final_plan(
        index.unseen(table(spark, "digest binary, keep_id bigint", [(b"new", 3)]))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in final_plan(marked_df)


def test_random_batches_match_reference_and_compact_to_one_sorted_file_per_bucket(
    spark, tmp_path, configure
):
    rng, index, keep_ids = (
        random.Random(0),
        DigestIndex(spark, str(tmp_path / "index"), buckets=3),
        {},
    )
    for batch_id in range(10):
        rows = [
            (batch_id + 10 * i, "".join(rng.choices("aAbéÉ", k=rng.randrange(5))))
            for i in range(60)
        ]
        groups = defaultdict(list)
        for doc_id, text in rows:
            groups[text.encode().lower()].append(doc_id)
        keep_ids = {text: max(ids) for text, ids in groups.items()} | keep_ids
        expected = [
            (member_id, keep_ids[text], len(ids), member_id == keep_ids[text])
            for text, ids in groups.items()
            for member_id in ids
        ]
        assert collect_sorted_tuples(
            mark_duplicates(documents(spark, rows), index), *DEDUP_RESULT_COLUMNS
        ) == sorted(expected)

    index.compact()
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "index").glob("*.parquet")
    ]
    assert len(buckets) == 3 and all(digests == sorted(digests) for digests in buckets)
    assert dict(collect_sorted_tuples(index.read())) == {
        hashlib.sha256(text).digest(): keep_id for text, keep_id in keep_ids.items()
    }
    configure({"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"})
    assert (
        final_plan(
            index.known(table(spark, "digest binary", [(buckets[0][0],), (b"new",)]))
        ).count("Sort [")
        == 1
    )


def test_interrupted_compaction_preserves_all_digests(spark, tmp_path, monkeypatch):
    index = DigestIndex(spark, folder := str(tmp_path / "index"), buckets=3)
    mark_duplicates(documents(spark, [(1, "old"), (None, "nameless")]), index)

    def truncate_and_fail(*_, **__):
        spark.range(0).write.mode("overwrite").parquet(folder)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "insertInto", truncate_and_fail)
        index.compact()
    index = DigestIndex(spark, folder)
    marked_df = mark_duplicates(documents(spark, [(2, "OLD"), (3, "nameless")]), index)
    assert (index.buckets, collect_sorted_tuples(marked_df, *DEDUP_RESULT_COLUMNS)) == (
        3,
        [(2, 1, 1, False), (3, None, 1, False)],
    )


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (1, "same id"),
        (None, "alone"),
        (None, "alone"),
        (None, "b"),
        (2, "B"),
    ]
    deduped_df = drop_exact_duplicates(
        documents(spark, rows), DigestIndex(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        (1, "same id"),
        (1, "twice"),
        (2, "B"),
    ]
    assert_columns_preserved(deduped_df)


def test_skewed_key_deduplicates_to_first_row_in_sort_order(spark, tmp_path):
    skewed_df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, null, id) as doc_id",
        "if(id % 3 = 0, 'placeholder', string(id)) as text",
        "map('seen', 19000 - id) as notes",
    )
    deduped_rows = collect_sorted_tuples(
        drop_exact_duplicates(skewed_df, DigestIndex(spark, str(tmp_path)))
    )
    assert (len(deduped_rows), deduped_rows[0]) == (
        6001,
        (None, "placeholder", [("seen", 10003)]),
    )


def test_skips_window_ranking_when_rows_are_unique(spark, tmp_path):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(1, "a"), (2, "A")]), DigestIndex(spark, str(tmp_path))
    )
    assert "Window" not in final_plan(deduped_df)


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert mark_duplicates(
        documents(spark, []), DigestIndex(spark, str(tmp_path))
    ).isEmpty()
