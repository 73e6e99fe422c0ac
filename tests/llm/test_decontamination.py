import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nimbostar.llm import decontamination
from nimbostar.llm.batches import Words
from nimbostar.llm.decontamination import (
    Benchmark,
    MatchSettings,
    closest_match,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_words,
)
from tests.support import final_plan, collect_rows, table, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
# A synthetic benchmark question.
QUESTION = "Which river flows through the old town of Port Alder in spring?"


def reference_closest_match(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, start=1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dp_reference(pattern, text):
    assert closest_match(pattern, text) == reference_closest_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_finds_exactly_the_items_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(1)
    items = [
        random_words(rng, length, 9) for length in (3, 4, 5, 9, 10, 14, 23, 40, 70)
    ]
    texts = []
    for item in items * 12:
        edited = list(item)
        for _ in range(rng.randrange(2 + len(item) // 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = random_words(
                rng, rng.randrange(2), 30
            )
        texts.append(
            random_words(rng, rng.choice([0, 30]), 9)
            + edited
            + random_words(rng, rng.choice([0, 30]), 9)
        )
    expected = {
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := reference_closest_match(item, text))[0] <= len(item) // 5
    }
    corpus_df = documents(spark, [*enumerate(map(" ".join, texts))])
    settings = MatchSettings(block_bytes=block_bytes)
    benchmark = Benchmark(
        table(spark, ITEMS_SCHEMA, [*enumerate(map(" ".join, items))]), settings
    )
    matches_df = find_contamination(corpus_df, benchmark).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert collect_sorted_tuples(
        matches_df, "doc_id", "item_id", "distance", "end_word"
    ) == sorted(expected)
    clean_ids = sorted(set(range(len(texts))) - {doc_id for doc_id, *_ in expected})
    assert clean_ids and collect_sorted_tuples(
        drop_contaminated(corpus_df, benchmark), "doc_id"
    ) == [*zip(clean_ids)]


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    benchmark = Benchmark(
        table(
            spark,
            ITEMS_SCHEMA,
            [(1, QUESTION), (1, QUESTION), (None, QUESTION), (2, None), (3, "One")],
        )
    )
    leaked_text = "WHICH river\nflows through “the old town” of Port-Alder, in spring"
    split_question_rows = [(20, QUESTION[:31]), (21, QUESTION[31:])]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *split_question_rows,
        (None, leaked_text),
        (30, leaked_text),
        (30, leaked_text),
        (31, "word " * 500_000 + QUESTION),
    ]
    matches_df = find_contamination(documents(spark, rows).coalesce(1), benchmark)
    actual = [
        (row["doc_id"], [match["item_id"] for match in row["matches"]])
        for row in collect_rows(matches_df)
    ]
    expected_item_ids = dict.fromkeys((None, 30, 31), [None, 1]) | {
        EDGE_CASE_TEXTS.index("One"): [3]
    }
    assert actual == [(doc_id, expected_item_ids.get(doc_id, [])) for doc_id, _ in rows]
    assert "Exchange" not in final_plan(matches_df)
    assert_columns_preserved(drop_contaminated(documents(spark, rows), benchmark))


def test_common_prefix_does_not_mask_contamination(spark):
    rng = random.Random(2)
    items, texts = (
        [
            "which of the following is " + " ".join(random_words(rng, 15))
            for _ in range(count)
        ]
        for count in (1500, 200)
    )
    texts[::50] = items[:4]
    benchmark = Benchmark(table(spark, ITEMS_SCHEMA, [*enumerate(items)]))
    matches_df = find_contamination(
        documents(spark, [*enumerate(texts)]).coalesce(1), benchmark
    )
    item_ids_by_doc = {
        row["doc_id"]: [match["item_id"] for match in row["matches"]]
        for row in collect_rows(matches_df)
        if row["matches"]
    }
    assert item_ids_by_doc == {0: [0], 50: [1], 100: [2], 150: [3]}


def test_common_prefix_does_not_generate_a_candidate_per_item():
    rng = random.Random(3)
    items, texts = (
        [
            "which of the following is " + " ".join(random_words(rng, 15))
            for _ in range(count)
        ]
        for count in (2000, 500)
    )
    index = decontamination._ItemIndex(
        pa.table({"id": range(len(items)), "text": items}), MatchSettings()
    )
    assert sum(
        hits.count.sum() for hits in index.hits(Words.of(pa.array(texts)).hashes())
    ) < len(texts)


def test_finer_segmentation_matches_reference_for_edited_template_items(spark):
    rng = random.Random(4)
    prefix = "which of the following is true".split()
    items = [
        prefix + random_words(rng, length, 40) for length in (0, 1, 2, 4, 9, 14, 30)
    ]
    texts = [prefix + random_words(rng, 8, 40) for _ in range(60)]
    for item in items * 8:
        texts.append(list(item))
        for pos in rng.sample(range(len(item)), rng.randrange(2 + len(item) // 4)):
            texts[-1][pos : pos + rng.randrange(2)] = random_words(
                rng, rng.randrange(2), 40
            )
    reference_matches = (
        (doc_id, item_id, *reference_closest_match(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    benchmark = Benchmark(
        table(spark, ITEMS_SCHEMA, [*enumerate(map(" ".join, items))])
    )
    actual = find_contamination(
        documents(spark, [*enumerate(map(" ".join, texts))]).coalesce(1), benchmark
    )
    actual = collect_sorted_tuples(
        actual.selectExpr("doc_id", "inline(matches)"),
        "doc_id",
        "item_id",
        "distance",
        "end_word",
    )
    assert actual == [
        match for match in reference_matches if match[2] <= len(items[match[1]]) // 5
    ]


def test_finds_item_in_language_without_spaces(spark):
    # The same synthetic question, in Chinese.
    benchmark = Benchmark(
        table(spark, ITEMS_SCHEMA, [(1, "春天哪条河流过港口的老城区？")])
    )
    texts = [
        "请问春天哪条河流过港口的老城区呢",
        "请问春天哪条江流过港口的老城区呢",
        "港口的老城区在春天很安静",
    ]
    matches_df = find_contamination(documents(spark, [*enumerate(texts)]), benchmark)
    assert collect_sorted_tuples(matches_df, "doc_id", "matches.distance") == [
        (0, [0]),
        (1, [1]),
        (2, []),
    ]


def test_empty_inputs_return_no_matches(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), Benchmark(table(spark, ITEMS_SCHEMA, []))
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), Benchmark(table(spark, ITEMS_SCHEMA, [(1, QUESTION)]))
    ).isEmpty()
