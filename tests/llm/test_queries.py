"""Tests for the corpus queries and pipeline against the provided tables."""

import html
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit, regexp_replace, sha2

import corpus_pipeline
from nimbostar.llm import queries, queries_sql
from nimbostar.llm.html_text import ExtractionSettings, extract_main_text
from nimbostar.sources.scratch import materialize
from tests.llm.corpus import assert_columns_preserved, documents
from tests.support import assert_same_rows, collect_rows, table, collect_sorted_tuples


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if not name.startswith("_")]
)
def test_query_matches_reference_sql(spark, snapshot_folder, name):
    with duckdb.connect() as connection:
        for view in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {view} AS SELECT * FROM '{snapshot_folder}/{view}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        expected = [
            dict(zip(expected.columns, values)) for values in expected.fetchall()
        ]
    assert_same_rows(
        collect_rows(getattr(queries, name)(spark, snapshot_folder)), expected
    )


def test_incremental_dedup_keeps_second_batch_text_only_if_absent_from_first(
    spark, snapshot_folder
):
    rows = collect_sorted_tuples(
        queries.read_table(spark, snapshot_folder, "documents"), "doc_id", "text"
    )
    rows = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 2 + 1, text.encode().lower())
        for doc_id, text in rows
    ]
    keep_id_by_text = {
        text: doc_id
        for doc_id, _, text in sorted(rows, key=lambda row: (-row[1], row[0]))
    }
    actual = collect_sorted_tuples(
        queries.incremental_exact_dedup(spark, snapshot_folder),
        "doc_id",
        "delivery",
        "keep_id",
        "kept",
    )
    assert actual == [
        (doc_id, batch_id, keep_id_by_text[text], doc_id == keep_id_by_text[text])
        for doc_id, batch_id, text in rows
    ]
    assert any(keep_id < doc_id for doc_id, _, keep_id, _ in actual)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, snapshot_folder
):
    held_out_rows = collect_rows(
        queries.language_model_scores(spark, snapshot_folder).filter("held_out")
    )
    assert sum(
        row["base_score"] < row["score"] < 0 for row in held_out_rows
    ) > 0.85 * len(held_out_rows)


def test_nearest_vectors_meet_recall_target_with_exact_scores(spark, snapshot_folder):
    embeddings_df = queries.read_table(spark, snapshot_folder, "embeddings")
    ids, vectors = map(
        np.array, zip(*collect_sorted_tuples(embeddings_df, "vec_id", "embedding"))
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    neighbor_pairs = (
        (row, column)
        for row in np.flatnonzero(ids % 20 == 0)
        for column in np.argsort(-scores[row])[:20]
    )
    ground_truth = {
        (ids[row], ids[column]): scores[row, column] for row, column in neighbor_pairs
    }
    hits = collect_sorted_tuples(
        queries.nearest_vectors(spark, snapshot_folder), "query_id", "vec_id", "score"
    )
    assert len(hits) == len(ground_truth)
    assert sum(
        ground_truth.get((query_id, vec_id)) == pytest.approx(score)
        for query_id, vec_id, score in hits
    ) >= 0.9 * len(ground_truth)


def test_toxicity_classifier_meets_f1_target_on_held_out_labels(spark, snapshot_folder):
    labels_df = queries.read_table(spark, snapshot_folder, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, snapshot_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = collect_sorted_tuples(held_out_df, "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    misclassified = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + misclassified) > 0.8


def article(markup: str) -> str:
    inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_main_text_matches_article_element_text(spark, snapshot_folder):
    pages = collect_sorted_tuples(queries.read_table(spark, snapshot_folder, "pages"))
    expected = [
        (page_id, url, article(markup), len(article(markup)))
        for page_id, url, markup in pages
    ]
    assert collect_sorted_tuples(queries.main_texts(spark, snapshot_folder)) == expected


def test_extraction_without_semantic_markup_is_independent_of_host_splitting(
    spark, snapshot_folder
):
    non_semantic_html = regexp_replace(
        "html",
        r"<(/?)(?:article|aside|div|footer|form|header|main|nav)\b[^>]*>",
        "<$1div>",
    )
    pages_df = queries.read_table(spark, snapshot_folder, "pages").withColumn(
        "html", non_semantic_html
    )
    unsplit_settings = ExtractionSettings(group_bytes=1 << 30)
    split_settings = ExtractionSettings(group_bytes=1, group_pages=2)
    assert collect_sorted_tuples(
        extract_main_text(pages_df, split_settings)
    ) == collect_sorted_tuples(extract_main_text(pages_df, unsplit_settings))


def test_flags_all_verbatim_benchmark_contamination(spark, snapshot_folder):
    benchmark_items, doc_rows = (
        queries.read_table(spark, snapshot_folder, name).collect()
        for name in ("benchmark", "documents")
    )
    verbatim_ids = {
        row["doc_id"]
        for row in doc_rows
        if any(item["text"] in row["text"] for item in benchmark_items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_rows(
            queries.benchmark_leaks(spark, snapshot_folder).filter("contaminated")
        )
    }
    assert verbatim_ids <= flagged_ids and 0 < len(flagged_ids) < 1.2 * len(
        verbatim_ids
    )


def test_each_pipeline_stage_removes_expected_document(
    spark, tmp_path, tokenizer_folder
):
    # Synthetic corpus with one document for each stage to remove.
    base_text = " ".join(f"word{i}" for i in range(80))
    benchmark_text = "name the longest river of the northern valley"
    rows = [
        (1, "you stupid idiot"),
        (2, "A copy"),
        (3, "a COPY"),
        (4, base_text),
        (5, f"{base_text} end"),
        (6, f"So, {benchmark_text}?"),
    ]
    docs_df = documents(spark, [*rows, (7, None)])
    data_dir = str(tmp_path)
    table(spark, "doc_id bigint, toxic int", [(1, 1), (4, 0), (7, 0)]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    remaining_ids = set(range(1, 8))
    for (name, stage), removed_id in zip(corpus_pipeline.STAGES, (1, 2, 5, 6)):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        remaining_ids.remove(removed_id)
        assert collect_sorted_tuples(docs_df, "doc_id") == [*zip(sorted(remaining_ids))]
        assert_columns_preserved(docs_df)
    digests_df = docs_df.select(
        "doc_id", sha2(coalesce("text", lit("")), 256).alias("digest")
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "decoded_sha256"
    ) == collect_sorted_tuples(digests_df)


@pytest.mark.parametrize("empty", [True, False])
def test_pipeline_handles_empty_input_duplicate_rows_and_long_text(
    spark, tmp_path, tokenizer_folder, empty
):
    rows = (
        []
        if empty
        else [
            (None, "no id"),
            (1, "twice"),
            (2, " ".join(f"w{i}" for i in range(200_000))),
        ]
    )
    documents(spark, rows * 2).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    digests_df = documents(spark, rows).select("doc_id", sha2("text", 256))
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "decoded_sha256"
    ) == collect_sorted_tuples(digests_df)
