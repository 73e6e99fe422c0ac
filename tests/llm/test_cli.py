"""CLI tests. The pages, toxic text and benchmark question are synthetic."""

import pytest

from nimbostar.llm.cli import main
from tests.support import table, collect_sorted_tuples

QUESTION = "Which river flows through the old town of Port Alder?"


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(name: str, schema: str, rows: list[tuple]) -> str:
        table(spark, schema, rows).coalesce(1).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


def run(spark, job: str, source: str, *options: str) -> str:
    main([job, source, target := f"{source}-{job}", *options], spark)
    return target


def test_jobs_chain_from_pages_to_token_ids(spark, stored, tokenizer_folder):
    bodies = ["hello world", "you idiot", QUESTION]
    rows = [
        (n, f"http://{n}.example/", f"<nav>Home</nav><p>{body}")
        for n, body in enumerate(bodies)
    ]
    benchmark_path = stored("benchmark", "item_id bigint, text string", [(1, QUESTION)])
    texts_path = run(
        spark,
        "extract",
        stored("pages", "page_id bigint, url string, html string", rows),
    )
    clean_path = run(
        spark,
        "drop-leaks",
        run(spark, "drop-toxic", texts_path),
        "--benchmark",
        benchmark_path,
    )
    tokens_path = run(
        spark,
        "encode",
        clean_path,
        "--vocabulary",
        f"{tokenizer_folder}/byte_bpe_50k.tiktoken",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(tokens_path), "doc_id", "n_tokens"
    ) == [(0, 2)]


@pytest.mark.parametrize("job", ["scan-licenses", "score", "count-tokens", "infill"])
def test_report_has_one_row_per_document(spark, stored, tokenizer_folder, job):
    source = stored(
        "documents",
        "doc_id bigint, text string",
        [(1, "All rights reserved"), (2, None)],
    )
    options = (
        ["--vocabulary", f"{tokenizer_folder}/byte_bpe_50k.json"]
        if job == "count-tokens"
        else []
    )
    assert collect_sorted_tuples(
        spark.read.parquet(run(spark, job, source, *options)), "doc_id"
    ) == [(1,), (2,)]


def test_text_and_vector_search_return_expected_hits(spark, stored):
    texts_path = stored(
        "documents", "doc_id bigint, text string", [(1, "a meadow"), (2, "a river")]
    )
    hits_path = run(
        spark,
        "search",
        texts_path,
        "--items",
        stored("items", "item_id bigint, text string", [(9, QUESTION)]),
    )
    assert collect_sorted_tuples(
        spark.read.parquet(hits_path), "item_id", "doc_id"
    ) == [(9, 2)]
    vectors_path = stored(
        "vectors",
        "vec_id bigint, embedding array<float>",
        [(1, [1, 0]), (2, [2, 1]), (3, [0, 3])],
    )
    hits_path = run(
        spark, "neighbors", vectors_path, "--queries", vectors_path, "--hits", "1"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(hits_path), "query_id", "vec_id"
    ) == [(1, 2), (2, 3), (3, 2)]


def test_digest_index_persists_across_jobs_and_target_is_not_overwritten(
    spark, stored, tmp_path
):
    schema = "doc_id bigint, text string"
    index_options = ("--index", str(tmp_path / "index"), "--buckets", "2")
    first_path = stored("first", schema, [(1, "old")])
    second_path = stored("second", schema, [(2, "OLD"), (3, "new")])
    run(spark, "drop-copies", first_path, *index_options, "--compact")
    assert collect_sorted_tuples(
        spark.read.parquet(run(spark, "drop-copies", second_path, *index_options))
    ) == [(3, "new")]
    with pytest.raises(SystemExit, match="exists already"):
        run(spark, "drop-copies", second_path, *index_options)


def test_persisted_search_index_includes_earlier_batches(spark, stored, tmp_path):
    schema = "doc_id bigint, text string"
    items_path = stored("items", "item_id bigint, text string", [(9, QUESTION)])
    options = ("--items", items_path, "--index", str(tmp_path / "index"))
    run(spark, "search", stored("first", schema, [(1, "a river")]), *options)
    hits_path = run(
        spark,
        "search",
        stored("second", schema, [(2, "a town"), (3, "a meadow")]),
        *options,
    )
    assert collect_sorted_tuples(spark.read.parquet(hits_path), "doc_id") == [
        (1,),
        (2,),
    ]
