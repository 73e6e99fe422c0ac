"""CLI that runs the corpus operators as Parquet-to-Parquet jobs: ``python -m nimbostar.llm``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from nimbostar.llm.byte_bpe import BytePairCodec
from nimbostar.llm.decontamination import Benchmark, MatchSettings, drop_contaminated
from nimbostar.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from nimbostar.llm.html_text import extract_main_text
from nimbostar.llm.infilling import InfillSettings, fill_in_middle
from nimbostar.llm.jaccard_join import drop_near_duplicates
from nimbostar.llm.language_model import fit_suffix_tree, score_texts
from nimbostar.llm.licenses import scan_licenses
from nimbostar.llm.parity_sketch import Similarity
from nimbostar.llm.queries import CONTEXT_TOKENS, TOXIC_FROM
from nimbostar.llm.ranked_search import LexicalIndex, RankingSettings
from nimbostar.llm.token_counts import TokenCounter, count_tokens
from nimbostar.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from nimbostar.llm.vector_search import MultiIndex, SearchSettings
from nimbostar.session import build_session
from nimbostar.sources.files import exists
from nimbostar.sources.scratch import new_scratch_path, scratch_scope


def _extract(pages: DataFrame, _: Namespace) -> DataFrame:
    """Extract the main text of each page (page_id, url, html) as a document."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def _drop_toxic(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop toxic documents."""
    read_parquet = documents.sparkSession.read.parquet
    model = (
        fit_toxicity(documents, read_parquet(options.labels))
        if options.labels
        else ToxicityModel()
    )
    return drop_toxic(documents, model, options.threshold)


def _drop_copies(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop exact duplicates, both within this batch and against previously indexed batches."""
    new_df = drop_exact_duplicates(
        documents,
        index := DigestIndex(documents.sparkSession, options.index, options.buckets),
    )
    if options.compact:
        index.compact()
    return new_df


def _drop_near_copies(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(
        documents, Similarity(options.threshold, options.shingle_words)
    )


def _drop_leaks(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents contaminated with benchmark test items."""
    items = documents.sparkSession.read.parquet(options.benchmark)
    return drop_contaminated(
        documents, Benchmark(items, MatchSettings(options.error_percent))
    )


def _scan_licenses(documents: DataFrame, _: Namespace) -> DataFrame:
    """List the licenses and rights reservations mentioned in each document."""
    return scan_licenses(documents)


def _score(documents: DataFrame, options: Namespace) -> DataFrame:
    """Compute each document's log10 probability under a language model."""
    train_df = (
        documents.sparkSession.read.parquet(options.train)
        if options.train
        else documents
    )
    return score_texts(documents, fit_suffix_tree(train_df))


def _count_tokens(documents: DataFrame, options: Namespace) -> DataFrame:
    """Count each document's bytes and tokens."""
    return count_tokens(
        documents, TokenCounter.from_file(options.vocabulary), options.limit
    )


def _encode(documents: DataFrame, options: Namespace) -> DataFrame:
    """Encode each document as packed token ids."""
    return (
        BytePairCodec.from_file(options.vocabulary).tokenize(documents).drop("decoded")
    )


def _infill(documents: DataFrame, options: Namespace) -> DataFrame:
    """Convert a fraction of the documents to fill-in-the-middle examples."""
    return fill_in_middle(
        documents, InfillSettings(options.seed, options.percent, unit=options.unit)
    )


def _search(documents: DataFrame, options: Namespace) -> DataFrame:
    """Rank the documents for each text query."""
    spark = documents.sparkSession
    index = LexicalIndex.extend(
        documents, options.index or new_scratch_path(spark, "lexical-index")
    )
    return index.search(
        spark.read.parquet(options.items), RankingSettings(options.hits)
    )


def _neighbors(embeddings: DataFrame, options: Namespace) -> DataFrame:
    """Find the embeddings (vec_id, embedding) with the largest inner product for each query vector."""
    spark = embeddings.sparkSession
    settings = SearchSettings(options.hits, options.recall)
    index = MultiIndex.extend(
        embeddings, options.index or new_scratch_path(spark, "vectors")
    )
    queries = spark.read.parquet(options.queries)
    budget, recall = index.calibrate(queries, settings)
    print(
        f"visiting {budget} of {index.cell_sizes.sum()} entries finds {recall:.1%} of a sample's true neighbors"
    )
    return index.search(queries, settings, budget)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m nimbostar.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, handler: Callable[[DataFrame, Namespace], DataFrame]
    ) -> ArgumentParser:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.add_argument(
            "source", help="a Parquet table; documents have doc_id and text"
        )
        job.add_argument("target", help="a folder that does not exist yet")
        job.set_defaults(work=handler)
        return job

    add_job("extract", _extract)
    job = add_job("drop-toxic", _drop_toxic)
    job.add_argument(
        "--labels",
        help="a table of doc_id and toxic; without it, the built-in English lexicon is used",
    )
    job.add_argument(
        "--threshold",
        type=float,
        default=TOXIC_FROM,
        help="the score from which a document goes",
    )
    job = add_job("drop-copies", _drop_copies)
    job.add_argument(
        "--index",
        required=True,
        help="the absolute path of the digest index, made on first use",
    )
    job.add_argument("--buckets", type=int, help="the number of buckets of a new index")
    job.add_argument(
        "--compact",
        action="store_true",
        help="afterwards, make each bucket of the index one file",
    )
    job = add_job("drop-near-copies", _drop_near_copies)
    job.add_argument(
        "--threshold",
        type=float,
        default=Similarity.threshold,
        help="the least Jaccard index of a link",
    )
    job.add_argument("--shingle-words", type=int, default=Similarity.shingle_words)
    job = add_job("drop-leaks", _drop_leaks)
    job.add_argument("--benchmark", required=True, help="a table of item_id and text")
    job.add_argument(
        "--error-percent",
        type=int,
        default=MatchSettings.error_percent,
        help="of an item's words",
    )
    add_job("scan-licenses", _scan_licenses)
    add_job("score", _score).add_argument(
        "--train", help="the documents to learn from; by default the source"
    )
    job = add_job("count-tokens", _count_tokens)
    job.add_argument("--vocabulary", required=True, help="a byte-level tokenizer.json")
    job.add_argument(
        "--limit",
        type=int,
        default=CONTEXT_TOKENS,
        help="documents with more tokens are marked",
    )
    add_job("encode", _encode).add_argument(
        "--vocabulary", required=True, help="a .tiktoken file of ranks"
    )
    job = add_job("infill", _infill)
    job.add_argument("--seed", type=int, default=InfillSettings.seed)
    job.add_argument(
        "--percent",
        type=int,
        default=InfillSettings.percent,
        help="the share that is rearranged",
    )
    job.add_argument(
        "--unit",
        choices=("token", "character"),
        default=InfillSettings.unit,
        help="what is never cut",
    )
    job = add_job("search", _search)
    job.add_argument(
        "--index",
        help="the folder of an index to keep; earlier sources in it are searched too",
    )
    job.add_argument("--items", required=True, help="a table of item_id and text")
    job.add_argument("--hits", type=int, default=RankingSettings.hits)
    job = add_job("neighbors", _neighbors)
    job.add_argument(
        "--index",
        help="the folder of an index to keep; earlier sources in it are searched too",
    )
    job.add_argument("--queries", required=True, help="a table of vec_id and embedding")
    job.add_argument("--hits", type=int, default=SearchSettings.neighbors)
    job.add_argument(
        "--recall",
        type=float,
        default=SearchSettings.recall,
        help="the share of true neighbors to find",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and delete its intermediate tables on success. Exit if the target already exists."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session("nimbostar-corpus")
    if exists(spark, options.target):
        raise SystemExit(f"{options.target} exists already")
    with scratch_scope(spark):
        options.work(spark.read.parquet(options.source), options).write.parquet(
            options.target
        )
