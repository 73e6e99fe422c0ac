"""Corpus pipeline: remove toxic, duplicate and contaminated documents, then tokenize the rest.

Each stage takes a session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All but the last return the retained documents with every input column, regardless of
column names. Every stage processes full texts of any length and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from nimbostar.llm.decontamination import Benchmark, drop_contaminated
from nimbostar.llm.exact_dedup import drop_exact_duplicates
from nimbostar.llm.jaccard_join import drop_near_duplicates
from nimbostar.llm.queries import (
    TOXIC_FROM,
    new_digest_index,
    read_table,
    tokens_with_digests,
    toxicity_model,
)
from nimbostar.llm.toxicity import drop_toxic
from nimbostar.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity lexicon on the labelled documents and drop every document it flags.

    Null and empty texts are kept. Each row is scored on its text alone, regardless of its id or duplicates.
    """
    return drop_toxic(
        docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")), TOXIC_FROM
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on exact text, keeping the document with the largest id.

    Null and empty texts are treated as equal. A null id is kept only if its text has no non-null id.
    Identical rows collapse to one.
    """
    return drop_exact_duplicates(docs, new_digest_index(spark))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Texts without words never match. A null id is kept only if its group has no non-null id.
    Identical rows collapse to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null texts, empty texts and duplicates of clean rows are kept."""
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests to verify a lossless round trip.

    Returns one row per input row. Null and empty texts produce no tokens.
    """
    return tokens_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
