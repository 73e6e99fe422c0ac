"""Corpus operators with production settings, each as a function of a session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Indexes and archives are written to new directories
under the session's shared scratch directory.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    get,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from nimbostar.llm import warc
from nimbostar.llm.byte_bpe import BytePairCodec, vocabulary_path
from nimbostar.llm.decontamination import Benchmark, find_contamination
from nimbostar.llm.exact_dedup import DigestIndex, mark_duplicates
from nimbostar.llm.html_text import extract_main_text
from nimbostar.llm.infilling import fill_in_middle, restore_text
from nimbostar.llm.jaccard_join import near_duplicate_groups
from nimbostar.llm.language_model import fit_suffix_tree, score_texts
from nimbostar.llm.licenses import scan_licenses
from nimbostar.llm.ranked_search import LexicalIndex
from nimbostar.llm.rows import in_fold
from nimbostar.llm.token_counts import TokenCounter, count_tokens
from nimbostar.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from nimbostar.llm.vector_search import MultiIndex
from nimbostar.sources.scratch import materialize, new_scratch_path

CONTEXT_TOKENS = 1024
TOXIC_FROM = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_digest_index(spark: SparkSession) -> DigestIndex:
    return DigestIndex(spark, new_scratch_path(spark, "digest-index"))


def _toxicity_test_fold() -> Column:
    return in_fold("doc_id", folds=4, fold=2)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    return fit_toxicity(documents, labels.filter(~_toxicity_test_fold()))


def tokens_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's packed token ids, with SHA-256 digests of the ids and of the decoded bytes."""
    tokens = BytePairCodec.from_file(vocabulary_path("byte_bpe_50k.tiktoken")).tokenize(
        documents
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokens.select("doc_id", "n_tokens", *digests, "packed_ids")


def _with_hex_digest(marks: DataFrame) -> DataFrame:
    return marks.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return _with_hex_digest(
        mark_duplicates(read_table(spark, sf_dir, "documents"), new_digest_index(spark))
    )


def incremental_exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the documents in two batches, split by id hash, and return each one's status at ingestion.

    The first batch populates a digest index, which is compacted and reopened. A text in the second batch is kept
    only if it is not yet indexed; otherwise its ``keep_id`` refers to the matching document in the first batch.
    """
    documents = read_table(spark, sf_dir, "documents")
    in_second_batch = in_fold("doc_id", folds=2, fold=1)
    first = mark_duplicates(
        documents.filter(~in_second_batch), index := new_digest_index(spark)
    )
    index.compact()
    second = mark_duplicates(
        documents.filter(in_second_batch), DigestIndex(spark, index.folder)
    )
    return _with_hex_digest(
        first.withColumn("delivery", lit(1)).union(
            second.withColumn("delivery", lit(2))
        )
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counter = TokenCounter.from_file(vocabulary_path("byte_bpe_50k.json"))
    return count_tokens(read_table(spark, sf_dir, "documents"), counter, CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree fitted on six sevenths of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold("doc_id", folds=7, fold=2)
    model = fit_suffix_tree(documents.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing host-level boilerplate."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, read them back and return the record metadata."""
    folder = new_scratch_path(spark, "archives")
    captures = warc.pages_as_captures(
        read_table(spark, sf_dir, "pages"), datetime.now(UTC)
    )
    warc.write_archives(warc.deduplicate(captures), folder)
    records = warc.read_archives(spark, folder).withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )
    resolved = warc.resolve_revisits(
        materialize(records.drop("payload"), "headers"), "payload_bytes"
    )
    return resolved.select(
        col("capture_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return tokens_with_digests(read_table(spark, sf_dir, "documents")).drop(
        "packed_ids"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    documents = read_table(spark, sf_dir, "documents")
    scores = score_toxicity(
        documents, toxicity_model(documents, read_table(spark, sf_dir, "labels"))
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _toxicity_test_fold().alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    benchmark = Benchmark(read_table(spark, sf_dir, "benchmark"))
    closest_match = get("matches", 0)
    return find_contamination(read_table(spark, sf_dir, "documents"), benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("edit_distance"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels and the word offsets of its first and last base phrase matches."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbors, by inner product, of every 20th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    index = MultiIndex.build(embeddings, new_scratch_path(spark, "vector-index"))
    return index.search(embeddings.filter(col("vec_id") % 20 == 0))


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the example and the restored text."""
    examples = fill_in_middle(read_table(spark, sf_dir, "documents"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restore_text("output", "form"), 256),
    }
    return examples.withColumns(digests).drop("output")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = LexicalIndex.build(
        read_table(spark, sf_dir, "documents"), new_scratch_path(spark, "lexical-index")
    )
    return index.search(read_table(spark, sf_dir, "benchmark"))
