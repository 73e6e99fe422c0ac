"""Exact deduplication against a persistent digest index, using only built-in Spark functions.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as an empty string. Within a
batch, the document with the largest id is kept. If a text is already indexed, the document recorded in the index
takes precedence.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    sha2,
    struct,
    translate,
    unhex,
)

from nimbostar.llm.rows import deduplicate_by_key
from nimbostar.operators.lookup import join_aggregate
from nimbostar.session import default_setting
from nimbostar.sources.files import read_marker, write_marker
from nimbostar.sources.scratch import materialize, new_scratch_path, save, scratch_scope

_INDEX_SCHEMA = "digest binary, keep_id bigint"
# Without this setting, Spark does not detect that a bucket is a single sorted file and sorts it again.
_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the normalized text."""
    return unhex(sha2(translate(coalesce(text, lit("")), _UPPER, _UPPER.lower()), 256))


class DigestIndex:
    """A Parquet table of ``digest`` and ``keep_id``, bucketed and sorted by digest. Ids are integers.

    Each batch is repartitioned to match the buckets and sort-merge joined, so the index is read once and never
    shuffled. Each batch appends a file to every bucket; ``compact`` merges them, which also avoids re-sorting the
    index. The bucket count is fixed when the index is created and defaults to ``spark.sql.shuffle.partitions``.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        recovery_path = read_marker(spark, self._marker)
        if not (
            bucket_count := read_marker(
                spark, f"{recovery_path or self.folder}/_buckets"
            )
        ):
            bucket_count = str(
                buckets or spark.conf.get("spark.sql.shuffle.partitions")
            )
            write_marker(spark, f"{self.folder}/_buckets", bucket_count)
        self.buckets = int(bucket_count)
        if recovery_path:
            self._overwrite_from(recovery_path)

    def read(self) -> DataFrame:
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def known(self, entries: DataFrame) -> DataFrame:
        """Return the index rows whose digest appears in ``entries``."""
        return self.read().join(self._bucketed(entries), "digest", "left_semi")

    def unseen(
        self, entries: DataFrame, known_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the entries whose digest is not in the index, partitioned to match its buckets.

        Pass the result of ``known(entries)`` as ``known_df`` to avoid reading the rest of the index.
        """
        index_df = (
            self.read().hint("merge") if known_df is None else self._bucketed(known_df)
        )
        return self._bucketed(entries).join(index_df, "digest", "left_anti")

    def add(self, entries: DataFrame) -> DataFrame:
        """Append entries with new digests and return the existing index rows for the rest.

        ``entries`` must be unique by digest. Safe to retry after a failure.
        """
        with default_setting(self.spark, _BUCKET_ORDERING_CONF, "true"):
            known_df = materialize(self.known(entries), "known-digests")
        with self._in_catalog() as table_name:
            self.unseen(entries, known_df).select("digest", "keep_id").write.insertInto(
                table_name
            )
        return known_df

    def compact(self) -> None:
        """Rewrite each bucket as one sorted file. An interrupted rewrite is completed when the index is next opened."""
        with scratch_scope(self.spark):
            save(
                self.read(),
                staging_path := new_scratch_path(
                    self.spark, "digests", f"{self.folder}_redo"
                ),
            )
            write_marker(self.spark, f"{staging_path}/_buckets", str(self.buckets))
            self._overwrite_from(staging_path)

    @property
    def _marker(self) -> str:
        return f"{self.folder}_redo/pending"

    def _overwrite_from(self, staging_path: str) -> None:
        write_marker(self.spark, self._marker, staging_path)
        with self._in_catalog() as table_name:
            staged_df = self.spark.read.schema(_INDEX_SCHEMA).parquet(staging_path)
            staged_df.repartition(self.buckets, "digest").write.insertInto(
                table_name, overwrite=True
            )
        write_marker(self.spark, f"{self.folder}/_buckets", str(self.buckets))
        write_marker(self.spark, self._marker, "")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, "digest").hint("merge")

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name.

        Spark only reads bucketing metadata from the catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{folder}}",
            folder=self.folder,
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def mark_duplicates(
    documents: DataFrame,
    index: DigestIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a batch's new digests to the index and flag the rows to keep.

    Returns the id, ``keep_id``, ``group_size`` (rows in this batch with the same digest), ``kept`` and ``digest``.
    Null ids rank lowest. Rows with the same id and text are treated as one document: they all count toward
    ``group_size`` and get the same ``kept`` flag. Reprocessing a batch is idempotent.
    """
    digest = text_digest(documents[text_column]).alias("digest")
    digests = materialize(
        documents.select(documents[id_column].alias("id"), digest), "digests"
    )
    # Materialize, or Spark may push the anti join below the aggregate and send all duplicates of a text to one task.
    entries = materialize(
        digests.groupBy("digest").agg(
            F.max("id").alias("id"), count("*").alias("group_size")
        ),
        "texts",
    )
    known_df = index.add(entries.withColumnRenamed("id", "keep_id")).withColumn(
        "is_known", lit(True)
    )
    groups = entries.join(known_df, "digest", "left").withColumn(
        "keep_id", expr("if(is_known, keep_id, id)")
    )
    return join_aggregate(digests, groups.drop("id"), ["digest"]).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    index: DigestIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one row for each text this batch contributes to the index, even if that row is repeated.

    Ties between rows with the same id and digest go to the row whose values sort first as strings.
    """

    def build_dedup_key(doc_id: Column, digest: Column) -> Column:
        return struct(doc_id.alias("id"), digest.alias("digest"))

    marked_df = mark_duplicates(documents, index, id_column, text_column)
    kept_keys = marked_df.filter("kept").select(
        build_dedup_key(marked_df[id_column], marked_df["digest"])
    )
    return deduplicate_by_key(
        documents,
        build_dedup_key(documents[id_column], text_digest(documents[text_column])),
        kept_keys,
    )
