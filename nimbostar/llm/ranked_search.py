"""Top-k document retrieval for a set of queries, using BM25 with integer scores.

Terms are runs of digits, letters and non-ASCII characters, with A to Z lowercased. The corpus is indexed once, in
*segments* of a few thousand documents, which keeps posting lists short and stops common terms becoming hot keys.

In each segment, the bitmaps of the query terms are transposed into one *mask* per document, recording which of the
terms it contains. Documents with the same mask share an upper bound on their score. Masks are evaluated in descending
order of that bound until none can enter the current top k. The result is identical to exhaustive scoring.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from nimbostar.llm.batches import (
    Words,
    balanced_slices,
    to_list_array,
    to_bytes_and_offsets,
    run_indices,
    is_run_start,
)
from nimbostar.llm.rows import top_k_per_query, exclude_known_ids
from nimbostar.sources.files import exists
from nimbostar.sources.scratch import new_scratch_path, save

_SEGMENT_BYTES, _SEGMENT_DOCUMENTS = 8 << 20, 4096
_SCORING_BATCH_SIZE = 128

# Lowercases ASCII letters and maps non-alphanumeric ASCII bytes to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# The bits of each byte value, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)

# Sentinel that counts every term occurrence, so its postings give the document lengths and corpus totals.
_ANY_TERM = ""
_PLACE, _COUNT = np.uint16, np.uint32


@dataclass(frozen=True)
class RankingSettings:
    """BM25 scoring and search parameters.

    Given N documents with L terms in total, a term with document frequency df has the IDF weight
    w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has the length norm m = 100 - b + b n N div L.
    Each query term, including repeats, with term frequency tf adds w (10^9 tf div (1000 tf + k m)) to the score.
    """

    hits: int = 10
    saturation_tenths: int = 8
    """k: term frequency saturation, in tenths. Higher values give repeated terms in a document more weight."""
    length_percent: int = 75
    """b: strength of document length normalization, from 0 to 100."""
    block_bytes: int = 2 << 20
    """Approximate bytes of query text that tasks hold at once. Each additional block rescans the index."""

    def __post_init__(self):
        if (
            self.hits < 1
            or self.saturation_tenths < 0
            or not 0 <= self.length_percent <= 100
        ):
            raise ValueError(
                "hits must be at least 1, the saturation at least 0 and the length share a percentage"
            )


def tokenize_terms(texts: pa.Array) -> Words:
    utf8, offsets = to_bytes_and_offsets(texts.fill_null(""))
    normalized = pa.py_buffer(utf8.tobytes().translate(_BYTE_NORMALIZATION_TABLE))
    return Words.of(
        pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _build_postings(segment_id: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    """Build a segment's postings, one row per term. Document ordinals follow id order, so they can break ties."""
    documents, n_docs = documents.sort_by("id"), len(documents)
    words = tokenize_terms(documents["text"])
    keys, counts = np.unique(
        words.codes.astype(np.int64) * n_docs + run_indices(words.per_text),
        return_counts=True,
    )
    terms, ordinals = np.divmod(keys, n_docs)
    nonempty_docs = np.flatnonzero(words.per_text)
    doc_freqs = np.append(len(nonempty_docs), np.bincount(terms))
    return pa.record_batch(
        {
            "segment": np.full(len(doc_freqs), segment_id),
            "term": pa.concat_arrays([pa.array([_ANY_TERM]), words.distinct]),
            "holders": doc_freqs,
            "occurrences": np.append(len(words.codes), np.bincount(words.codes)),
            "places": _to_binary_array(
                np.append(nonempty_docs, ordinals).astype(_PLACE), doc_freqs
            ),
            "counts": _to_binary_array(
                np.append(words.per_text[nonempty_docs], counts).astype(_COUNT),
                doc_freqs,
            ),
            "ids": to_list_array(
                documents["id"], n_docs * (np.arange(len(doc_freqs)) == 0)
            ),
        }
    )


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = (
            pc.binary_length(batch["text"])
            .fill_null(0)
            .to_numpy()
            .clip(_SEGMENT_BYTES // _SEGMENT_DOCUMENTS)
        )
        return (batch[part] for part in balanced_slices(sizes, _SEGMENT_BYTES))

    base_id = TaskContext.get().partitionId() << 32
    for segment_id, documents in enumerate(
        (segment for batch in batches for segment in split_batch(batch)), base_id
    ):
        yield _build_postings(segment_id, documents)


def _build_inverted_index(texts: DataFrame) -> DataFrame:
    schema = (
        "segment bigint, term string, holders bigint, occurrences bigint, places binary, counts binary, "
        f"ids array<{texts.schema['id'].dataType.simpleString()}>"
    )
    return texts.mapInArrow(_index_partition, schema)


class Segment:
    """One segment's postings for a subset of terms. Terms are identified by ``code``, which is 0 for ``_ANY_TERM``."""

    def __init__(
        self,
        postings: pa.Table,
        documents: int,
        occurrences: int,
        settings: RankingSettings,
    ):
        postings = postings.sort_by("code")
        self.ids = postings["ids"][0].values
        self.scored = 0
        self._settings = settings
        self._codes = postings["code"].to_numpy()
        doc_freqs = postings["holders"].to_numpy()
        terms = run_indices(doc_freqs)
        ordinals = to_bytes_and_offsets(postings["places"].combine_chunks())[0].view(
            _PLACE
        )
        self._uses = terms.astype(np.int64) * len(self.ids) + ordinals
        self._counts = (
            to_bytes_and_offsets(postings["counts"].combine_chunks())[0]
            .view(_COUNT)
            .astype(np.int64)
        )

        # Use Python integers, since the product can overflow 64 bits in a large corpus.
        doc_lengths = self._counts[: doc_freqs[0]].astype(object)
        b = settings.length_percent
        self._norms = np.zeros(len(self.ids), np.int64)
        self._norms[ordinals[: doc_freqs[0]]] = (
            100 - b + b * documents * doc_lengths // occurrences
        )

        self._bitmaps = np.zeros((len(doc_freqs), len(self.ids) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            self._bitmaps,
            (terms, ordinals >> 3),
            (1 << (ordinals & 7)).astype(np.uint8),
        )
        starts = np.cumsum(doc_freqs) - doc_freqs
        max_tf = np.maximum.reduceat(self._counts, starts)
        min_norm = np.minimum.reduceat(self._norms[ordinals], starts)
        self._ceilings = self._impacts(max_tf, min_norm)

    def best(
        self, codes: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ordinals and scores of the top-k documents for the given distinct, weighted terms."""
        terms = np.searchsorted(self._codes, codes).clip(max=len(self._codes) - 1)
        terms, weights = (
            values[self._codes[terms] == codes] for values in (terms, weights)
        )
        ordinals = scores = np.empty(0, np.int64)
        if not len(terms):
            return ordinals, scores
        masks = self._masks(terms)
        sorted_docs, upper_bounds = _sort_by_upper_bound(
            masks, weights * self._ceilings[terms]
        )
        for start in range(0, len(sorted_docs), _SCORING_BATCH_SIZE):
            # The threshold is inclusive: a document that ties with the last hit may have a smaller id.
            threshold = scores[-1] if len(scores) == self._settings.hits else 1
            if upper_bounds[start] < threshold:
                break
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            candidates = sorted_docs[batch][upper_bounds[batch] >= threshold]
            ordinals = np.append(ordinals, candidates)
            scores = np.append(
                scores, self._scores(candidates, masks[:, candidates], terms, weights)
            )
            top_k = np.lexsort((ordinals, -scores))[: self._settings.hits]
            ordinals, scores = ordinals[top_k], scores[top_k]
        return ordinals[scores > 0], scores[scores > 0]

    def _masks(self, terms: np.ndarray) -> np.ndarray:
        """Build a bitmask per document, as a column of bytes, with bit i set if it contains the i-th term."""
        masks = np.empty((math.ceil(len(terms) / 8), len(self.ids)), np.uint8)
        for byte_index, row in enumerate(masks):
            bitmaps = self._bitmaps[terms[8 * byte_index :][:8]]
            present = np.unpackbits(bitmaps, axis=1, count=len(row), bitorder="little")
            np.bitwise_or.reduce(
                present << np.arange(len(present), dtype=np.uint8)[:, None], out=row
            )
        return masks

    def _scores(
        self,
        ordinals: np.ndarray,
        masks: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        self.scored += len(ordinals)
        term_idx, doc_idx = (
            np.unpackbits(masks, axis=0, bitorder="little").view(bool).nonzero()
        )
        term_freqs = self._counts[
            np.searchsorted(
                self._uses, terms[term_idx] * len(self.ids) + ordinals[doc_idx]
            )
        ]
        scores = np.zeros(len(ordinals), np.int64)
        np.add.at(
            scores,
            doc_idx,
            weights[term_idx]
            * self._impacts(term_freqs, self._norms[ordinals][doc_idx]),
        )
        return scores

    def _impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self._settings.saturation_tenths * norms)
        )


def _sort_by_upper_bound(
    masks: np.ndarray, max_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return document ordinals and their score upper bounds, highest bound first.

    Each bound is computed once per distinct mask, as the sum of the maximum scores of its terms.
    """
    mask_order = np.lexsort(masks)
    is_group_start = is_run_start(*masks[:, mask_order])
    upper_bounds = np.zeros(is_group_start.sum(), np.int64)
    for byte_index, row in enumerate(masks[:, mask_order[is_group_start]]):
        byte_max_scores = max_scores[8 * byte_index :][:8]
        upper_bounds += (_BYTE_TO_BITS[:, : len(byte_max_scores)] @ byte_max_scores)[
            row
        ]
    upper_bounds = upper_bounds[np.cumsum(is_group_start) - 1]
    descending_order = np.argsort(-upper_bounds)
    return mask_order[descending_order], upper_bounds[descending_order]


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted inverted index with one row per segment and term.

    Every corpus row is a document, including duplicates. Documents without terms are excluded from the corpus
    statistics and never match.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "LexicalIndex":
        """Index the full text of every document into a new directory, in one pass without a shuffle."""
        postings = _build_inverted_index(
            documents.select(id_column, text_column).toDF("id", "text")
        )
        postings.write.parquet(folder)
        return cls(documents.sparkSession.read.schema(postings.schema).parquet(folder))

    @classmethod
    def extend(
        cls,
        documents: DataFrame,
        folder: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "LexicalIndex":
        """Append a batch to the index in ``folder``, creating it if needed. Existing segments are not rewritten.

        Corpus statistics are aggregated at query time, so results match those of a single index over all batches.
        Rows whose id is already indexed, including null, are skipped, so an interrupted job is safe to rerun.
        """
        spark = documents.sparkSession
        texts = documents.select(id_column, text_column).toDF("id", "text")
        base_id = 0
        if exists(spark, f"{folder}/*.parquet"):
            segments = cls.open(spark, folder).postings.filter(col("term") == _ANY_TERM)
            texts = exclude_known_ids(texts, segments.select(explode("ids")))
            base_id = (segments.agg(F.max("segment")).first()[0] or 0) + 1
        postings = _build_inverted_index(texts).withColumn(
            "segment", col("segment") + base_id
        )
        # Keep each segment in one file so that an interrupted commit cannot leave a partial segment.
        postings.write.option("maxRecordsPerFile", 0).parquet(folder, mode="append")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "LexicalIndex":
        return cls(spark.read.parquet(folder))

    def search(
        self,
        queries: DataFrame,
        settings: RankingSettings = RankingSettings(),
        id_column: str = "item_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each query's top hits with a positive score: query id, 1-based ``rank``, ``doc_id`` and ``score``.

        Ties are broken by ascending document id, nulls last. A query without terms has no hits. Queries are
        deduplicated, and different texts with the same id are ranked independently.
        """
        queries = (
            queries.select(id_column, text_column).toDF("item_id", "text").distinct()
        )
        n_blocks = (
            queries.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // settings.block_bytes + 1
        folder = new_scratch_path(queries.sparkSession, "hits")
        block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        for block_id in range(n_blocks):
            block_hits = self._search_block(
                queries.filter((block == block_id) & (col("text") != "")), settings
            )
            hits = save(block_hits, f"{folder}/block={block_id}")
        hits = queries.sparkSession.read.schema(hits.schema).parquet(folder)
        return hits.select("item_id", "rank", "id", "score").toDF(
            id_column, "rank", "doc_id", "score"
        )

    def _search_block(self, block: DataFrame, settings: RankingSettings) -> DataFrame:
        queries = block.toArrow()
        query_ids = queries["item_id"].combine_chunks()
        words = tokenize_terms(queries["text"].combine_chunks())
        vocab = pa.concat_arrays([pa.array([_ANY_TERM]), words.distinct])
        query_terms = block.sparkSession.createDataFrame(
            pa.table({"term": vocab, "code": np.arange(len(vocab))})
        )
        postings = (
            self.postings.filter("holders > 0")
            .join(broadcast(query_terms), "term")
            .drop("term")
        )

        totals = (
            postings.groupBy("code")
            .agg(F.sum("holders"), F.sum("occurrences"))
            .toArrow()
        )
        doc_freqs, occurrences = np.zeros((2, len(vocab)), np.int64)
        doc_freqs[totals[0].to_numpy()], occurrences[totals[0].to_numpy()] = (
            totals[1].to_numpy(),
            totals[2].to_numpy(),
        )
        n_docs = int(doc_freqs[0])
        total_terms = int(occurrences[0])
        idf = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

        keys = (
            run_indices(words.per_text).astype(np.int64) * len(vocab) + words.codes + 1
        )
        keys, term_freqs = np.unique(keys, return_counts=True)
        query_indices, codes = np.divmod(keys, len(vocab))
        weights = term_freqs * idf[codes]
        offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1))

        def search_segment(segment_postings: pa.Table) -> pa.Table:
            segment = Segment(segment_postings, n_docs, total_terms, settings)
            hits = [
                segment.best(codes[start:stop], weights[start:stop])
                for start, stop in pairwise(offsets)
            ]
            query_idx = run_indices(
                np.array([len(ordinals) for ordinals, _ in hits], np.int64)
            )
            ordinals, scores = np.hstack([np.empty((2, 0), np.int64), *hits])
            columns = [
                query_idx,
                query_ids.take(query_idx),
                segment.ids.take(ordinals),
                scores,
            ]
            return pa.table(columns, ["item", "item_id", "id", "score"])

        query_id_type = block.schema["item_id"].dataType
        doc_id_type = postings.schema["ids"].dataType.elementType
        schema = f"item int, item_id {query_id_type.simpleString()}, id {doc_id_type.simpleString()}, score bigint"
        return top_k_per_query(
            postings.groupBy("segment").applyInArrow(search_segment, schema),
            ["item"],
            settings.hits,
        )
