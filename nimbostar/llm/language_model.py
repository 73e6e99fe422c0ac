"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia").

Each text is tokenized into ASCII-lowercased words followed by an end token, so an empty text has one token.
Tokens and contexts are identified by 64-bit hashes.

The root is an add-one smoothed unigram model over the full vocabulary. Every other node is a context of one or more
tokens. It stores explicit probabilities for tokens that follow it at least ``min_count`` times and backs off to its
parent (the context without its oldest token) for the rest. A node is retained only if its distribution diverges
enough from its parent's. Each token is scored using the longest retained context that precedes it.

The tree grows with the corpus, so it is counted, pruned and stored as tables, and texts are scored by joining on the
hashes. Counts, lookups and lookup results are shuffled in packed blocks, whose number depends only on the token count.
Two bounded-size optimizations are shipped with the tasks, and neither affects results: a cache of the most frequent
n-grams, which would be hot join keys, and a Bloom filter, which drops n-grams that cannot match before the shuffle.

Tokenizing and hashing use many times a text's size in off-heap memory. Each task therefore processes about 1 MB of
whole texts at a time and buffers only the hashes it will count or look up.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    log,
    log10,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from nimbostar.llm.batches import (
    Words,
    run_indices,
    run_positions,
    mix64,
    is_run_start,
    text_slices,
)
from nimbostar.llm.packed_shuffle import (
    BLOCK_SCHEMA,
    PackedShuffle,
    rebatch_arrays,
    fast_mod,
    small_arrow_batches,
)
from nimbostar.schema import ddl
from nimbostar.sources.scratch import (
    materialize,
    new_scratch_path,
    save_with_metrics,
    scratch_scope,
)

_END, _NO_GRAM = 1, 0
_BYTES_SPLIT_AT_ONCE = 1 << 20
_WORDS_COUNTED_AT_ONCE = 1 << 20
_SEQUENCES_COUNTED_AT_ONCE = 1 << 17
_TOKENS_PER_SHARD = 1 << 21
_SEQUENCES_PER_SHARD = _TEXTS_PER_SHARD = 1 << 19
_FILTER_BLOCKS = 1 << 21
_PILE_BITS = 4
_RECORDS_PER_PILE = _TOKENS_PER_SHARD >> _PILE_BITS

# Record kinds that a shard receives during scoring, in processing order.
_MODEL, _LOOKUPS, _SUMS = range(3)
# Score terms per n-gram occurrence, and totals per text. Both are shuffled as doubles reinterpreted as int64.
_TERMS = ["known", "logs", "lift"]
_TOTALS = ["copies", "tokens", *_TERMS]


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 3
    """Maximum context length, in tokens."""
    min_count: int = 4
    """Minimum times a token must follow a context to get an explicit probability, regardless of corpus size."""
    discount: float = 0.75
    """Absolute discount applied to each such count to reserve probability mass for unseen tokens. At most 1."""
    smoothing: float = 10.0
    """Weight of the parent's distribution in a context's distribution, as a pseudo-count. Must be positive."""
    min_divergence: float = 2.0
    """Pruning threshold for a context's count times KL divergence from its parent, in nats per explicit probability."""
    hot_share: float = 5e-6
    """N-grams whose count reaches this fraction of training tokens are shipped with the tasks. No effect on scores."""


@dataclass(frozen=True)
class _BloomFilter:
    """Bloom filter over a table's hashes. Past the size cap, more entries only raise the false positive rate."""

    blocks: np.ndarray

    @classmethod
    def of(cls, ngrams_df: DataFrame, rows: int) -> "_BloomFilter":
        blocks = np.zeros(min(rows // 4 + 1, _FILTER_BLOCKS), np.int64)
        block = pmod(shiftright("gram", 12), lit(len(blocks))).alias("block")
        bits = expr(
            "shiftleft(1L, int(gram & 63)) | shiftleft(1L, int(shiftright(gram, 6) & 63))"
        )
        nonzero_blocks = (
            ngrams_df.groupBy(block).agg(bit_or(bits).alias("bits")).toArrow()
        )
        blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(blocks)

    def passes(self, ngrams: np.ndarray) -> np.ndarray:
        bits = (1 << (ngrams & 63)) | (1 << ((ngrams >> 6) & 63))
        return (
            self.blocks.take(fast_mod(ngrams >> 12, len(self.blocks))) & bits == bits
        ) & (ngrams != _NO_GRAM)


@dataclass(frozen=True)
class SuffixTreeModel:
    sequences: DataFrame
    """All words, plus every longer n-gram that affects a score. Columns: ``gram``, ``count``, ``is_word``, ``lift``.

    ``lift`` is one occurrence's contribution to a text's log10 probability. Each context contributes only its delta
    from its parent, so the lifts at a token sum to the difference between the root and the longest retained context.
    """
    train_tokens: int
    distinct_tokens: int
    retained: list[int]
    hot: pd.DataFrame
    stored: _BloomFilter
    size: int

    def contexts_by_depth(self) -> list[int]:
        """Return the number of retained contexts at each depth, starting at depth 1."""
        return self.retained


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes(), np.cumsum(words.per_text), _END),
        words.per_text + 1,
    )


def _combine_ngram_hashes(contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Compute each n-gram's hash from the hashes of its (n-1)-token prefix and suffix."""
    return mix64(contexts) + shorter


def _iter_ngram_hashes(
    tokens: np.ndarray, lengths: np.ndarray, max_depth: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield per-token hashes of the context, the n-gram and its (n-1)-token suffix, for each depth in turn.

    Each text is treated as starting after an end token, and contexts never extend past that boundary.
    """
    positions = run_positions(lengths)
    suffixes = tokens
    for depth in range(1, max_depth + 1):
        contexts = np.roll(suffixes, 1)
        ngrams = _combine_ngram_hashes(contexts, suffixes)
        crosses_boundary = positions < depth - 1
        contexts[crosses_boundary] = ngrams[crosses_boundary] = _NO_GRAM
        yield contexts, ngrams, suffixes
        suffixes = ngrams


def _token_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield from map(_tokens, text_slices(batch["text"], _BYTES_SPLIT_AT_ONCE))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in rebatch_arrays(
        (tokens for tokens, _ in _token_slices(batches)), _WORDS_COUNTED_AT_ONCE
    ):
        words, counts = np.unique(tokens, return_counts=True)
        yield pa.record_batch({"gram": words, "count": counts})


def _group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes and the start offset of each group of equal hashes in that order.

    ``sort`` is much faster than ``argsort``, so the indices are packed into the low bits of the hashes. A fallback
    sort fixes the order of hashes that differ only in those bits.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint32)
    order.sort()
    order &= index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, np.flatnonzero(is_run_start(sorted_hashes))


def _sum_by_hash(records: np.ndarray, sum_fields: slice, dtype: type) -> np.ndarray:
    """Return one record per hash, summing ``sum_fields``. All other fields must be determined by the hash."""
    order, group_starts = _group_by_hash(records[0])
    totals = records.take(order[group_starts], axis=1)
    for total, values in zip(
        totals[sum_fields].view(dtype), records[sum_fields].view(dtype)
    ):
        np.add.reduceat(values[order], group_starts, out=total)
    return totals


def _aggregate_incrementally(
    chunks: Iterator[tuple[int, np.ndarray]], sum_fields: slice, dtype: type
) -> Iterator[np.ndarray]:
    """Aggregate a shard's records as they arrive, so a frequent hash uses no more memory than a rare one.

    Records are bucketed by the high bits of their hash, and only one bucket is copied and sorted at a time.
    """
    buckets = [[] for _ in range(1 << _PILE_BITS)]
    free_slots = [_RECORDS_PER_PILE] * len(buckets)
    for _, records in chunks:
        bucket_ids = (records[0].view(np.uint64) >> (64 - _PILE_BITS)).astype(np.uint8)
        bucket_ends = np.cumsum(np.bincount(bucket_ids))
        for bucket_id, indices in enumerate(
            np.split(np.argsort(bucket_ids, kind="stable"), bucket_ends[:-1])
        ):
            if len(indices):
                buckets[bucket_id].append(records.take(indices, axis=1))
                free_slots[bucket_id] -= len(indices)
            if free_slots[bucket_id] < 0:
                totals = _sum_by_hash(np.hstack(buckets[bucket_id]), sum_fields, dtype)
                buckets[bucket_id], free_slots[bucket_id] = [totals], max(
                    _RECORDS_PER_PILE, totals.shape[1]
                )
    return (
        _sum_by_hash(np.hstack(bucket), sum_fields, dtype)
        for bucket in buckets
        if bucket
    )


def _candidate_ngrams(
    depth: int, frequent_filter: _BloomFilter, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an (n-gram, context) record for each occurrence of a potentially frequent n-gram at ``depth``.

    An n-gram cannot occur more often than its (n-1)-token prefix or suffix, so both must pass ``frequent_filter``.
    """
    *_, (contexts, ngrams, suffixes) = _iter_ngram_hashes(tokens, lengths, depth)
    candidates = frequent_filter.passes(suffixes)
    candidates = np.flatnonzero(
        candidates & np.roll(candidates, 1) & (ngrams != _NO_GRAM)
    )
    return np.stack([ngrams[candidates], contexts[candidates]])


def _count_by_hash(records: np.ndarray) -> np.ndarray:
    """Deduplicate records by hash and append each hash's occurrence count as a new field."""
    order, group_starts = _group_by_hash(records[0])
    return np.vstack(
        [
            records.take(order[group_starts], axis=1),
            np.diff(group_starts, append=len(order)),
        ]
    )


def _count_frequent_ngrams(
    texts: DataFrame,
    depth: int,
    frequent_filter: _BloomFilter,
    tokens: int,
    min_count: int,
) -> DataFrame:
    """Return exact counts for the n-grams with a ``depth``-token context that occur at least ``min_count`` times."""
    shuffle = _shuffle_for(texts, tokens // _TOKENS_PER_SHARD)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = (
            _candidate_ngrams(depth, frequent_filter, *token_slice)
            for token_slice in _token_slices(batches)
        )
        return shuffle.pack(
            map(_count_by_hash, rebatch_arrays(candidates, _SEQUENCES_COUNTED_AT_ONCE))
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for totals in _aggregate_incrementally(
            shuffle.unpack(batches), slice(2, 3), np.int64
        ):
            ngrams, contexts, counts = totals.compress(totals[2] >= min_count, axis=1)
            suffixes = ngrams - mix64(contexts)
            yield pa.record_batch(
                {
                    "gram": ngrams,
                    "context": contexts,
                    "shorter": suffixes,
                    "count": counts,
                }
            )

    partial_counts_df = shuffle.deliver(texts.mapInArrow(count_partition, BLOCK_SCHEMA))
    return partial_counts_df.mapInArrow(
        merge_counts, "gram bigint, context bigint, shorter bigint, count bigint"
    )


def _shuffle_for(rows: DataFrame, full_shards: int) -> PackedShuffle:
    return PackedShuffle(
        max(full_shards + 1, rows.sparkSession.sparkContext.defaultParallelism)
    )


def _partition_for_write(rows: DataFrame, sequences: int) -> DataFrame:
    """Coalesce to a partition count sized for ``sequences`` n-grams, targeting at least one partition per core.

    Each output file needs its own writer buffers, and on local disk Hadoop forks processes from the executor per file.
    """
    return rows.coalesce(_shuffle_for(rows, sequences // _SEQUENCES_PER_SHARD).shards)


def _save_and_count(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    saved_df, metrics = save_with_metrics(rows, path, rows_saved=F.count("*"))
    return saved_df, metrics["rows_saved"]


def _release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC. Spark deletes finished shuffle files only after a GC, which may not run for 30 minutes."""
    spark._jvm.System.gc()


def _grow_level(
    ngrams_df: DataFrame, prev_level_df: DataFrame, size: int, settings: TreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Smooth and prune the contexts at one depth.

    ``prev_level_df`` holds the count and probability of the frequent (n-1)-grams. Returns the retained contexts, each
    with its backoff lift for tokens that have no explicit probability, and the n-grams with their probability and
    residual lift. N-grams whose context is pruned inherit the parent's probability.
    ``size`` is an upper bound on the combined row count of the two tables.
    """
    count, context_count, num_entries, own_prob, parent_prob = map(
        col, ("count", "seen", "entries", "own", "inherited")
    )
    parents_df = prev_level_df.select(
        col("gram").alias("shorter"), col("probability").alias("inherited")
    )
    contexts_df = ngrams_df.groupBy("context").agg(F.count("*").alias("entries"))
    contexts_df = contexts_df.join(
        prev_level_df.select(col("gram").alias("context"), count.alias("seen")),
        "context",
    )
    parent_weight = settings.smoothing + settings.discount * num_entries
    smoothed_prob = (count - settings.discount + parent_weight * parent_prob) / (
        context_count + settings.smoothing
    )
    # A derived join key forces a shuffle on both sides, so Spark can split a skewed context. Integers sort fastest.
    join_key = bitwise_not("context").alias("key")
    ngrams_df = (
        ngrams_df.join(parents_df, "shorter")
        .select("*", join_key)
        .join(contexts_df.select(join_key, num_entries, context_count), "key")
    )
    ngrams_df = ngrams_df.select(
        "gram", "context", count, context_count, parent_prob, smoothed_prob.alias("own")
    )
    ngrams_df = materialize(_partition_for_write(ngrams_df, size), "smoothed")

    backoff_weight = (1 - F.sum(own_prob)) / (1 - F.sum(parent_prob))
    kl_divergence = F.sum(own_prob * log(own_prob / parent_prob)) + (
        1 - F.sum(own_prob)
    ) * log(backoff_weight)
    nodes_df = ngrams_df.groupBy("context").agg(
        F.max(context_count).alias("count"),
        log10(backoff_weight).alias("lift"),
        (
            F.max(context_count) * kl_divergence
            >= settings.min_divergence * F.count("*")
        ).alias("retained"),
    )
    nodes_df = materialize(
        _partition_for_write(nodes_df.where("retained"), size), "contexts"
    )

    level_df = ngrams_df.join(nodes_df.drop("count"), "context", "left").select(
        "gram",
        count,
        when(col("retained"), own_prob).otherwise(parent_prob).alias("probability"),
        (log10(own_prob / parent_prob) - col("lift")).alias("lift"),
    )
    return nodes_df.withColumnRenamed("context", "gram"), materialize(
        _partition_for_write(level_df, size), "level"
    )


def fit_suffix_tree(
    documents: DataFrame,
    settings: TreeSettings = TreeSettings(),
    text_column: str = "text",
) -> SuffixTreeModel:
    """Fit the model on all tokens of all rows, with one scan per n-gram length. Rows are not deduplicated.

    Counts are exact, so the model does not depend on how the input is partitioned.
    """
    spark = documents.sparkSession
    texts_df = documents.select(documents[text_column].alias("text"))
    count = col("count")
    model_path = new_scratch_path(spark, "suffix-tree")
    with scratch_scope(spark), small_arrow_batches(spark):
        words_df = texts_df.mapInArrow(_count_words, "gram bigint, count bigint")
        words_df, metrics = save_with_metrics(
            words_df.groupBy("gram").agg(F.sum(count).alias("count")),
            new_scratch_path(spark, "word-counts"),
            tokens=coalesce(F.sum(count), lit(0)),
            distinct=F.count("*"),
        )
        train_tokens = metrics["tokens"]
        distinct_tokens = metrics["distinct"]
        level_df = words_df.withColumn(
            "probability", (count + 1) / (train_tokens + distinct_tokens + 1)
        )
        level_df, level_sizes = level_df.where(count >= settings.min_count), [
            distinct_tokens
        ]
        model_dfs, retained_counts = [
            words_df.select(
                "gram", count, lit(True).alias("is_word"), lit(0.0).alias("lift")
            )
        ], []
        for depth in range(1, settings.max_depth + 1):
            frequent_filter = _BloomFilter.of(level_df, level_sizes[-1])
            ngrams_df = _count_frequent_ngrams(
                texts_df, depth, frequent_filter, train_tokens, settings.min_count
            )
            ngrams_df, row_count = _save_and_count(
                ngrams_df, new_scratch_path(spark, "sequence-counts")
            )
            _release_shuffles(spark)
            if not row_count:
                break
            level_sizes.append(row_count)
            nodes_df, level_df = _grow_level(
                ngrams_df, level_df, sum(level_sizes[-2:]), settings
            )
            model_dfs += [
                df.select("gram", count, lit(False), "lift").dropna()
                for df in (nodes_df, level_df)
            ]
            retained_counts.append(nodes_df.count())
            _release_shuffles(spark)
        agg_exprs = (
            F.max(count).alias("count"),
            F.max("is_word").alias("is_word"),
            F.sum("lift").alias("lift"),
        )
        sequences_df = (
            reduce(DataFrame.union, model_dfs).groupBy("gram").agg(*agg_exprs)
        )
        sequences_df, row_count = _save_and_count(
            _partition_for_write(sequences_df, sum(level_sizes)), model_path
        )
    hot_terms = _index_score_terms(
        sequences_df.where(count >= settings.hot_share * train_tokens).toArrow()
    )
    model_filter = _BloomFilter.of(sequences_df, row_count)
    _release_shuffles(spark)
    return SuffixTreeModel(
        sequences_df,
        train_tokens,
        distinct_tokens,
        retained_counts,
        hot_terms,
        model_filter,
        row_count,
    )


def _index_score_terms(sequences: pa.Table | pa.RecordBatch) -> pd.DataFrame:
    """Build a lookup table of ``_TERMS`` indexed by n-gram hash."""
    ngram, count, is_word, lift = (
        np.asarray(sequences[name]) for name in ("gram", "count", "is_word", "lift")
    )
    return pd.DataFrame(
        {"known": is_word, "logs": is_word * np.log10(count + 1), "lift": lift},
        ngram,
        dtype=float,
    )


def _sum_score_terms(
    terms: pd.DataFrame, ngrams: np.ndarray, text: np.ndarray, texts: int
) -> tuple[list, np.ndarray]:
    """Look up ``ngrams`` in ``terms`` and return the per-text sums and a mask of the n-grams that matched."""
    indices = terms.index.get_indexer(ngrams)
    is_matched = indices >= 0
    text, indices = text[is_matched], indices[is_matched]
    return [
        np.bincount(text, terms[name].to_numpy()[indices], texts) for name in _TERMS
    ], is_matched


def _pack_records(
    hashes: np.ndarray, values: list[np.ndarray] | np.ndarray
) -> np.ndarray:
    return np.vstack([hashes, np.array(values, float).view(np.int64)])


@dataclass(frozen=True)
class _ScoringJoin:
    """Executor-side stages of the join between texts and the model. Each text is identified by a hashed ``key``."""

    shuffle: PackedShuffle

    def send_model(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _pack_records(terms.index, terms.to_numpy().T)
            for terms in map(_index_score_terms, batches)
        )
        return self.shuffle.pack(records, _MODEL)

    def walk(
        self,
        hot: pd.DataFrame,
        stored: _BloomFilter,
        depth: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Score each text's hot n-grams locally and emit lookups for the rest to the shards that may hold them."""

        def iter_lookups(
            batch: pa.RecordBatch, sums: list[np.ndarray]
        ) -> Iterator[np.ndarray]:
            remaining_keys = batch["key"].to_numpy()
            for tokens, lengths in _token_slices([batch]):
                keys, remaining_keys = np.split(remaining_keys, [len(lengths)])
                token_to_text = run_indices(lengths)
                totals = np.zeros((len(_TERMS), len(keys)))
                for ngrams in chain(
                    [tokens],
                    map(itemgetter(1), _iter_ngram_hashes(tokens, lengths, depth)),
                ):
                    candidate_indices = np.flatnonzero(stored.passes(ngrams))
                    candidates = ngrams[candidate_indices]
                    text_indices = token_to_text[candidate_indices]
                    term_sums, is_hot = _sum_score_terms(
                        hot, candidates, text_indices, len(keys)
                    )
                    totals += term_sums
                    cold_indices = np.flatnonzero(~is_hot)
                    yield np.stack(
                        [candidates[cold_indices], keys[text_indices[cold_indices]]]
                    )
                sums.append(_pack_records(keys, [np.ones(len(keys)), lengths, *totals]))

        for batch in batches:
            yield from self.shuffle.pack(iter_lookups(batch, hot_sums := []), _LOOKUPS)
            yield from self.shuffle.pack(hot_sums, _SUMS)

    def look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Load one model shard into memory and emit per-text partial sums for the n-grams it contains."""

        def iter_partial_sums() -> Iterator[np.ndarray]:
            terms = pd.DataFrame(
                index=np.empty(0, np.int64), columns=_TERMS, dtype=float
            )
            for kind, chunks in groupby(self.shuffle.unpack(batches), itemgetter(0)):
                if kind == _MODEL:
                    shard = np.hstack([records for _, records in chunks])
                    terms = pd.DataFrame(shard[1:].view(float).T, shard[0], _TERMS)
                elif kind == _LOOKUPS:
                    for _, records in chunks:
                        text_indices, keys = pd.factorize(records[1])
                        sums, _ = _sum_score_terms(
                            terms, records[0], text_indices, len(keys)
                        )
                        yield _pack_records(keys, [*np.zeros((2, len(keys))), *sums])
                else:
                    yield from map(itemgetter(1), chunks)

        return self.shuffle.pack(iter_partial_sums(), _SUMS)

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for totals in _aggregate_incrementally(
            self.shuffle.unpack(batches), slice(1, None), float
        ):
            yield pa.record_batch(
                [totals[0], *totals[1:].view(float)], ["key", *_TOTALS]
            )


def score_texts(
    documents: DataFrame,
    model: SuffixTreeModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    The scores are the text's log10 probability under the root alone and under the full tree. All out-of-vocabulary
    words are treated as one symbol. A model fitted on empty input scores 0. Frequent n-grams are scored map-side, so
    the join with the model has no hot keys.
    """
    texts_df = (
        documents.select(id_column, text_column)
        .toDF("id", "text")
        .withColumn("key", xxhash64("id", "text"))
    )
    shuffle = _shuffle_for(
        texts_df,
        max(model.size // _SEQUENCES_PER_SHARD, texts_df.count() // _TEXTS_PER_SHARD),
    )
    stages = _ScoringJoin(shuffle)
    lookups_df = texts_df.drop("id").mapInArrow(
        partial(stages.walk, model.hot, model.stored, len(model.retained)), BLOCK_SCHEMA
    )
    shuffled_df = shuffle.deliver(
        lookups_df.union(model.sequences.mapInArrow(stages.send_model, BLOCK_SCHEMA))
    )
    partial_sums_df = shuffle.deliver(
        shuffled_df.sortWithinPartitions("kind").mapInArrow(
            stages.look_up, BLOCK_SCHEMA
        )
    )
    with small_arrow_batches(documents.sparkSession):
        totals_df = materialize(
            partial_sums_df.mapInArrow(
                stages.add_up, f"key bigint, {ddl(_TOTALS, 'double')}"
            ),
            "text-totals",
        )

    n_tokens, n_known, log_count_sum, lift = (
        col(name) / col("copies") for name in _TOTALS[1:]
    )
    base_score = log_count_sum - n_tokens * math.log10(
        model.train_tokens + model.distinct_tokens + 1
    )
    return texts_df.join(totals_df, "key").select(
        col("id").alias(id_column),
        n_tokens.cast("bigint").alias("n_tokens"),
        n_known.cast("bigint").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + lift).alias("score"),
    )
