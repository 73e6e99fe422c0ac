"""Candidate generation for a set similarity join, using the pigeonhole principle on parity sketches.

1. Shuffle all signatures, packed in arrays, to find the few that occur in more than one set.
2. Prune sets that share too few signatures to have a match. This removes most of a corpus.
3. Apply a prefix filter: a set that must share r signatures with a match ignores its r - 1 most frequent ones.
   This drops boilerplate signatures, but never the rarest signature that a similar pair shares.
4. Group the sets that retain a signature (its *holders*) into a *bucket*. Merge buckets with the same minimum holder
   into a *neighborhood*, so near duplicates are compared a few times rather than once per signature.

Every similar pair shares at least one neighborhood. Hash collisions can only add candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from nimbostar.llm.batches import (
    to_list_array,
    run_positions,
    mix64,
    is_run_start,
    text_slices,
)
from nimbostar.llm.parity_sketch import Similarity, band_entries, shingle_sets
from nimbostar.operators.lookup import join_aggregate
from nimbostar.sources.scratch import materialize

# The shard count grows with the corpus, so 32 bits distinguish the signatures within a shard at any scale.
_SHINGLES_PER_SHARD = 1_500_000
# A signature with this many holders is a hot key. Additional holders are spread across shards to avoid skew.
_CROWD = 16
_BLOCKS = "shard int, marks array<int>, holders array<bigint>, crowded array<bigint>, crowded_holders array<bigint>"


def _run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def _cap_postings(
    signatures: np.ndarray, holders: np.ndarray
) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Deduplicate postings, sort by signature, and split into each one's first ``_CROWD`` holders and the overflow."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    holders = holders[order]
    lengths = _run_lengths(is_run_start(signatures))
    is_shared = np.repeat(lengths > 1, lengths)
    holders[is_shared] = holders[is_shared][
        np.lexsort((holders[is_shared], signatures[is_shared]))
    ]
    is_distinct = is_run_start(signatures, holders)
    signatures = signatures[is_distinct]
    holders = holders[is_distinct]
    within_cap = run_positions(_run_lengths(is_run_start(signatures))) < _CROWD
    return (signatures[within_cap], holders[within_cap]), (
        signatures[~within_cap],
        holders[~within_cap],
    )


def _shard_postings(
    similarity: Similarity, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the postings for each slice of texts, packed into one row per shard."""
    ratio = similarity.ratio
    for texts in (texts for batch in batches for texts in text_slices(batch["text"])):
        sets = shingle_sets(texts, similarity.shingle_words)
        if not (
            entries := [
                entry for shingles in sets for entry in band_entries(shingles, ratio)
            ]
        ):
            continue
        # After this, a signature's upper bits are its shard id and the lower 32 are its hash within the shard.
        signatures = mix64(np.concatenate([entry.signatures for entry in entries])) % (
            shards << 32
        )
        holders = np.repeat(
            [entry.holder for entry in entries],
            [len(entry.signatures) for entry in entries],
        )
        (signatures, holders), (hot_signatures, hot_holders) = _cap_postings(
            signatures, holders
        )
        order = np.argsort(hot_holders % shards)
        shard_ids, hot_shard_ids = signatures >> 32, hot_holders[order] % shards
        targets = np.union1d(shard_ids[is_run_start(shard_ids)], hot_shard_ids)
        sizes, hot_sizes = (
            np.diff(np.searchsorted(ids, targets), append=len(ids))
            for ids in (shard_ids, hot_shard_ids)
        )
        yield pa.record_batch(
            {
                "shard": targets.astype(np.int32),
                "marks": to_list_array(signatures.astype(np.int32), sizes),
                "holders": to_list_array(holders, sizes),
                "crowded": to_list_array(hot_signatures[order], hot_sizes),
                "crowded_holders": to_list_array(hot_holders[order], hot_sizes),
            }
        )


def _hot_signature_rows(
    signatures: np.ndarray | pa.Array, holders: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": signatures,
            "holder": holders,
            "weight": pa.nulls(len(holders), pa.int64()),
        }
    )


def _find_shared_signatures(
    key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the holders of a shard's shared signatures.

    Signatures with the same small set of holders merge into one bucket, weighted by the number of signatures. Each
    hot signature gets its own bucket, with null weights because several shards may emit the same holder.
    """
    shard_prefix = key[0].as_py() << 32
    postings = []
    n_buffered = 0
    for block in blocks:
        yield _hot_signature_rows(
            block["crowded"].flatten(), block["crowded_holders"].flatten()
        )
        local_hashes = block["marks"].flatten().to_numpy().view(np.uint32)
        postings.append(
            (
                local_hashes.astype(np.int64) + shard_prefix,
                block["holders"].flatten().to_numpy(),
            )
        )
        if (n_buffered := n_buffered + len(local_hashes)) > _SHINGLES_PER_SHARD:
            capped, overflow = _cap_postings(*map(np.concatenate, zip(*postings)))
            postings, n_buffered = [capped], 0
            yield _hot_signature_rows(*overflow)
    (signatures, holders), overflow = _cap_postings(
        *map(np.concatenate, zip(*postings))
    )
    yield _hot_signature_rows(*overflow)

    lengths = _run_lengths(is_run_start(signatures))
    is_hot = np.repeat(lengths == _CROWD, lengths)
    yield _hot_signature_rows(signatures[is_hot], holders[is_hot])

    is_mergeable = (lengths > 1) & (lengths < _CROWD)
    holders = holders[np.repeat(is_mergeable, lengths)]
    lengths = lengths[is_mergeable]
    buckets = np.repeat(
        np.add.reduceat(mix64(holders), np.cumsum(lengths) - lengths), lengths
    )
    grouped = pa.table({"bucket": buckets, "holder": holders}).group_by(
        ["bucket", "holder"], use_threads=False
    )
    yield from grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "weight"}
    ).to_batches()


def neighborhoods(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return candidate groups as rows of ``neighborhood`` and ``node`` (a set's digest).

    ``sets`` holds metadata for the rows of ``texts``: ``node``, ``size``, and ``entries`` (``holder``, ``required``).
    """
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = max(shuffle_partitions, n_shingles // _SHINGLES_PER_SHARD + 1)
    blocks = texts.select("text").mapInArrow(
        partial(_shard_postings, similarity, shards), _BLOCKS
    )
    shared = blocks.groupBy("shard").applyInArrow(
        _find_shared_signatures, "bucket bigint, holder bigint, weight bigint"
    )

    entries = sets.select("node", inline("entries")).distinct()
    holder_window = Window.partitionBy("holder", "node")
    shared = (
        shared.groupBy("holder", "bucket")
        .agg(coalesce(F.sum("weight"), lit(1)).alias("weight"))
        .join(entries, "holder")
        .withColumn("enough", F.sum("weight").over(holder_window) >= col("required"))
    )
    shared = materialize(shared.filter("enough").drop("enough"), "shared-parts")

    buckets = shared.groupBy("bucket").agg(
        count("*").alias("holders"), F.min("holder").alias("neighborhood")
    )
    frequency_window = holder_window.orderBy(desc("holders"), "bucket")
    return (
        join_aggregate(shared, buckets.filter("holders > 1"), ["bucket"])
        .withColumn("passed", F.sum("weight").over(frequency_window))
        .filter("passed >= required")
        .select("neighborhood", "node")
        .distinct()
    )


def split_hot_buckets(sets: DataFrame, ratio: tuple[int, int]) -> DataFrame:
    """Regroup the sets (``node``, ``size``, ``shingles``) in hot buckets into rows of ``neighborhood`` and ``node``.

    Texts from the same template match on most sketch parts without being similar, so they are separated by prefix
    filtering on the shingles they do not all share. Each set's shingles are ordered by frequency in ``sets``, rarest
    first. All shingles before the first one that two sets share belong to their difference. In a shingle's bucket,
    this gives each set a size bound, ``reach``: the size of the largest set that its remaining shingles can still
    match. Only sets within each other's bounds are kept.
    """
    numerator, denominator = ratio
    size = col("size")
    max_match_size = col("reach")
    postings = sets.select("node", size, explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("bigint")
    )
    prefixes = (
        join_aggregate(postings, shared_shingles, ["shingle"])
        .withColumn("remaining", remaining)
        .filter(col("remaining") * denominator >= size * numerator)
        .select(
            "node",
            size,
            "shingle",
            expr(f"remaining * {denominator + numerator} div {numerator} - size").alias(
                "reach"
            ),
        )
    )
    prefixes = materialize(prefixes, "early-shingles")
    # The smaller set in a similar pair has a bound of at least its own size.
    buckets = prefixes.filter(max_match_size >= size).groupBy("shingle")
    buckets = buckets.agg(
        F.min(struct(size, "node")).alias("smallest"),
        F.max(max_match_size).alias("farthest"),
    )
    return (
        join_aggregate(prefixes, buckets, ["shingle"])
        .filter((max_match_size >= col("smallest.size")) & (size <= col("farthest")))
        .select(xxhash64("smallest.node").alias("neighborhood"), "node")
        .distinct()
    )
