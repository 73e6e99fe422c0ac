import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from nimbostar.llm.batches import mix64
from nimbostar.llm.packed_shuffle import BLOCK_SCHEMA, PackedShuffle
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(("shards", "hops"), [(1, 1), (3, 1), (11, 3)])
def test_partitions_records_by_hash_and_preserves_kind(spark, shards, hops):
    shuffle = PackedShuffle(shards, routes=3, block_records=5)
    assert shuffle.hops == hops

    def pack_batches(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield from shuffle.pack([np.stack([mix64(ids), ids])], kind=2)
            yield from shuffle.pack([np.stack([mix64(ids), ids, -ids])], kind=3)

    def unpack_batches(batches):
        for kind, records in shuffle.unpack(batches):
            yield pa.record_batch(
                {
                    "kind": [kind] * records.shape[1],
                    "hash": records[0],
                    "last": records[-1],
                }
            )

    shuffled_df = shuffle.deliver(
        spark.range(500, numPartitions=2).mapInArrow(pack_batches, BLOCK_SCHEMA)
    )
    unpacked_df = shuffled_df.mapInArrow(
        unpack_batches, "kind bigint, hash bigint, last bigint"
    )
    assert collect_sorted_tuples(
        unpacked_df.withColumn("shard", spark_partition_id())
    ) == sorted(
        (kind, hash_value, sign * record_id, hash_value % shards)
        for record_id, hash_value in enumerate(mix64(np.arange(500)).tolist())
        for kind, sign in ((2, 1), (3, -1))
    )


@pytest.mark.parametrize("slices", [20, 100, 500])
def test_packed_row_count_stays_linear_in_records_as_shard_count_grows(slices):
    shuffle = PackedShuffle(shards=slices * 50, routes=16, block_records=64)
    records = mix64(np.arange(slices * 1024)).reshape(slices, 1, -1)
    assert (
        records.size / 64
        <= sum(map(len, shuffle.pack(records)))
        <= 2 * records.size / 64
    )


def test_packs_wide_records_into_small_batches_of_full_blocks():
    shuffle = PackedShuffle(shards=7)
    ids = np.arange(1 << 20)
    records = np.stack([mix64(ids), *[ids] * 5])
    batches = list(shuffle.pack([records]))
    assert max(batch.nbytes for batch in batches) < 4 << 20
    assert sum(map(len, batches)) <= len(ids) / shuffle.block_records + shuffle.shards
    unpacked = np.hstack([chunk for _, chunk in shuffle.unpack(iter(batches))])
    assert np.array_equal(unpacked[:, np.argsort(unpacked[1])], records)
