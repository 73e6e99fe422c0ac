"""Shuffle billions of small numeric records between Python tasks, packing a few thousand per row.

Records are packed into blocks to amortize Spark's per-row overhead. Partitioning directly to all shards would shrink
the blocks as the shard count grows, down to one record each. Instead, each task's fan-out is capped at a fixed number
of *routes*, and larger shard counts use extra shuffle hops. This keeps rows proportional to records at any scale.

Records are the columns of a 2D int64 array. The first field is the partition key and must be a well-mixed hash.
"""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nimbostar.llm.batches import is_run_start
from nimbostar.session import default_setting

BLOCK_SCHEMA = "route int, kind int, fields int, records binary"
_BLOCKS_PER_BATCH = 16


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes. With rows this large, default batches are far bigger."""
    return default_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is much faster in NumPy for a scalar divisor."""
    return values - values // divisor * divisor


def rebatch_arrays(arrays: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays along the last axis, yielding a batch once it reaches ``min_size`` or the input ends."""
    buffer, buffered_size = [], 0
    for array in arrays:
        buffer.append(array)
        if (buffered_size := buffered_size + array.shape[-1]) >= min_size:
            yield _concat_and_clear(buffer)
            buffered_size = 0
    if buffered_size:
        yield _concat_and_clear(buffer)


def _concat_and_clear(buffer: list[np.ndarray]) -> np.ndarray:
    """Concatenate the arrays and clear the buffer to avoid holding two copies while the result is in use."""
    concatenated = np.ascontiguousarray(
        np.hstack(buffer) if len(buffer) > 1 else buffer[0]
    )
    buffer.clear()
    return concatenated


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        metadata = (batch[name].to_pylist() for name in ("route", "kind", "fields"))
        for route, kind, n_fields, payload in zip(*metadata, batch["records"]):
            yield route, kind, np.frombuffer(payload.as_buffer(), np.int64).reshape(
                n_fields, -1
            )


@dataclass(frozen=True)
class PackedShuffle:
    """Multi-hop shuffle: ``pack`` records into ``BLOCK_SCHEMA`` rows, ``deliver`` them, then ``unpack`` per shard."""

    shards: int
    routes: int = 256
    block_records: int = 4096

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.routes**hops >= self.shards)

    def pack(
        self, arrays: Iterable[np.ndarray], kind: int = 0, hop: int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Pack record arrays into blocks. Records of the same ``kind`` must have the same fields."""
        return chain.from_iterable(
            map(partial(self._deal, kind, hop), self._gathered(arrays))
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle blocks into one partition per shard, co-locating records with the same hash."""
        for hop in range(2, self.hops + 1):
            blocks = blocks.hint("rebalance", "route").sortWithinPartitions(
                "route", "kind"
            )
            blocks = blocks.mapInArrow(partial(self._forward, hop), BLOCK_SCHEMA)
        return blocks.repartitionById(self.shards, "route")

    def unpack(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(kind, records)`` pairs in block order, with records in arrays of bounded size."""
        for kind, blocks in groupby(_blocks(batches), itemgetter(1)):
            yield from (
                (kind, records)
                for records in self._gathered(map(itemgetter(2), blocks))
            )

    def _deal(
        self, kind: int, hop: int, records: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Partition records by route, a few blocks per batch, since Python, Arrow and the JVM each hold a copy."""
        routes = fast_mod(records[0], self.shards) // self.routes ** (self.hops - hop)
        sort_order = np.argsort(
            (routes - routes.min()).astype(np.uint16), kind="stable"
        )
        routes = routes[sort_order]
        route_starts = np.flatnonzero(is_run_start(routes)).tolist()
        route_spans = zip(route_starts, [*route_starts[1:], len(routes)])
        block_starts = [
            start for span in route_spans for start in range(*span, self.block_records)
        ]
        for blocks in batched(
            zip(routes[block_starts], np.split(sort_order, block_starts[1:])),
            _BLOCKS_PER_BATCH,
        ):
            metadata = np.broadcast_arrays(
                [route for route, _ in blocks], kind, len(records)
            )
            payloads = pa.array(
                [records.take(indices, axis=1).tobytes() for _, indices in blocks]
            )
            yield pa.record_batch(
                [*np.array(metadata, np.int32), payloads],
                ["route", "kind", "fields", "records"],
            )

    def _forward(
        self, hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (_, kind), blocks in groupby(_blocks(batches), itemgetter(0, 1)):
            yield from self.pack(map(itemgetter(2), blocks), kind, hop)

    def _gathered(self, arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Rebatch records into arrays large enough to fill one block per route."""
        return rebatch_arrays(
            arrays, min(self.routes, self.shards) * self.block_records
        )
