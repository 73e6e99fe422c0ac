"""Approximate maximum inner product search over an inverted multi-index.

A query probes the cells of a ``ProductGrid``, nearest first, until it reaches its *budget* of candidate entries. The
candidates are reranked on their original vectors in double precision. The budget needed for a target recall depends
on the data, so it is calibrated: a query sample is searched by brute force to see how far the true neighbors lie
along the probe order.

Entries are ordered by cell and split into equal-sized *shards*, so a skewed cell spans several shards. A query is
routed only to the shards containing cells it probes. Each task processes one shard against one block of its queries.

A vector is excluded from both indexing and querying if it is null or zero, has a null or non-finite component, or
differs from the most common dimension of the indexed vectors (ties go to the largest dimension).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    forall,
    lit,
    pmod,
    struct,
    xxhash64,
)

from nimbostar.llm.batches import run_positions, is_run_start
from nimbostar.llm.product_grid import ProductGrid
from nimbostar.llm.rows import top_k_per_query, exclude_known_ids
from nimbostar.sources.files import exists
from nimbostar.sources.scratch import materialize

_PAIRS_PER_BATCH = 1 << 18
_CODEBOOK_SCHEMA = "half int, number int, centroid array<double>"


@dataclass(frozen=True)
class IndexSettings:
    cell_rows: int = 32
    """Target average number of entries per cell, used to size the codebooks."""
    max_centroids: int = 1024
    """Maximum number of centroids per vector half. Once it is reached, cells grow beyond ``cell_rows``."""
    sample_rows: int = 16_384
    """Maximum number of rows, sampled by hash, used to fit the codebooks. All rows are still indexed."""
    iterations: int = 10


@dataclass(frozen=True)
class SearchSettings:
    neighbors: int = 20
    recall: float = 0.95
    """Target recall: the fraction of true neighbors that the sampled queries must retrieve."""
    sample_queries: int = 256
    tile_bytes: int = 16 << 20
    """Approximate memory per task for entry vectors. Query vectors use the same amount again."""

    def __post_init__(self):
        if self.neighbors < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "a search needs at least one neighbor, and a recall above 0 and at most 1"
            )


class Calibration(NamedTuple):
    budget: int
    """A query stops probing once the cells probed so far contain at least this many entries."""
    recall: float
    """Recall measured on the sampled queries at this budget."""


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    vectors = df.select(id_column, vector_column).toDF("id", "vector")
    return vectors.filter(is_finite & F.exists("vector", lambda value: value != 0))


def _most_common_dimension(vectors: DataFrame, default: int) -> tuple[int, int]:
    """Return ``(count, dimension)`` for the most common vector dimension, or ``(0, default)`` for empty input."""
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    return length_counts.agg(F.max(struct("count", "length"))).first()[0] or (
        0,
        default,
    )


def _sample(vectors: DataFrame, total: int, size: int) -> pa.Table:
    """Deterministically sample up to ``size`` distinct rows, independent of partitioning."""
    row_hash = xxhash64("id", "vector")
    return (
        vectors.filter(pmod(row_hash, lit(max(total, 1))) < size)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
        .toArrow()
    )


def _to_matrix(table: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["vector"]), np.float64).reshape(
        len(table), dimension
    )


class _Tile:
    """A block of queries and the entries to score them against. Entries are sorted by id, so position breaks ties."""

    def __init__(
        self, queries: pa.Table, entries: pa.Table, dimension: int, neighbors: int
    ):
        self._queries = queries
        self._entries = entries.sort_by("id")
        self._neighbors = neighbors
        self._asked, self._vectors = _to_matrix(queries, dimension), _to_matrix(
            self._entries, dimension
        )
        ids = self._entries["id"].unique()
        self._ids = pc.index_in(self._entries["id"], ids).to_numpy()
        self._own = pc.index_in(queries["id"], ids).fill_null(-1).to_numpy()
        self._equal = np.unique(
            self._vectors.view(f"V{8 * dimension}").ravel(), return_inverse=True
        )[1]

    def cells(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with its entry indices, pruning duplicate vectors that cannot reach the top k."""
        entries = np.lexsort((self._equal, cells := self._entries["cell"].to_numpy()))
        # Keep 2k copies of each vector, since excluding self-matches can remove the k copies kept for one id.
        for keys, limit in (
            ((self._equal, self._ids), self._neighbors),
            ((self._equal,), 2 * self._neighbors),
        ):
            entries = entries[
                _positions_within_groups(*(key[entries] for key in keys)) < limit
            ]
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(cells[entries])), len(entries)]
        ):
            yield cells[entries[start]], entries[start:stop]

    def best(self, probes: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        """Return the top k entries per query, scoring all pairs in each (query indices, entry indices) probe."""
        thresholds = np.full(len(self._asked), -np.inf)
        empty = np.empty(0, np.int64)
        candidates = [(empty, empty, np.empty(0))]
        num_pending = 0
        for probe_queries, entries in probes:
            # Score duplicate vectors only once, so that floating-point rounding cannot break their tie.
            _, distinct, inverse = np.unique(
                self._equal[entries], return_index=True, return_inverse=True
            )
            for queries in np.array_split(
                probe_queries, len(probe_queries) * len(entries) // _PAIRS_PER_BATCH + 1
            ):
                scores = (self._asked[queries] @ self._vectors[entries[distinct]].T)[
                    :, inverse
                ]
                row, column = np.nonzero(scores >= thresholds[queries, None])
                candidates.append((queries[row], entries[column], scores[row, column]))
                if (num_pending := num_pending + len(row)) > len(
                    thresholds
                ) * self._neighbors:
                    candidates = [self._leaders(candidates, thresholds)]
                    num_pending = 0
        query_idx, entry_idx, _ = self._leaders(candidates, thresholds)
        scores = np.zeros(len(query_idx))
        for query_component, entry_component in zip(self._asked.T, self._vectors.T):
            scores += query_component[query_idx] * entry_component[entry_idx]
        hits = (
            self._entries.select(["id", "cell"])
            .take(entry_idx)
            .append_column("score", pa.array(scores))
        )
        return hits.append_column("query", self._queries["query"].take(query_idx))

    def _leaders(
        self, candidates: list[tuple[np.ndarray, ...]], thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top k candidates and raise its threshold, in place, to the k-th best score."""
        query_idx, entry_idx, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort((entry_idx, -scores, query_idx))
        order = order[self._own[query_idx[order]] != self._ids[entry_idx[order]]]
        ranks = _positions_within_groups(query_idx[order])
        top_k = order[ranks < self._neighbors]
        kth = order[ranks == self._neighbors - 1]
        thresholds[query_idx[kth]] = scores[kth]
        return query_idx[top_k], entry_idx[top_k], scores[top_k]


def _positions_within_groups(*keys: np.ndarray) -> np.ndarray:
    return run_positions(
        np.diff(np.flatnonzero(is_run_start(*keys)), append=len(keys[0]))
    )


class _ShardLayout:
    """Maps cells to shards by ordering the entries by cell and splitting them into ``count`` equal ranges."""

    def __init__(self, cell_sizes: np.ndarray, count: int):
        self._sizes = cell_sizes
        self._ends = np.cumsum(cell_sizes)
        self._rows = max(math.ceil(self._ends[-1] / count), 1)
        self._occupied = np.flatnonzero(cell_sizes)
        self._first = (self._ends - cell_sizes)[self._occupied] // self._rows
        self._last = (self._ends[self._occupied] - 1) // self._rows

    def of_entries(self, cells: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (
            (self._ends[cells] - 1 - salts % self._sizes[cells]) // self._rows
        ).astype(np.int32)

    def cells_in(self, shard: int) -> np.ndarray:
        return self._occupied[self._span(shard)]

    def holding(self, cells: list[int]) -> Iterator[tuple[int, bytes]]:
        """Yield each shard overlapping the given non-empty cells, with a bitmap marking them in its ``cells_in``."""
        indices = np.sort(np.searchsorted(self._occupied, cells))
        shard_counts = self._last[indices] - self._first[indices] + 1
        for shard in np.unique(
            self._first[indices].repeat(shard_counts) + run_positions(shard_counts)
        ).tolist():
            span = self._span(shard)
            bits = np.zeros(span.stop - span.start, bool)
            bits[
                indices[slice(*indices.searchsorted([span.start, span.stop]))]
                - span.start
            ] = True
            yield shard, np.packbits(bits, bitorder="little").tobytes()

    def _span(self, shard: int) -> slice:
        return slice(
            self._last.searchsorted(shard),
            self._first.searchsorted(shard, side="right"),
        )


def _cells_to_probe(
    grid: ProductGrid, cell_sizes: list[int], budget: int, query: np.ndarray
) -> list[int]:
    cells = []
    for cell in grid.walk(query):
        if size := cell_sizes[cell]:
            cells.append(cell)
            if (budget := budget - size) <= 0:
                break
    return cells


def _min_probe_budgets(
    grid: ProductGrid, cell_sizes: list[int], query: np.ndarray, cells: list[int]
) -> list[int]:
    """Return the minimum budget at which the query probes each of the given cells."""
    budgets = {}
    probe_order = grid.walk(query)
    num_scanned = 0
    for cell in cells:
        while cell not in budgets:
            budgets[next_cell := next(probe_order)] = num_scanned + 1
            num_scanned += cell_sizes[next_cell]
    return [budgets[cell] for cell in cells]


def _assign_cells(
    grid: ProductGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(grid.cells_of(_to_matrix(batch, grid.dimension)))
        )


def _with_cells(vectors: DataFrame, grid: ProductGrid) -> DataFrame:
    return vectors.mapInArrow(
        partial(_assign_cells, grid), vectors.withColumn("cell", lit(0)).schema
    )


@dataclass(frozen=True)
class MultiIndex:
    """A persisted index with one entry (``id``, ``vector``, ``cell``) per valid input row, including duplicates."""

    entries: DataFrame
    grid: ProductGrid
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        folder: str,
        settings: IndexSettings = IndexSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "MultiIndex":
        """Fit the codebooks and index all rows into a new folder."""
        spark = df.sparkSession
        vectors = _filter_valid_vectors(df, id_column, vector_column)
        total, dimension = _most_common_dimension(vectors, default=1)
        vectors = vectors.filter(F.size("vector") == dimension)
        sample = _to_matrix(_sample(vectors, total, settings.sample_rows), dimension)
        num_centroids = min(
            math.isqrt(total // settings.cell_rows) + 1, settings.max_centroids
        )
        grid = ProductGrid.fit(
            sample if len(sample) else np.zeros((1, dimension)),
            num_centroids,
            settings.iterations,
        )

        entries = _with_cells(vectors, grid)
        entries.write.parquet(f"{folder}/entries")
        codebooks = [
            {"half": half, "number": centroid_id, "centroid": centroid}
            for half, codebook in enumerate((grid.first, grid.second))
            for centroid_id, centroid in enumerate(codebook)
        ]
        codebooks = spark.createDataFrame(
            pa.Table.from_pylist(codebooks), _CODEBOOK_SCHEMA
        )
        codebooks.coalesce(1).write.parquet(f"{folder}/codebooks")
        return cls._counted(
            spark.read.schema(entries.schema).parquet(f"{folder}/entries"), grid
        )

    @classmethod
    def extend(
        cls,
        df: DataFrame,
        folder: str,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "MultiIndex":
        """Append a batch to the index in ``folder``, building it if missing. Existing entries are never rewritten.

        Rows whose id is already indexed (including null) are skipped, so an interrupted append is safe to retry.
        Raises ValueError on a dimension or precision mismatch. The codebooks from the first batch are reused: if the
        data drifts, calibration maintains recall with a larger budget until the index is rebuilt.
        """
        spark = df.sparkSession
        vectors = _filter_valid_vectors(df, id_column, vector_column)
        if not exists(spark, f"{folder}/codebooks"):
            return cls.build(
                df, folder, id_column=id_column, vector_column=vector_column
            )
        index = cls.open(spark, folder)
        _, dimension = _most_common_dimension(vectors, default=index.grid.dimension)
        expected_type = f"{index.entries.schema['vector'].dataType.simpleString()} of length {index.grid.dimension}"
        actual_type = (
            f"{vectors.schema['vector'].dataType.simpleString()} of length {dimension}"
        )
        if actual_type != expected_type:
            raise ValueError(f"the index holds {expected_type}, not {actual_type}")
        new_vectors = exclude_known_ids(
            vectors.filter(F.size("vector") == dimension), index.entries.select("id")
        )
        _with_cells(new_vectors, index.grid).write.parquet(
            f"{folder}/entries", mode="append"
        )
        return cls._counted(spark.read.parquet(f"{folder}/entries"), index.grid)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "MultiIndex":
        rows = sorted(
            spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{folder}/codebooks").collect()
        )
        grid = ProductGrid(
            *(
                np.array([row.centroid for row in rows if row.half == half])
                for half in range(2)
            )
        )
        return cls._counted(spark.read.parquet(f"{folder}/entries"), grid)

    @classmethod
    def _counted(cls, entries: DataFrame, grid: ProductGrid) -> "MultiIndex":
        counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(grid), np.int64)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(entries, grid, sizes)

    def calibrate(
        self,
        queries: DataFrame,
        settings: SearchSettings = SearchSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Calibration:
        """Find the minimum budget that meets the target recall on a query sample, using a full scan as ground truth."""
        queries = self._queries(queries, id_column, vector_column)
        dimension = self.grid.dimension
        neighbors = settings.neighbors
        sample = _sample(
            queries.drop("query"), queries.count(), settings.sample_queries
        )
        sample = sample.append_column("query", pa.array(np.arange(len(sample))))

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tile = _Tile(sample, pa.table(batch), dimension, neighbors)
                entries = np.concatenate([entries for _, entries in tile.cells()])
                chunks = np.array_split(entries, len(entries) // (8 * neighbors) + 1)
                yield from tile.best(
                    (np.arange(len(sample)), chunk) for chunk in chunks
                ).to_batches()

        hits = self.entries.mapInArrow(search_exact, self._hits_layout("bigint"))
        true_cells = (
            top_k_per_query(hits, ["query"], neighbors)
            .groupBy("query")
            .agg(collect_list("cell"))
            .collect()
        )
        vectors = _to_matrix(sample, dimension)
        get_budgets = partial(_min_probe_budgets, self.grid, self.cell_sizes.tolist())
        budgets = np.sort(
            [
                budget
                for query, cells in true_cells
                for budget in get_budgets(vectors[query], cells)
            ]
            or [0]
        )
        budget = max(
            int(budgets[math.ceil(settings.recall * len(budgets)) - 1]), neighbors + 1
        )
        return Calibration(budget, float(np.mean(budgets <= budget)))

    def search(
        self,
        queries: DataFrame,
        settings: SearchSettings = SearchSettings(),
        budget: int | None = None,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return approximate nearest neighbors as ``query_id``, 1-based ``rank``, entry id and exact ``score``.

        Entries with the same id as the query are excluded. Ties are broken by ascending id, nulls last. Queries are
        deduplicated, but different vectors that share an id are searched separately. If ``budget`` is omitted,
        it is calibrated on these queries.
        """
        budget = (
            budget or self.calibrate(queries, settings, id_column, vector_column).budget
        )
        queries = self._queries(queries, id_column, vector_column)
        dimension = self.grid.dimension
        neighbors = settings.neighbors
        tile_rows = max(settings.tile_bytes // (8 * dimension), 1)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        shards = _ShardLayout(
            self.cell_sizes,
            max(math.ceil(self.cell_sizes.sum() / tile_rows), parallelism),
        )

        # Queries are small but expensive to probe, so size-based partitioning would put too many in one task.
        probes = materialize(
            self._probes(queries.repartition(parallelism), shards, budget), "probes"
        )
        block_counts = probes.groupBy("shard").agg(ceil(F.count("*") / tile_rows))
        block_counts = materialize(
            block_counts.toDF("visited", "blocks"), "query-blocks"
        )

        def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
            joined = df.join(block_counts, col("shard") == col("visited"))
            return joined.select(*df.columns, block.alias("block")).groupBy(
                "shard", "block"
            )

        def rerank(query_block: pa.Table, shard_entries: pa.Table) -> pa.Table:
            tile = _Tile(query_block, shard_entries, dimension, neighbors)
            if not len(query_block):
                return tile.best([])
            cells = shards.cells_in(query_block["shard"][0].as_py())
            bitmaps = np.frombuffer(
                b"".join(query_block["cells"].to_pylist()), np.uint8
            ).reshape(len(query_block), -1)
            offsets = (
                (divmod(int(cells.searchsorted(cell)), 8), entries)
                for cell, entries in tile.cells()
            )
            return tile.best(
                (np.flatnonzero(bitmaps[:, byte] >> bit & 1), entries)
                for (byte, bit), entries in offsets
            )

        hashed_block = pmod(xxhash64("query"), "blocks")
        all_blocks = explode(expr("sequence(0, blocks - 1)"))
        tiles = group_by_tile(probes, hashed_block).cogroup(
            group_by_tile(self._sharded(shards), all_blocks)
        )
        hits = tiles.applyInArrow(
            rerank, self._hits_layout(queries.schema["query"].dataType.simpleString())
        )
        top_k = top_k_per_query(hits, ["query"], neighbors).select(
            "query.id", "rank", "id", "score"
        )
        return top_k.toDF("query_id", "rank", id_column, "score")

    def _queries(self, df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
        queries = (
            _filter_valid_vectors(df, id_column, vector_column)
            .filter(F.size("vector") == self.grid.dimension)
            .distinct()
        )
        return queries.withColumn(
            "query", struct("id", xxhash64("vector").alias("vector_hash"))
        )

    def _hits_layout(self, query_type: str) -> str:
        return f"id {self.entries.schema['id'].dataType.simpleString()}, cell int, score double, query {query_type}"

    def _probes(
        self, queries: DataFrame, shards: _ShardLayout, budget: int
    ) -> DataFrame:
        """Return one row per query and probed ``shard``, with a bitmap of the ``cells`` to probe in that shard."""
        grid, cell_sizes = self.grid, self.cell_sizes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_cells = partial(_cells_to_probe, grid, cell_sizes.tolist(), budget)
            for chunk in (
                batch.slice(start, 64)
                for batch in batches
                for start in range(0, len(batch), 64)
            ):
                vectors = enumerate(_to_matrix(chunk, grid.dimension))
                if probes := [
                    (row, *route)
                    for row, vector in vectors
                    for route in shards.holding(get_cells(vector))
                ]:
                    rows, shard_ids, bitmaps = map(list, zip(*probes))
                    replicated = chunk.take(rows).append_column(
                        "shard", pa.array(shard_ids, pa.int32())
                    )
                    yield replicated.append_column("cells", pa.array(bitmaps))

        return queries.mapInArrow(
            route_queries,
            queries.withColumns({"shard": lit(0), "cells": lit(b"")}).schema,
        )

    def _sharded(self, shards: _ShardLayout) -> DataFrame:
        def assign_shards(cells: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(shards.of_entries(cells.to_numpy(), salts.to_numpy()))

        # Salt by file name and row index, which distinguish duplicate rows and are stable across task retries.
        salt = xxhash64("_metadata.file_name", "_metadata.row_index")
        return self.entries.withColumn(
            "shard", arrow_udf(assign_shards, "int")("cell", salt)
        )
