"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping by connected components.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size yields one
shingle; a null text, or one without words, yields none and matches nothing. Texts with the same shingle set share
one *node*, identified by a 128-bit digest, so duplicates add no comparisons. Shingles are compared as 64-bit hashes.

``sketch_join`` narrows the search to neighborhoods. These are partitioned into tiles of bounded size, within which
bit sketches are compared. Candidate pairs that pass the Hamming distance filter are verified on their shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from nimbostar.llm.batches import to_list_array, map_texts, to_struct_array
from nimbostar.llm.parity_sketch import (
    Similarity,
    band_entries,
    bit_sketch,
    fold_to_lowest_band,
    set_digest,
    shingle_sets,
)
from nimbostar.llm.rows import broadcast_if_small, deduplicate_by_key, row_join_key
from nimbostar.llm.sketch_join import neighborhoods, split_hot_buckets
from nimbostar.operators.components import connected_components
from nimbostar.operators.lookup import join_aggregate
from nimbostar.sources.scratch import materialize, new_scratch_path, save, scratch_scope

# A tile has two blocks. Each block targets this many members, or fewer if their sketches reach the byte limit.
_BLOCK_MEMBERS, _BLOCK_BYTES = 256, 8 << 20
_PAIRS = "one binary, other binary, distance double"


def _compute_band_entries(similarity: Similarity, texts: pa.Array) -> pa.StructArray:
    sets = shingle_sets(texts, similarity.shingle_words)
    ratio = similarity.ratio
    entries = [
        [(entry.holder, entry.required) for entry in band_entries(shingles, ratio)]
        for shingles in sets
    ]
    return to_struct_array(
        node=pa.array(map(set_digest, sets), pa.binary()),
        size=pa.array(map(len, sets), pa.int64()),
        entries=pa.array(
            entries, pa.list_(pa.struct({"holder": pa.int64(), "required": pa.int64()}))
        ),
    )


def _compute_shingle_sets(similarity: Similarity, texts: pa.Array) -> pa.StructArray:
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([*map(len, sets)])
    return to_struct_array(
        node=pa.array(map(set_digest, sets), pa.binary()),
        size=sizes,
        sketch=pa.array(map(bit_sketch, sets), pa.binary()),
        shingles=to_list_array(np.concatenate(sets), sizes),
    )


def _find_candidates(
    ratio: tuple[int, int], tile: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each first-block member, yield the second-block members of other components that pass the sketch filter."""
    numerator, denominator = ratio
    sketches = fold_to_lowest_band(tile["sketch"].to_pylist())
    sizes = tile["size"].to_numpy()
    component_ids = tile["root"].combine_chunks().dictionary_encode().indices.to_numpy()
    second_block = np.flatnonzero(tile["in_second"].to_numpy())
    for member in np.flatnonzero(tile["in_first"].to_numpy()):
        candidates = second_block[component_ids[second_block] != component_ids[member]]
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[member]).sum(
            axis=1, dtype=np.int64
        )
        min_diff = np.maximum(hamming, abs(sizes[candidates] - sizes[member]))
        total = sizes[candidates] + sizes[member]
        passes_filter = min_diff * (denominator + numerator) <= total * (
            denominator - numerator
        )
        if passes_filter.any():
            yield member, candidates[passes_filter], min_diff[passes_filter] / total[
                passes_filter
            ]


def _compare_tile(ratio: tuple[int, int], every_pair: bool, tile: pa.Table) -> pa.Table:
    """Return all candidate pairs in a tile if ``every_pair``, else each member's lowest-id and nearest candidates."""
    tile = tile.sort_by("node")
    left_indices, right_indices, distances = [], [], []
    for member, candidates, candidate_distances in _find_candidates(ratio, tile):
        selected = (
            slice(None) if every_pair else np.unique([0, candidate_distances.argmin()])
        )
        right_indices += candidates[selected].tolist()
        distances += candidate_distances[selected].tolist()
        left_indices += [member] * (len(right_indices) - len(left_indices))
    left, right = (
        tile["node"].take(pa.array(indices, pa.int64()))
        for indices in (left_indices, right_indices)
    )
    return pa.table(
        {"one": left, "other": right, "distance": pa.array(distances, pa.float64())}
    )


def _num_blocks(condition: Column) -> Column:
    member_bytes = greatest(length("sketch"), lit(_BLOCK_BYTES // _BLOCK_MEMBERS))
    return ceil(F.sum(when(condition, member_bytes).otherwise(0)) / _BLOCK_BYTES)


def _random_block(blocks: str, seed: int = 0) -> Column:
    return pmod(xxhash64("neighborhood", "node", lit(seed)), col(blocks))


def _with_component_roots(
    rows: DataFrame, components: DataFrame, node_column: str = "node"
) -> DataFrame:
    """Set ``root`` to the smallest node in the connected component of ``node_column``."""
    roots = components.select(
        col("node").alias(node_column), col("root").alias("lowest")
    )
    return (
        rows.join(roots, node_column, "left")
        .withColumn("root", coalesce("lowest", node_column))
        .drop("lowest")
    )


@dataclass(frozen=True)
class _Search:
    """Materialized tables used to find the edges of the similarity graph."""

    ratio: tuple[int, int]
    sets: DataFrame
    """``row``, ``node`` and ``size`` for every document."""
    members: DataFrame
    """Neighborhood membership: ``neighborhood`` and ``node``."""
    candidates: DataFrame
    """``node``, ``size``, ``sketch`` and ``shingles`` for every neighborhood member."""

    @classmethod
    def over(
        cls,
        documents: DataFrame,
        similarity: Similarity,
        id_column: str,
        text_column: str,
    ) -> "_Search":
        text = documents[text_column]
        texts = documents.select(
            row_join_key(documents[id_column], text).alias("row"), text.alias("text")
        )
        schema = "node binary, size bigint, entries array<struct<holder: bigint, required: bigint>>"
        banded = texts.select(
            "row",
            map_texts(partial(_compute_band_entries, similarity), "text", schema).alias(
                "set"
            ),
        )
        sets = materialize(banded.select("row", "set.*"), "shingle-sets")
        members = materialize(neighborhoods(texts, sets, similarity), "neighborhoods")

        exemplars = (
            sets.groupBy("node")
            .agg(F.min("row").alias("row"))
            .join(members, "node", "left_semi")
        )
        exemplars = texts.join(
            broadcast_if_small(materialize(exemplars.select("row"), "examples")),
            "row",
            "left_semi",
        )
        schema = "node binary, size bigint, sketch binary, shingles array<bigint>"
        candidates = exemplars.select(
            map_texts(partial(_compute_shingle_sets, similarity), "text", schema).alias(
                "set"
            )
        )
        candidates = materialize(
            candidates.select("set.*").dropDuplicates(["node"]), "candidates"
        )
        return cls(similarity.ratio, sets.drop("entries"), members, candidates)

    def likely_links(self) -> DataFrame:
        """Find up to three edges per node in linear time, enough to connect most of each component.

        Each member is compared within two random blocks of its neighborhood, so edges also connect the blocks.
        """
        members = self._with_sketches(self.members)
        sizes = members.groupBy("neighborhood").agg(
            _num_blocks(lit(True)).alias("blocks"), count("*").alias("n")
        )
        block_ids = array_distinct(
            array(_random_block("blocks", 1), _random_block("blocks", 2))
        )
        tiles = join_aggregate(
            members, sizes.filter("n > 1"), ["neighborhood"]
        ).withColumns(
            {
                "tile": explode(block_ids),
                "root": col("node"),
                "in_first": lit(True),
                "in_second": lit(True),
            }
        )
        selected = array(
            F.min("other"), F.max("other"), F.min(struct("distance", "other"))["other"]
        )
        neighbors = (
            self._pairs_in(tiles, every_pair=False)
            .groupBy("one")
            .agg(selected.alias("others"))
        )
        return self._verified(neighbors.select("one", explode("others").alias("other")))

    def links_between(self, labeled_members: DataFrame) -> DataFrame:
        """Find every edge between members with different ``root`` values.

        Blocks of a neighborhood's largest component are never compared with each other, so the cost of a large
        near-duplicate component scales with the number of neighborhood members outside it.
        """
        members = self.mixed_neighborhoods(labeled_members)
        outside = col("outside")
        n_outer = col("outer")
        block = col("block")
        block_counts = members.groupBy("neighborhood").agg(
            _num_blocks(outside).alias("outer"), _num_blocks(~outside).alias("inner")
        )
        last_paired_block = when(outside, n_outer + col("inner")).otherwise(n_outer) - 1
        tiles = (
            join_aggregate(members, block_counts, ["neighborhood"])
            .withColumn(
                "block",
                when(outside, _random_block("outer")).otherwise(
                    n_outer + _random_block("inner")
                ),
            )
            .withColumn("opposite", explode(sequence(lit(0), last_paired_block)))
            .withColumn(
                "tile",
                struct(least(block, "opposite"), greatest(block, "opposite")).cast(
                    "string"
                ),
            )
            .withColumns(
                {
                    "in_first": block <= col("opposite"),
                    "in_second": block >= col("opposite"),
                }
            )
        )
        return self._verified(self._pairs_in(tiles, every_pair=True))

    def mixed_neighborhoods(self, labeled_members: DataFrame) -> DataFrame:
        """Return the members of neighborhoods that span multiple components.

        Neighborhoods with many members outside their largest component are split first.
        """
        members = self._mixed(labeled_members)
        hot_keys = (
            members.filter("outside")
            .groupBy("neighborhood")
            .count()
            .filter(col("count") > 2 * _BLOCK_MEMBERS)
        )
        hot_keys = materialize(hot_keys, "crowded-neighborhoods")
        if hot_keys.isEmpty():
            return members
        nodes = members.join(hot_keys, "neighborhood", "left_semi").select(
            "node", "root"
        )
        nodes = materialize(nodes.distinct(), "crowd")
        rebucketed = split_hot_buckets(
            self.candidates.join(nodes, "node", "left_semi"), self.ratio
        ).join(nodes, "node")
        return members.join(hot_keys, "neighborhood", "left_anti").unionByName(
            self._mixed(rebucketed)
        )

    def _mixed(self, labeled_members: DataFrame) -> DataFrame:
        """Keep multi-component neighborhoods, flag members ``outside`` the largest component, and add sketches."""
        component_sizes = labeled_members.groupBy("neighborhood", "root").count()
        neighborhood_stats = component_sizes.groupBy("neighborhood").agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            count("*").alias("groups"),
        )
        members = join_aggregate(
            labeled_members, neighborhood_stats.filter("groups > 1"), ["neighborhood"]
        )
        members = members.select(
            "neighborhood", "node", "root", expr("root <> largest").alias("outside")
        )
        return materialize(self._with_sketches(members), "mixed-neighborhoods")

    def _with_sketches(self, members: DataFrame) -> DataFrame:
        return members.join(self.candidates.select("node", "size", "sketch"), "node")

    def _pairs_in(self, tiles: DataFrame, every_pair: bool) -> DataFrame:
        ratio = self.ratio

        def compare(tile: pa.Table) -> pa.Table:
            return _compare_tile(ratio, every_pair, tile)

        tiles = tiles.select(
            "neighborhood",
            "tile",
            "node",
            "root",
            "size",
            "sketch",
            "in_first",
            "in_second",
        )
        return tiles.groupBy("neighborhood", "tile").applyInArrow(compare, _PAIRS)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs whose exact Jaccard similarity meets the threshold, smaller node first."""
        pairs = pairs.select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        pairs = materialize(pairs.distinct(), "possible-pairs")
        endpoints = broadcast_if_small(
            pairs.select(explode(array("one", "other")).alias("node"))
        )
        sets = self.candidates.join(endpoints, "node", "left_semi").select(
            "node", "shingles"
        )
        scored_pairs = (
            pairs.join(sets.toDF("one", "ones"), "one")
            .join(sets.toDF("other", "others"), "other")
            .withColumn(
                "shared", size(array_intersect("ones", "others")).cast("bigint")
            )
            .withColumn("either", size("ones") + size("others") - col("shared"))
        )
        is_similar = col("shared") * self.ratio[1] >= col("either") * self.ratio[0]
        return scored_pairs.filter(is_similar).select(
            "one", "other", expr("shared / either").alias("similarity")
        )


def similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct sets (``one``, ``other``, ``similarity``), and each row's id and ``node``.

    The edge count is quadratic in the number of near duplicates of a text. Use ``near_duplicate_groups`` to
    avoid that cost when only the groups are needed.
    """
    search = _Search.over(documents, similarity, id_column, text_column)
    edges = search.links_between(search.members.withColumn("root", col("node")))
    return edges, search.sets.select(col("row.id").alias(id_column), "node")


def _assign_components(
    documents: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    """Return ``row``, ``size`` and ``first``, the row with the smallest id in the same connected component."""
    output_path = new_scratch_path(documents.sparkSession, "near-duplicates")
    with scratch_scope(documents.sparkSession):
        search = _Search.over(documents, similarity, id_column, text_column)
        components = connected_components(search.likely_links(), "one", "other")
        cross_edges = search.links_between(
            _with_component_roots(search.members, components)
        )
        for side in ("one", "other"):
            cross_edges = (
                _with_component_roots(cross_edges, components, side)
                .drop(side)
                .withColumnRenamed("root", side)
            )
        merged_components = connected_components(cross_edges, "one", "other")

        rows = _with_component_roots(
            _with_component_roots(search.sets, components), merged_components, "root"
        )
        canonical_row = F.min(struct(col("row.id").isNull(), "row"))["row"].alias(
            "first"
        )
        rows = join_aggregate(rows, rows.groupBy("root").agg(canonical_row), ["root"])
        canonical_row = when(col("size") > 0, col("first")).otherwise(col("row"))
        return save(
            rows.select("row", "size", canonical_row.alias("first")), output_path
        )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The components match those of the full similarity graph, but edges between already connected nodes are skipped.
    ``component_id`` is null only if every id in the component is null. Rows sharing an id are matched on text alone.
    """
    return _assign_components(documents, similarity, id_column, text_column).select(
        col("row.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Each text without words is its own group.

    Ties between rows with the same id and text go to the row whose remaining columns sort first as strings.
    """
    rows = _assign_components(documents, similarity, id_column, text_column)
    join_key = row_join_key(documents[id_column], documents[text_column])
    return deduplicate_by_key(
        documents, join_key, rows.filter("row = first").select("row")
    )
