import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit

from nimbostar.llm.product_grid import ProductGrid
from nimbostar.llm.vector_search import IndexSettings, MultiIndex, SearchSettings
from tests.support import table, collect_sorted_tuples


def embeddings(spark, rows):
    """Build an embeddings DataFrame with extra columns that collide with the operator's internal column names."""
    colliding_columns = dict.fromkeys(
        ["id", "vector", "cell", "query", "shard", "score", "rank"], lit("own")
    )
    return table(spark, "vec_id bigint, embedding array<double>", rows).withColumns(
        colliding_columns
    )


def reference_nearest_neighbors(
    queries: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        products = (
            (vec_id, map(float.__mul__, query, vector))
            for vec_id, vector in rows
            if vec_id != query_id
        )
        scored = sorted(
            (-[*accumulate(terms)][-1], vec_id is None, vec_id)
            for vec_id, terms in products
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, _, vec_id) in enumerate(scored[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("dimension", [1, 7])
def test_grid_walk_visits_each_cell_once_in_ascending_total_distance(dimension):
    rng = np.random.default_rng(0)
    grid = ProductGrid.fit(rng.normal(size=(300, dimension)), 9, 5)
    query = rng.normal(size=dimension)
    centroids = np.array(
        [np.append(first, second) for first in grid.first for second in grid.second]
    )
    assert list(grid.walk(query)) == np.argsort(-centroids @ query).tolist()
    assert grid.cells_of(centroids).tolist() == [*range(len(grid))]


def test_clustered_vectors_reach_target_recall_with_small_search_budget(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 12))[rng.integers(40, size=4000)] + rng.normal(
        scale=0.2, size=(4000, 12)
    )
    rows = [*enumerate((vectors * rng.uniform(0.8, 1.2, (4000, 1))).tolist())]
    MultiIndex.build(
        embeddings(spark, rows), str(tmp_path), IndexSettings(sample_rows=1000)
    )
    index = MultiIndex.open(spark, str(tmp_path))
    queries = embeddings(spark, rows[::20])
    assert index.entries.count() == index.cell_sizes.sum() == len(rows)

    budget, recall = index.calibrate(queries, SearchSettings(sample_queries=100))
    assert budget < len(rows) / 4 and recall >= 0.95
    hits = collect_sorted_tuples(index.search(queries, budget=budget))
    assert [hit[:2] for hit in hits] == [
        (query_id, rank) for query_id, _ in rows[::20] for rank in range(1, 21)
    ]
    expected = {
        (query_id, *neighbor)
        for query_id, _, *neighbor in reference_nearest_neighbors(rows[::20], rows, 20)
    }
    assert sum(
        (query_id, *neighbor) in expected for query_id, _, *neighbor in hits
    ) >= 0.9 * len(expected)


def test_full_recall_matches_brute_force_with_small_tiles_and_skewed_cell(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 5))
    vectors[::3] = vectors[0] * 3
    vectors[1::30] = rng.integers(1, 3, size=(30, 5))
    rows = [
        *enumerate(vectors.tolist()),
        *[(0, vectors[0].tolist())] * 50,
        (None, [9.0] * 5),
    ]
    queries = [*rows[:200], rows[-1], (4, [1.0, 0.0, 0.0, 0.0, 0.0])]
    index = MultiIndex.build(
        embeddings(spark, rows).repartition(3),
        str(tmp_path),
        IndexSettings(cell_rows=8),
    )
    settings = SearchSettings(neighbors=6, recall=1, tile_bytes=8 * 5 * 70)
    hits = index.search(embeddings(spark, queries * 2), settings)
    assert Counter(collect_sorted_tuples(hits)) == Counter(
        reference_nearest_neighbors(queries, rows, 6)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [5.0],
        [1.0] * 100_000,
    ]
    vectors_df = embeddings(
        spark,
        [
            (1, [1.0, 0.0]),
            (2, [-2.0, 1.0]),
            (3, [0.0, 4.0]),
            *enumerate(invalid_vectors, 4),
        ],
    )
    hits = MultiIndex.build(vectors_df, str(tmp_path)).search(vectors_df)
    assert hits.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted_tuples(hits) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 4.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 4.0),
        (3, 2, 1, 0.0),
    ]


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_no_hits_without_queries_or_candidates(spark, tmp_path, rows, queries):
    assert (
        MultiIndex.build(embeddings(spark, rows), str(tmp_path))
        .search(embeddings(spark, queries))
        .isEmpty()
    )


def test_incremental_index_deduplicates_and_handles_distribution_shift(spark, tmp_path):
    rng = np.random.default_rng(3)
    index_dir = str(tmp_path)
    rows = [
        *enumerate(
            np.vstack(
                [rng.normal(size=(300, 6)), rng.normal(3, size=(300, 6))]
            ).tolist()
        )
    ]
    for batch in (rows[:300], [*rows[250:], (900, None), (901, [1.0])], rows[590:]):
        index = MultiIndex.extend(embeddings(spark, batch), index_dir)
    assert index.entries.count() == index.cell_sizes.sum() == len(rows)

    hits = index.search(
        embeddings(spark, rows[::20]), SearchSettings(neighbors=5, recall=1)
    )
    assert collect_sorted_tuples(hits) == reference_nearest_neighbors(
        rows[::20], rows, 5
    )
    with pytest.raises(ValueError, match="of length 6, not array<double> of length 2"):
        MultiIndex.extend(embeddings(spark, [(902, [1.0, 2.0])]), index_dir)
