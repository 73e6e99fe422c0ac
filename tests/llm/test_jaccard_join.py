import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from nimbostar.llm import jaccard_join, sketch_join
from nimbostar.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from nimbostar.llm.parity_sketch import (
    Similarity,
    band_entries,
    bit_sketch,
    fold_to_lowest_band,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_words,
    split_words,
)
from tests.support import collect_sorted_tuples


def build_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def reference_similar_pairs(
    shingle_sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate a test corpus for near-duplicate detection.

    Includes chains of edited copies, one large cluster, texts that share a long passage,
    and pairs at the similarity threshold.
    """
    rng, texts = random.Random(seed), []
    for length, cluster_size in [
        (6, 4),
        (9, 6),
        (20, 8),
        (36, 8),
        (68, 12),
        (130, 12),
        (700, 5),
        (90, 130),
    ]:
        cluster = [random_words(rng, length)]
        while len(cluster) < cluster_size:
            variant = list(rng.choice(cluster))
            for _ in range(rng.randrange(1 + length // 25)):
                variant[rng.randrange(len(variant))] = random_words(rng, 1)[0]
            cluster.append(
                variant[rng.choice([0, 0, 1, len(variant) // 6]) :]
                + random_words(rng, rng.randrange(2))
            )
        texts += cluster
    passage = random_words(rng, 70)
    texts += [passage + random_words(rng, rng.randrange(5, 60)) for _ in range(50)]
    for size in (3, 6, 15, 30, 63, 126):
        words = random_words(rng, size * 4 // 3 + 5)
        texts += [words[: size + 4], words[:-1], words[2:]]
    rng.shuffle(texts)
    return (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS
        + ["ONE", "a b a b a b a", "b a b a b a b a b"]
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 150), st.floats(0, 1), st.integers(0, 2**32), st.booleans())
def test_similar_sets_share_required_signatures_in_at_least_one_band(
    num_shared, split_ratio, seed, skewed
):
    num_different = num_shared // 3
    low, high = (0, 2**40) if skewed else (-(2**63), 2**63 - 1)
    hashes = np.random.default_rng(seed).integers(low, high, num_shared + num_different)
    split_index = round(num_different * split_ratio)
    left = np.sort(hashes[: num_shared + split_index])
    right = np.sort(hashes[split_index:])
    assert any(
        len(np.intersect1d(a.signatures, b.signatures)) >= max(a.required, b.required)
        for a in band_entries(left, (3, 4))
        for b in band_entries(right, (3, 4))
    )
    sketches = fold_to_lowest_band([bit_sketch(left), bit_sketch(right)])
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= num_different


@pytest.mark.parametrize("block_members", [256, 12])
def test_groups_match_connected_components_of_similarity_graph(
    spark, monkeypatch, block_members
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_MEMBERS", block_members)
    texts = generate_near_duplicates(block_members)
    shingle_sets = [build_shingles(text, 5) for text in texts]
    group_ids = list(range(len(texts)))
    for i, j in reference_similar_pairs(shingle_sets, 0.75):
        min_id, max_id = sorted((group_ids[i], group_ids[j]))
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]
    groups_df = near_duplicate_groups(
        documents(spark, [*enumerate(texts)]).repartition(3)
    )
    assert collect_sorted_tuples(groups_df) == [
        *zip(range(len(texts)), map(len, shingle_sets), group_ids)
    ]


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(0.5, shingle_words=2)])
def test_finds_all_similar_pairs_of_distinct_sets_with_broadcast_disabled(
    spark, monkeypatch, configure, similarity
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_MEMBERS", 30)
    monkeypatch.setattr(sketch_join, "_SHINGLES_PER_SHARD", 1500)
    monkeypatch.setattr("nimbostar.llm.rows.BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = generate_near_duplicates(3)
    shingle_sets = [build_shingles(text, similarity.shingle_words) for text in texts]
    edges_df, membership_df = similar_pairs(
        documents(spark, [*enumerate(texts)]).repartition(3), similarity
    )
    node_by_doc = dict(collect_sorted_tuples(membership_df))
    expected = {
        (
            *sorted((node_by_doc[i], node_by_doc[j])),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in reference_similar_pairs(shingle_sets, similarity.threshold)
        if shingle_sets[i] != shingle_sets[j]
    }
    assert len(set(node_by_doc.values())) == len(set(shingle_sets))
    assert collect_sorted_tuples(edges_df) == sorted(expected)


@pytest.mark.parametrize("pages", [1000, 4000])
def test_shared_template_does_not_inflate_candidate_pairs(spark, pages):
    rng = random.Random(5)
    template = random_words(rng, 170, 10**6)
    texts = [template + random_words(rng, 32, 10**6) for _ in range(pages)]
    texts += [text[:-3] for text in texts[::100]]
    docs_df = documents(spark, [*enumerate(map(" ".join, texts))])
    search = jaccard_join._Search.over(docs_df, Similarity(), "doc_id", "text")
    candidates_df = search.mixed_neighborhoods(
        search.members.withColumn("root", col("node"))
    )
    num_pairs = sum(
        size * (size - 1) // 2
        for (size,) in collect_sorted_tuples(
            candidates_df.groupBy("neighborhood").count(), "count"
        )
    )
    assert pages // 100 <= num_pairs <= 3 * pages // 100


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    words = random_words(random.Random(4), 150_000, 10**6)
    long_text = " ".join(words)
    reversed_tail_text = " ".join(words[:90_000] + words[:89_999:-1])
    rows = [
        (5, long_text),
        (4, long_text + " more"),
        (6, reversed_tail_text),
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (None, "C"),
    ]
    rows += [(None, "d"), (2, None), (3, None)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    expected = [
        (None, "d"),
        (1, "a b"),
        (1, "c"),
        (2, None),
        (3, None),
        (4, long_text + " more"),
        (6, reversed_tail_text),
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
