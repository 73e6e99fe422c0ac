import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from nimbostar.llm.ranked_search import LexicalIndex, RankingSettings, Segment
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import file_mtimes, table, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_ranked_search(
    rows: list[tuple], items: list[tuple], settings: RankingSettings
) -> Counter:
    docs = [
        (doc_id, counts) for doc_id, text in rows if (counts := Counter(terms(text)))
    ]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(t for _, counts in docs for t in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }

    def score(query_counts: Counter, counts: Counter) -> int:
        norm = (
            100
            - settings.length_percent
            + settings.length_percent * counts.total() * len(docs) // total_terms
        )
        return sum(
            query_counts[term]
            * idf[term]
            * (10**9 * tf // (1000 * tf + settings.saturation_tenths * norm))
            for term, tf in counts.items()
            if term in query_counts
        )

    hits = Counter()
    for item_id, text in set(items):
        query_counts = Counter(terms(text))
        scored = sorted(
            (-score(query_counts, counts), doc_id is None, doc_id)
            for doc_id, counts in docs
        )
        top_k = enumerate(scored[: settings.hits], 1)
        hits.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in top_k
            if neg_score
        )
    return hits


def skewed_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        random_words(rng, 1, rng.choice([4, 40, 900]))[0] for _ in range(num_words)
    )


@pytest.mark.parametrize(
    "settings", [RankingSettings(), RankingSettings(3, 12, 100, block_bytes=4000)]
)
def test_search_matches_brute_force_scoring(spark, tmp_path, settings):
    rng = random.Random(1)
    texts = [skewed_text(rng, rng.choice([1, 5, 30, 200])) for _ in range(900)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["Much copied, much LOVED"] * 450,
        "long " * 2_000_000 + "ending",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "only here"), (7, "only here"), (7, "only here")]
    queries = [
        skewed_text(rng, num_words) for num_words in (1, 2, 8, 9, 30, 30, 70, 3000)
    ]
    items = [
        *enumerate(
            [*queries, *EDGE_CASE_TEXTS, "much MUCH loved", "ending", "unheard", "?!"]
        )
    ]
    items += [(None, "only"), (0, "here"), (0, "here")]

    LexicalIndex.build(documents(spark, rows).repartition(3), str(tmp_path / "index"))
    hits = LexicalIndex.open(spark, str(tmp_path / "index")).search(
        table(spark, ITEMS_SCHEMA, items), settings
    )
    assert hits.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(collect_sorted_tuples(hits)) == reference_ranked_search(
        rows, items, settings
    )


def test_term_in_every_document_is_split_across_segments_and_scores_zero(
    spark, tmp_path
):
    corpus = spark.range(9000, numPartitions=1).selectExpr(
        "string(id) as doc_id", "concat('the w', id % 3000) as text"
    )
    index = LexicalIndex.build(corpus, str(tmp_path / "index"))
    assert max(
        collect_sorted_tuples(index.postings.filter("term = 'the'"), "holders")
    ) <= (4096,)
    hits = index.search(table(spark, ITEMS_SCHEMA, [(1, "the"), (2, "the w7")]))
    assert collect_sorted_tuples(hits, "item_id", "rank", "doc_id") == [
        (2, 1, "3007"),
        (2, 2, "6007"),
        (2, 3, "7"),
    ]


def test_prunes_masks_that_cannot_reach_top_k(spark, tmp_path):
    rows = [
        (doc_id, "common rare" if doc_id % 100 == 0 else "common")
        for doc_id in range(3000)
    ]
    postings = LexicalIndex.build(
        documents(spark, rows).coalesce(1), str(tmp_path / "index")
    ).postings
    encoded_postings = postings.selectExpr(
        "*", "array_position(array('common', 'rare'), term) as code"
    ).toArrow()
    segment = Segment(encoded_postings, 3000, 3030, RankingSettings())
    positions, _ = segment.best(np.array([1, 2]), np.array([1, 5000]))
    assert positions.tolist() == [*range(0, 1000, 100)] and segment.scored < 200


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_returns_no_hits_when_corpus_or_queries_have_no_terms(
    spark, tmp_path, rows, items
):
    index = LexicalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    assert index.search(table(spark, ITEMS_SCHEMA, items)).isEmpty()


def test_incremental_index_matches_full_corpus_ranking(spark, tmp_path):
    rng = random.Random(2)
    index_dir = str(tmp_path / "index")
    rows = [
        (None, "only here"),
        *((doc_id, skewed_text(rng, rng.choice([0, 5, 80]))) for doc_id in range(300)),
    ]
    items = [
        *enumerate(["only", *(skewed_text(rng, num_words) for num_words in (1, 9, 40))])
    ]
    LexicalIndex.extend(documents(spark, rows[:120]).coalesce(2), index_dir)
    initial_mtimes = {
        path: mtime
        for path, mtime in file_mtimes(index_dir).items()
        if path.endswith(".parquet")
    }
    for batch in ([rows[0], *rows[100:]], [(5, "another text under a known id")], []):
        index = LexicalIndex.extend(documents(spark, batch).coalesce(2), index_dir)

    hits = index.search(table(spark, ITEMS_SCHEMA, items))
    assert Counter(collect_sorted_tuples(hits)) == reference_ranked_search(
        rows, items, RankingSettings()
    )
    assert file_mtimes(index_dir).items() >= initial_mtimes.items()
    with pytest.raises(ValueError, match="ids of type bigint"):
        LexicalIndex.extend(
            table(spark, "doc_id string, text string", [("a", "b")]), index_dir
        )
