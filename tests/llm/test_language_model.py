import math
import random
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from nimbostar.llm import language_model
from nimbostar.llm.batches import mix64
from nimbostar.llm.language_model import TreeSettings, fit_suffix_tree, score_texts
from nimbostar.llm.packed_shuffle import PackedShuffle
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, split_words
from tests.support import collect_rows, collect_sorted_tuples

END, UNSEEN = " end ", " unseen "
SETTINGS = TreeSettings(hot_share=2e-3)


def generate_texts(seed: int, count: int) -> list[str]:
    """Generate texts mixing random words with phrases where the word after "then" depends on the one before it."""
    rng = random.Random(seed)
    phrases = [
        "Rain then floods",
        "sun then drought",
        "red sky at night",
        "grey sky at dawn",
    ]
    return [
        " ".join(rng.choice(phrases + random_words(rng, 3, 300)) for _ in range(12))
        for _ in range(count)
    ]


def reference_distributions(
    texts: list[str | None], settings: TreeSettings
) -> dict[tuple, dict[str, float]]:
    """Compute the full next-token distribution of every retained context by brute force."""
    next_token_counts = defaultdict(Counter)
    for tokens in ([END, *split_words(text), END] for text in texts):
        for pos in range(1, len(tokens)):
            for depth in range(min(pos, settings.max_depth) + 1):
                next_token_counts[tuple(tokens[pos - depth : pos])][tokens[pos]] += 1
    unigrams = next_token_counts.pop(())
    tree = {
        (): {
            word: (unigrams[word] + 1) / (unigrams.total() + len(unigrams) + 1)
            for word in [*unigrams, UNSEEN]
        }
    }
    for context, counts in sorted(
        next_token_counts.items(), key=lambda entry: len(entry[0])
    ):
        parent_probs, frequent_words = lookup_distribution(tree, context), [
            word for word in counts if counts[word] >= settings.min_count
        ]
        parent_weight = settings.smoothing + settings.discount * len(frequent_words)
        smoothed_total = counts.total() + settings.smoothing
        frequent_probs = {
            word: (
                counts[word] - settings.discount + parent_weight * parent_probs[word]
            )
            / smoothed_total
            for word in frequent_words
        }
        backoff_weight = (1 - sum(frequent_probs.values())) / (
            1 - sum(parent_probs[word] for word in frequent_words)
        )
        probs = {
            word: frequent_probs.get(word, backoff_weight * parent_prob)
            for word, parent_prob in parent_probs.items()
        }
        kl_divergence = sum(
            probs[word] * math.log(probs[word] / parent_probs[word]) for word in probs
        )
        if (
            frequent_words
            and counts.total() * kl_divergence
            >= settings.min_divergence * len(frequent_words)
        ):
            tree[context] = probs
    return tree


def lookup_distribution(tree: dict[tuple, dict], history: tuple) -> dict[str, float]:
    return next(
        tree[history[start:]]
        for start in range(len(history) + 1)
        if history[start:] in tree
    )


def test_scores_match_brute_force_reference(spark):
    train_texts = generate_texts(1, 300) + EDGE_CASE_TEXTS
    texts = [
        *generate_texts(2, 30),
        *EDGE_CASE_TEXTS,
        "never seen before",
        " ".join(generate_texts(3, 3000)),
    ]
    tree = reference_distributions(train_texts, SETTINGS)
    assert all(sum(probs.values()) == pytest.approx(1) for probs in tree.values())

    model = fit_suffix_tree(
        documents(spark, [*enumerate(train_texts)]).repartition(3), SETTINGS
    )
    assert model.contexts_by_depth() == [
        sum(len(context) == depth for context in tree) for depth in (1, 2, 3)
    ]
    assert {("rain", "then"), ("red", "sky", "at")} <= tree.keys() and (
        "at",
        "night",
    ) not in tree

    rows = collect_rows(score_texts(documents(spark, [*enumerate(texts)]), model))
    assert len(rows) == len(texts)
    for row in rows:
        tokens = [
            END,
            *(
                word if word in tree[()] else UNSEEN
                for word in split_words(texts[row["doc_id"]])
            ),
            END,
        ]
        histories = [
            tuple(tokens[max(pos - 3, 0) : pos]) for pos in range(1, len(tokens))
        ]
        expected_score = sum(
            math.log10(lookup_distribution(tree, history)[token])
            for history, token in zip(histories, tokens[1:])
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens) - 1,
            len(tokens) - 1 - tokens.count(UNSEEN),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10(tree[()][token]) for token in tokens[1:])
        )
        assert row["score"] == pytest.approx(expected_score)
        assert row["doc_id"] >= 30 or row["score"] > row["base_score"]


def test_learns_rare_phrase_in_large_corpus(spark):
    train_texts = ["filler " * 10_000] * 100 + ["red sky at night"] * 4
    model = fit_suffix_tree(documents(spark, [*enumerate(train_texts)]))
    (row,) = collect_rows(
        score_texts(documents(spark, [(1, "red sky at night")]), model)
    )
    tree = reference_distributions(train_texts, TreeSettings())
    tokens = (END, "red", "sky", "at", "night", END)
    assert {("red",), ("sky",), ("at",)} <= tree.keys()
    expected = sum(
        math.log10(lookup_distribution(tree, tokens[:pos])[tokens[pos]])
        for pos in range(1, len(tokens))
    )
    assert row["score"] == pytest.approx(expected)


def test_scores_are_independent_of_hot_sequence_selection(spark):
    docs_df = documents(spark, [*enumerate(generate_texts(1, 100) + EDGE_CASE_TEXTS)])
    all_hot_model, no_hot_model = (
        fit_suffix_tree(docs_df, TreeSettings(hot_share=share)) for share in (0, 1)
    )
    assert (
        len(all_hot_model.hot) == all_hot_model.sequences.count()
        and no_hot_model.hot.empty
    )
    saturated_filter_model = replace(
        no_hot_model,
        stored=replace(no_hot_model.stored, blocks=no_hot_model.stored.blocks | -1),
    )
    expected, *actual = (
        dict(collect_sorted_tuples(score_texts(docs_df, model), "doc_id", "score"))
        for model in (all_hot_model, no_hot_model, saturated_filter_model)
    )
    assert actual == [pytest.approx(expected)] * 2


def test_scores_are_independent_of_shard_and_hop_counts(spark, monkeypatch):
    docs_df = documents(spark, [*enumerate(generate_texts(1, 100) + EDGE_CASE_TEXTS)])
    settings = replace(SETTINGS, max_depth=1)
    expected = dict(
        collect_sorted_tuples(
            score_texts(docs_df, fit_suffix_tree(docs_df, settings)), "doc_id", "score"
        )
    )
    monkeypatch.setattr(
        language_model,
        "_shuffle_for",
        lambda *_: PackedShuffle(13, routes=4, block_records=16),
    )
    actual = dict(
        collect_sorted_tuples(
            score_texts(docs_df, fit_suffix_tree(docs_df, settings)), "doc_id", "score"
        )
    )
    assert actual == pytest.approx(expected)


def test_word_counts_for_large_batch_are_exact_with_bounded_memory():
    batch = pa.record_batch({"text": ["a b a c " * 250] * 8000})
    counts = Counter()
    tracemalloc.start()
    try:
        for partial_counts in language_model._count_words(iter([batch])):
            counts.update(
                dict(
                    zip(
                        partial_counts["gram"].to_pylist(),
                        partial_counts["count"].to_pylist(),
                    )
                )
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(counts.values()) == [8000, 2_000_000, 2_000_000, 4_000_000]
    assert peak_bytes < 48 << 20


def test_aggregation_is_exact_for_hot_keys_and_hashes_differing_by_one_bit():
    base_hashes = mix64(np.arange(50_000))
    hashes = np.concatenate(
        [base_hashes, base_hashes ^ 1, base_hashes, np.full(100_000, 7)]
    )
    chunks = [(0, np.stack([hashes, np.ones_like(hashes)]))] * 5
    totals = np.hstack(
        [
            *language_model._aggregate_incrementally(
                iter(chunks), slice(1, None), np.int64
            )
        ]
    )
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    assert np.array_equal(totals[:, np.argsort(totals[0])], [unique_hashes, 5 * counts])


def test_sequence_counts_and_scores_are_exact_across_slices_of_one_partition(spark):
    text = "a b a c " * 250
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(1500)]).coalesce(1)
    model = fit_suffix_tree(docs_df, TreeSettings(max_depth=1))
    bigram_counts = Counter(pairwise([END, *split_words(text), END]))
    assert collect_sorted_tuples(
        model.sequences.filter("not is_word"), "count"
    ) == sorted((1500 * n,) for n in bigram_counts.values())
    scores = collect_rows(score_texts(docs_df, model))
    assert sorted((row["doc_id"], row["n_known"]) for row in scores) == [
        (doc_id, 1001) for doc_id in range(1500)
    ]
    assert [row["score"] for row in scores] == pytest.approx(
        [scores[0]["score"]] * 1500
    )


def test_small_model_does_not_write_one_file_per_shuffle_partition(spark, configure):
    parallelism = spark.sparkContext.defaultParallelism
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": str(3 * parallelism)})
    model = fit_suffix_tree(
        documents(spark, [*enumerate(generate_texts(1, 100))]),
        TreeSettings(max_depth=1),
    )
    assert len(model.sequences.inputFiles()) <= parallelism


def test_duplicate_rows_duplicate_ids_and_null_ids_are_scored_independently(spark):
    model = fit_suffix_tree(documents(spark, [(1, "a b")]))
    scores_df = score_texts(
        documents(spark, [(1, "a x"), (1, "a x"), (1, "b"), (None, "a x")]), model
    )
    assert collect_sorted_tuples(scores_df, "doc_id", "n_tokens", "n_known") == [
        (None, 3, 2),
        (1, 2, 2),
        (1, 3, 2),
        (1, 3, 2),
    ]
    oov_scores = [
        row["score"] for row in collect_rows(scores_df.filter("n_tokens = 3"))
    ]
    assert oov_scores == pytest.approx([math.log10(2 / 7 * 1 / 7 * 2 / 7)] * 3)


def test_fit_and_score_handle_empty_input(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert collect_sorted_tuples(
        score_texts(documents(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_texts(documents(spark, []), model).isEmpty()
