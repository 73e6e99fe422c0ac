"""Toxicity scoring with a weighted lexicon.

The weights of the matched terms are summed and normalized by the square root of the text length, so an insult counts
for less in a long text without being diluted entirely. A sigmoid maps the result to a score between 0 and 1. Null
or empty text has no matches and gets the minimum score.

The lexicon is seeded with a short list of English insults. Training on labelled documents adds terms in any language
and fits all the weights. The score depends only on the document text.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    sqrt,
    xxhash64,
)

from nimbostar.functions import ColumnOrName
from nimbostar.llm.batches import (
    Words,
    map_texts,
    run_indices,
    to_struct_array,
    text_slices,
)
from nimbostar.llm.lexicon import Lexicon, fold
from nimbostar.sources.scratch import materialize, scratch_scope

# Common English insults and abusive phrases. Mild terms also have benign uses, so they get a lower initial weight.
_INSULTS = (
    "asshole*, bastard, bastards, bitch, bitches, cretin, cretins, dickhead*, dimwit*, douchebag*, dumbass*, fuck*, "
    "go to hell, idiot, idiots, imbecile*, jackass*, kill yourself, moron, morons, motherfuck*, piece of shit, scum, "
    "scumbag*, shithead*, slut, sluts, wanker*, whore, whores"
)
_MILD_TERMS = "clown, disgusting, dumb, freak, jerk, loser, losers, pathetic, shit, shut up, stupid, trash, ugly, worthless"
SEED_WEIGHTS = dict.fromkeys(_INSULTS.split(", "), 12.0) | dict.fromkeys(
    _MILD_TERMS.split(", "), 6.0
)
# Benign phrases that contain a seed term and would otherwise be false positives.
EXCEPTION_PHRASES = (
    "bastard file, bastard sword, circus clown, clown fish, deaf and dumb, dumb luck, freak accident, freak storm, "
    "idiot light, idiot proof, jerk chicken, knee jerk, pathetic fallacy, pond scum, soap scum, trash bag, trash bin, "
    "trash can, trash collection, take out the trash, ugly duckling"
).split(", ")


def _length_norm_factor(word_count: int | np.ndarray) -> float | np.ndarray:
    """Return the length normalization factor for a match: 1 at 50 words, and only slightly more for shorter texts."""
    return (100 / (word_count + 50)) ** 0.5


def _term_frequencies(lexicon: Lexicon, folded_text: str) -> dict[str, float]:
    """Return the length-normalized frequency of each lexicon term found in a folded text."""
    scale = _length_norm_factor(folded_text.count(" ") - 1)
    return {
        term: count * scale
        for term, count in Counter(lexicon.terms_in(folded_text)).items()
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon = field(
        default_factory=lambda: Lexicon(SEED_WEIGHTS, EXCEPTION_PHRASES)
    )
    intercept: float = -4.0

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct column with the toxicity ``score`` and the distinct matched ``terms``."""
        return map_texts(self._assess, text, "score double, terms array<string>")

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        term_freqs = [
            _term_frequencies(self.lexicon, text) for text in fold(texts).to_pylist()
        ]
        totals = [
            sum(self.lexicon.weights[term] * freq for term, freq in freqs.items())
            for freqs in term_freqs
        ]
        scores = _sigmoid(self.intercept + np.array(totals, float))
        return to_struct_array(
            score=scores, terms=pa.array(map(sorted, term_freqs), pa.list_(pa.string()))
        )


@dataclass(frozen=True)
class TrainingSettings:
    max_rows: int = 30_000
    """Maximum number of labelled documents to train on, sampled by a hash of their ids."""
    stem_letters: Sequence[int] = (4, 5, 6, 7)
    """Prefix lengths to try as stems in addition to whole words, so that unseen word forms also match."""
    min_ratio: float = 5.0
    """Minimum ratio of a new term's mean frequency in toxic documents to that in clean documents."""
    min_evidence: float = 3.0
    """Minimum z-score for a new term's frequency difference between toxic and clean documents."""
    sparsity: float = 0.6
    """L1 penalty on the weights of new terms. Excludes words that merely co-occur with toxic ones."""
    inertia: float = 0.02
    """L2 penalty on each weight's deviation from its initial value."""


def _aggregate_term_stats(
    stem_letters: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's or stem's document count, frequency sum and sum of squares, per label and text slice."""
    for batch, toxic in (
        (batch, toxic) for batch in batches for toxic in (False, True)
    ):
        for texts in text_slices(
            batch["folded"].filter(pc.equal(batch["toxic"], toxic))
        ):
            words = Words.of(texts)
            for stem_length in (None, *stem_letters):
                terms = words.distinct
                if stem_length:
                    stems = pc.binary_join_element_wise(
                        pc.utf8_slice_codeunits(terms, 0, stem_length), "*", ""
                    )
                    terms = pc.if_else(
                        pc.greater_equal(pc.utf8_length(terms), stem_length), stems, ""
                    )
                terms = terms.dictionary_encode()
                keys = terms.indices.to_numpy().astype(np.int64)[words.codes] * len(
                    texts
                ) + run_indices(words.per_text)
                keys, counts = np.unique(keys, return_counts=True)
                term_idx, text_idx = np.divmod(keys, len(texts))
                freqs = counts * _length_norm_factor(words.per_text)[text_idx]
                yield pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "toxic": np.full(len(terms.dictionary), toxic),
                        "documents": np.bincount(term_idx),
                        "amount": np.bincount(term_idx, freqs).astype(float),
                        "squares": np.bincount(term_idx, freqs**2).astype(float),
                    }
                )


def _candidate_terms(
    examples: DataFrame, toxic_rate: float, settings: TrainingSettings
) -> list[str]:
    """Return terms that occur in at least two toxic documents and pass a score test, by descending z-score."""
    schema = (
        "term string, toxic boolean, documents bigint, amount double, squares double"
    )
    term_stats = (
        examples.select("folded", "toxic")
        .mapInArrow(partial(_aggregate_term_stats, settings.stem_letters), schema)
        .groupBy("term")
        .agg(
            expr("sum(if(toxic, documents, 0))").alias("toxic_documents"),
            (expr("sum(if(toxic, amount, 0))") * (1 - toxic_rate)).alias("toxic"),
            (expr("sum(if(toxic, 0, amount))") * toxic_rate).alias("clean"),
            sqrt(F.sum("squares") * toxic_rate * (1 - toxic_rate)).alias(
                "standard_error"
            ),
        )
        .withColumn("evidence", expr("(toxic - clean) / standard_error"))
        .where("term <> '' and toxic_documents > 1")
        .where(
            (col("toxic") >= settings.min_ratio * col("clean"))
            & (col("evidence") >= settings.min_evidence)
        )
    )
    return [
        term
        for _, term in sorted(
            term_stats.select(-F.round("evidence", 6), "term").collect()
        )
    ]


def _fit_weights(
    labels: np.ndarray,
    matches: pd.DataFrame,
    base_model: ToxicityModel,
    settings: TrainingSettings,
) -> ToxicityModel:
    """Fit a logistic regression with non-negative weights by coordinate descent, starting from ``base_model``."""
    prior, intercept = base_model.lexicon.weights, base_model.intercept
    features = {
        term: (rows["example"].to_numpy(), rows["amount"].to_numpy())
        for term, rows in matches.groupby("term")
    }
    weights = dict.fromkeys(features, 0.0) | prior
    totals = np.zeros(len(labels))
    for term, (rows, freqs) in features.items():
        totals[rows] += weights[term] * freqs

    def newton_step(
        rows: np.ndarray | slice, freqs: np.ndarray, reg_grad: float, reg_hess: float
    ) -> float:
        scores = _sigmoid(intercept + totals[rows])
        step = (freqs @ (scores - labels[rows]) + reg_grad) / (
            freqs**2 @ (scores * (1 - scores)) + reg_hess
        )
        return max(-1.0, min(1.0, float(step)))

    term_idx = pd.Categorical(matches["term"], list(features)).codes
    example_idx = matches["example"].to_numpy()
    for _ in range(40):
        # A new term stays at zero unless its weighted residual sum exceeds the L1 penalty, so most can be skipped.
        residuals = (labels - _sigmoid(intercept + totals))[example_idx] * matches[
            "amount"
        ].to_numpy()
        for (term, (rows, freqs)), residual_sum in zip(
            features.items(), np.bincount(term_idx, residuals).tolist()
        ):
            if (
                not (weight := weights[term])
                and term not in prior
                and residual_sum <= settings.sparsity
            ):
                continue
            reg_grad = settings.inertia * (weight - prior.get(term, 0.0)) + (
                0 if term in prior else settings.sparsity
            )
            weights[term] = max(
                0.0, weight - newton_step(rows, freqs, reg_grad, settings.inertia)
            )
            totals[rows] += (weights[term] - weight) * freqs
        intercept -= newton_step(
            slice(None), np.ones(len(labels)), intercept - base_model.intercept, 1.0
        )
    positive_weights = {term: weight for term, weight in weights.items() if weight > 0}
    return ToxicityModel(
        Lexicon(positive_weights, base_model.lexicon.exceptions), intercept
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    base_model: ToxicityModel | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fine-tune ``base_model`` (the built-in model by default) on 0/1 labels keyed by document id.

    Null labels, null ids and labels with no matching document are ignored. A duplicated id is toxic if any of its
    labels is, and uses its lexicographically greatest folded text. With no usable labels, the model is unchanged.
    """
    base_model = base_model or ToxicityModel()
    labels = labels.select(
        labels[id_column].alias("id"),
        (labels[label_column].cast("int") == 1).alias("toxic"),
    )
    texts = documents.select(id_column, text_column).toDF("id", "text")
    labels = (
        labels.dropna()
        .groupBy("id")
        .agg(bool_or("toxic").alias("toxic"))
        .join(texts, "id", "left_semi")
    )
    with scratch_scope(documents.sparkSession):
        sample = materialize(
            labels.orderBy(xxhash64("id"), "id").limit(settings.max_rows),
            "label-sample",
        )
        examples = texts.join(broadcast(sample), "id").withColumn(
            "folded", map_texts(fold, "text", "string")
        )
        examples = materialize(
            examples.groupBy("id", "toxic").agg(F.max("folded").alias("folded")),
            "examples",
        )
        toxic_rate = sample.agg((count_if("toxic") + 1) / (F.count("*") + 2)).first()[0]
        terms = [
            *_candidate_terms(examples, toxic_rate, settings),
            *base_model.lexicon.weights,
        ]
        candidates = Lexicon(dict.fromkeys(terms, 0.0), base_model.lexicon.exceptions)

        def extract_features(folded_texts: pa.Array) -> pa.Array:
            features = [
                list(_term_frequencies(candidates, text).items())
                for text in folded_texts.to_pylist()
            ]
            return pa.array(
                features,
                pa.list_(pa.struct({"term": pa.string(), "amount": pa.float64()})),
            )

        features = map_texts(
            extract_features, "folded", "array<struct<term: string, amount: double>>"
        ).alias("found")
        training_data = examples.select("id", "toxic", features).toArrow().sort_by("id")
    features = training_data["found"].combine_chunks()
    matches = (
        pa.record_batch(features.flatten())
        .to_pandas()
        .assign(example=features.value_parent_indices().to_numpy())
    )
    return _fit_weights(
        training_data["toxic"].to_numpy(), matches, base_model, settings
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, toxicity ``score`` and distinct matched ``terms``, computed in a single pass."""
    scored = documents.select(
        id_column, model.assess(documents[text_column]).alias("_assessed")
    )
    return scored.select(id_column, "_assessed.*")


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return documents.where(model.assess(documents[text_column])["score"] < threshold)
