"""Toxicity scoring tests. The abusive sentences and the language with the stem "zorv" are synthetic."""

import math
import random

import pyarrow as pa
import pytest

from nimbostar.llm import toxicity
from nimbostar.llm.lexicon import Lexicon, fold
from nimbostar.llm.toxicity import (
    SEED_WEIGHTS,
    ToxicityModel,
    TrainingSettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_words,
)
from tests.support import final_plan, table, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"idiot": 1, "ass": 1, "scum*": 1, "scumbag": 2, "trash": 1, "shut up": 1},
    ["trash can"],
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("IDIOT, idiot!!! !idiot", ["idiot"] * 3),
        ("1d10t id!ot іdіоt ｉｄｉｏｔ id\u200biot", ["idiot"] * 5),
        ("$cummy a55 tr@sh", ["scum*", "ass", "trash"]),
        ("a classic passage, 455 idiotypes", []),
        ("scumbag", ["scumbag", "scum*"]),
        ("Shut\n  up", ["shut up"]),
        ("the trash-can is trash", ["trash"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings_or_exceptions(text, terms):
    assert LEXICON.terms_in(fold(pa.array([text]))[0].as_py()) == terms


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("КРЕТИН Кретин кретин БОЛВАН", ["кретин"] * 3 + ["болван"]),
        ("ΑΝΌΗΤΟΣ ανόητος νile", ["ανόητος"] * 2 + ["vile"]),
        ("1oser v11e ioser vlie", ["loser", "vile"]),
        ("a$$ a$$! costs 5$", ["ass"] * 2),
    ],
)
def test_matching_handles_case_folding_ambiguous_digit_one_and_trailing_symbols(
    text, terms
):
    lexicon = Lexicon(
        dict.fromkeys(["кретин", "болван", "ανόητος", "vile", "loser", "ass"], 1)
    )
    assert lexicon.terms_in(fold(pa.array([text]))[0].as_py()) == terms


def test_obfuscated_text_scores_match_plain_text_reference(spark):
    rng = random.Random(0)
    words = (
        "idiot idiots ass class scum scumbag scummy trash can shut up lit river".split()
    )
    homoglyphs = {
        "a": "4@аΑ",
        "c": "сС",
        "i": "1іΙ",
        "l": "1",
        "o": "0оΟ",
        "s": "5$ѕ",
        "t": "7Т",
        "u": "ｕ",
    }

    def obfuscate(word: str) -> str:
        plain_index = rng.randrange(len(word))
        variants = (
            char + char.upper() + homoglyphs.get(char, "") * (i != plain_index)
            for i, char in enumerate(word)
        )
        return "".join(map(rng.choice, variants)) + rng.choice(
            [" ", ", ", "! ", "\n", "-"]
        )

    def reference_score(tokens: list[str]) -> float:
        total = 0
        for word, next_word in zip(tokens, [*tokens[1:], ""]):
            total += (
                (word in ("idiot", "ass"))
                + word.startswith("scum")
                + 2 * (word == "scumbag")
            )
            total += (word == "trash" and next_word != "can") + (
                (word, next_word) == ("shut", "up")
            )
        return 1 / (1 + math.exp(4 - total * math.sqrt(100 / (len(tokens) + 50))))

    texts = [rng.choices(words, k=rng.randrange(12)) for _ in range(500)]
    docs_df = documents(
        spark,
        [(doc_id, "".join(map(obfuscate, text))) for doc_id, text in enumerate(texts)],
    )
    actual = collect_sorted_tuples(
        score_toxicity(docs_df, ToxicityModel(LEXICON, -4.0)), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        [*map(reference_score, texts)]
    )


def test_candidates_include_all_terms_that_meet_evidence_threshold(spark):
    insults = sorted(set(random_words(random.Random(2), 3000, 10**6)))
    examples = table(
        spark,
        "folded string, toxic boolean",
        [(" ".join(insults), True)] * 4 + [("fine", False)] * 36,
    )
    assert (
        toxicity._candidate_terms(examples, 0.1, TrainingSettings(stem_letters=()))
        == insults
    )


def test_matches_terms_and_exceptions_in_script_without_spaces():
    lexicon = Lexicon({"垃圾": 1, "idiot": 1}, ["垃圾桶"])
    normalized = fold(
        pa.array(["你真是个垃圾啊", "请把纸放进垃圾桶里", "你是idiot吗"])
    ).to_pylist()
    assert [*map(lexicon.terms_in, normalized)] == [["垃圾"], [], ["idiot"]]


def test_score_decreases_with_length_and_edge_cases_score_lowest(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "you idiot"),
        (21, "so " * 50 + "idiot"),
        (22, "so " * 900_000 + "idiot"),
    ]
    scores_df = score_toxicity(documents(spark, rows), ToxicityModel())
    scores = dict(collect_sorted_tuples(scores_df, "doc_id", "score"))
    assert 1 >= scores[20] > scores[21] > 0.3 > scores[22] > scores[0] > 0
    assert {scores[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))} == {scores[0]}
    assert "Exchange" not in final_plan(scores_df)


def test_drop_toxic_preserves_clean_rows(spark):
    rows = [
        (None, "fine"),
        (1, "fine"),
        (1, "fine"),
        (1, "moron"),
        (2, None),
        (3, "empty the trash can"),
    ]
    clean_df = drop_toxic(documents(spark, rows), ToxicityModel(), 0.3)
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        row for row in rows if row[1] != "moron"
    ]
    assert_columns_preserved(clean_df)


def test_training_learns_new_stems_and_suppresses_benign_seed_terms(spark):
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(300):
        words = random_words(rng, 60) + ["trash"] * (doc_id % 3 == 0)
        words += [
            f"zorv{suffix}"
            for suffix in rng.sample("abcdefghij", 2 if doc_id % 8 == 0 else 0)
        ]
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 8 == 0)))
    duplicate_text_ids = range(300, 312)
    rows += [
        *((doc_id, "meadow zorva") for doc_id in duplicate_text_ids),
        (None, "zorva"),
        (0, None),
    ]
    labels += [
        *((doc_id, 1) for doc_id in duplicate_text_ids),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]

    model = fit_toxicity(
        documents(spark, rows),
        table(spark, LABELS_SCHEMA, labels),
        TrainingSettings(max_rows=250),
    )
    assert (
        max(
            model.lexicon.weights.keys() - SEED_WEIGHTS.keys(),
            key=model.lexicon.weights.get,
        )
        == "zorv*"
    )
    holdout_rows = [
        (1, "what a Z0RVish thing"),
        (2, "a meadow"),
        (3, "trash"),
        (4, " ".join(random_words(rng, 3000))),
    ]
    assert collect_sorted_tuples(
        drop_toxic(documents(spark, holdout_rows), model, 0.3), "doc_id"
    ) == [(2,), (3,), (4,)]


def test_empty_labels_yield_default_model_and_empty_input_yields_no_scores(spark):
    model = fit_toxicity(
        documents(spark, [(1, "idiot")]), table(spark, LABELS_SCHEMA, [])
    )
    default = ToxicityModel()
    assert (model.lexicon.weights, model.intercept) == (
        default.lexicon.weights,
        default.intercept,
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
