import random
import re

from hypothesis import find, settings
from hypothesis import strategies as st

from nimbostar.llm.license_rules import RULES, Rule
from nimbostar.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_rows, collect_sorted_tuples

# Synthetic license notices mapped to the labels expected from the rules alone (excluding base phrases).
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Wir fahren mit Lizenz und mit dem Zug.": [],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "SPDX-License-Identifier: MIT OR BSD-3-Clause": ["mit", "bsd-3-clause"],
    "CC BY-NC-SA 4.0, see https://creativecommons.org/licenses/by-nc-sa/4.0/": [
        "cc-by-nc-sa"
    ]
    * 2,
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "This is not licensed under the MIT License, and is not in the public domain.": [],
    "Copyright (c) 2019 Alder. Tous droits réservés.": ["copyright", "reserved"],
    "submit licenses": [],
}


def test_assigns_most_specific_label_to_notices(spark):
    scanned_df = scan_licenses(documents(spark, [*enumerate(NOTICES)]))
    assert collect_sorted_tuples(scanned_df, "doc_id", "detections.label") == [
        *enumerate(NOTICES.values())
    ]


def test_prefilter_keywords_appear_in_text_matching_each_rule():
    assert len(RULES) >= 200
    fast_settings = settings(database=None, derandomize=True, phases=["generate"])
    for rule in RULES:
        matching_text = find(
            st.from_regex(rule.pattern, fullmatch=True), bool, settings=fast_settings
        )
        assert set(rule.keywords.split()) <= set(matching_text.split(" ")), rule


def test_resolves_overlaps_by_containment_priority_and_rule_order(spark):
    rules = [
        Rule("first", "a", "a b", 50),
        Rule("second", "a", "a b", 50),
        Rule("inner", "d", "d", 50),
        Rule("outer", "c", "c d e", 50),
        Rule("weak", "f", "f g h", 10),
        Rule("strong", "g", "g", 80),
        Rule("ungated", "absent", "i", 90),
    ]
    (row,) = collect_rows(
        scan_licenses(documents(spark, [(1, "A b, c d e; f g h i d")]), rules, {})
    )
    spans = [tuple(detection.values())[:3] for detection in row["detections"]]
    assert (spans, row["score"]) == (
        [("first", 0, 2), ("outer", 2, 3), ("strong", 6, 1), ("inner", 9, 1)],
        0.8,
    )


def reference_license_detections(words: list[str], rules: list[Rule]) -> list[tuple]:
    """Match every rule against the full text without the prefilter, then resolve overlaps by pairwise comparison."""
    text, candidates = f" {' '.join(words)} ", []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", text):
            start = len(text[: match.start()].split())
            length = len(match[0].split())
            candidates.append(
                (
                    -rule.priority,
                    -length,
                    start,
                    rule_index,
                    set(range(start, start + length)),
                    rule.label,
                )
            )
    candidates.sort()
    selected = []
    for rank, (*_, span, label) in enumerate(candidates):
        is_contained = any(
            span <= other_span for *_, other_span, _ in candidates[:rank]
        )
        if not is_contained and not any(
            span & other_span for other_span, _ in selected
        ):
            selected.append((span, label))
    return sorted((min(span), len(span), label) for span, label in selected if label)


def test_random_notices_match_reference_without_prefilter(spark):
    rng = random.Random(0)
    phrases = [
        re.findall("[a-z0-9é]+", text.lower()) for text in (*NOTICES, *BASE_PHRASES)
    ]
    texts = [
        [
            word
            for phrase in rng.choices(phrases, k=5)
            for word in phrase[rng.choice([0, 0, 2]) :]
        ]
        for _ in range(200)
    ]
    for row in collect_rows(
        scan_licenses(documents(spark, [*enumerate(map(" ".join, texts))]))
    ):
        words = texts[row["doc_id"]]
        detections = [
            (detection["first_word"], detection["n_words"], detection["label"])
            for detection in row["detections"]
        ]
        assert detections == reference_license_detections(words, RULES)
        assert sorted(
            (detection["first_word"], detection["label"]) for detection in row["base"]
        ) == [
            (pos, label)
            for pos in range(len(words))
            for phrase, label in BASE_PHRASES.items()
            if words[pos:][: len(phrase.split())] == phrase.split()
        ]


def test_retains_base_phrase_matches_and_fully_scans_edge_case_rows(spark):
    long_text = "word " * 400_000 + "ALL rights_reserved"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "cc by cc-BY-NC écc by"),
        (None, "cc by"),
        (None, "cc by"),
    ]
    scanned_df = scan_licenses(documents(spark, rows).coalesce(1))
    word_counts = [
        len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        for _, text in rows
    ]
    assert [row["n_words"] for row in collect_rows(scanned_df)] == word_counts
    assert collect_sorted_tuples(
        scanned_df.filter("score > 0"), "doc_id", "base.first_word", "labels"
    ) == [
        *[(None, [0], ["cc-by"])] * 2,
        (20, [400_000], ["reserved"]),
        (21, [0, 2], ["cc-by", "cc-by-nc"]),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
