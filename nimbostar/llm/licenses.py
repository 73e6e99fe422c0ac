"""License detection in text using prioritized rules.

Text is tokenized into runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. A rule
runs only if the text contains all its keywords, so most texts skip all of the several hundred regular expressions.

Detections may overlap. A detection contained in another of equal or higher priority is dropped, so "GNU Lesser
General Public License" is not also detected as the GPL. Remaining overlaps are resolved by highest priority, then
longest match, then earliest rule.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    concat,
    lit,
    sort_array,
)

from nimbostar.llm.batches import map_texts, to_struct_array
from nimbostar.llm.license_rules import NOT_A_LICENSE, RULES, Rule

# Phrases that are always reported, regardless of which rules match the surrounding words.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_BASE_PRIORITY = 50

_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else 32
    for byte in range(256)
).lower()
_DETECTIONS_SCHEMA = "array<struct<label: string, first_word: bigint, n_words: bigint, priority: bigint>>"
_DETECTION_ARROW_TYPE = pa.struct(
    {
        "label": pa.string(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "priority": pa.int64(),
    }
)


class _Detection(NamedTuple):
    label: str
    first_word: int
    n_words: int
    priority: int


class _RuleSet:
    """Compiled rules, indexed by their first keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self.keywords = set()
        self._by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            keywords = rule.keywords.encode().split()
            # The leading space lets the regex engine skip ahead to the next word boundary.
            pattern = re.compile(f" (?:{rule.pattern})(?= )")
            self._by_keyword[keywords[0]].append(
                (rule_index, frozenset(keywords), pattern, rule)
            )
            self.keywords.update(keywords)

    def detect(self, words: list[bytes], keyword_hits: set[bytes]) -> list[_Detection]:
        """Return every match of the rules whose keywords are all present, in rule order."""
        candidates = sorted(
            entry
            for keyword in keyword_hits
            for entry in self._by_keyword.get(keyword, ())
            if entry[1] <= keyword_hits
        )
        text = f" {b' '.join(words).decode()} " if candidates else ""
        detections = []
        for _, _, pattern, rule in candidates:
            word_index = char_offset = 0
            for match in pattern.finditer(text):
                word_index = word_index + text.count(" ", char_offset, match.start())
                char_offset = match.start()
                detections.append(
                    _Detection(
                        rule.label, word_index, match[0].count(" "), rule.priority
                    )
                )
        return detections


def _resolve_overlaps(detections: list[_Detection]) -> list[_Detection]:
    """Resolve overlaps by containment and priority, drop false positives, and return the rest in text order."""
    outermost, end_by_priority = [], {}
    for detection in sorted(
        detections, key=lambda d: (d.first_word, -d.n_words, -d.priority)
    ):
        end = detection.first_word + detection.n_words
        if not any(
            priority >= detection.priority and max_end >= end
            for priority, max_end in end_by_priority.items()
        ):
            outermost.append(detection)
            end_by_priority[detection.priority] = end
    selected, covered_positions = [], set()
    for detection in sorted(outermost, key=lambda d: (-d.priority, -d.n_words)):
        if covered_positions.isdisjoint(
            span := range(
                detection.first_word, detection.first_word + detection.n_words
            )
        ):
            covered_positions.update(span)
            selected.append(detection)
    return sorted(
        (d for d in selected if d.label != NOT_A_LICENSE), key=lambda d: d.first_word
    )


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, ``base``, ``detections``, ``labels`` and ``score`` in a single pass.

    ``base`` lists the base phrase matches and ``detections`` the rule matches, each with its ``label``,
    ``first_word`` (zero-based), ``n_words`` and ``priority``. ``labels`` holds the sorted distinct labels of both, and
    ``score`` is their highest priority divided by 100. Null texts and texts with no matches get empty lists and 0.
    """
    license_rules = _RuleSet(rules)
    phrase_rules = _RuleSet(
        [
            Rule(label, phrase, re.escape(phrase), _BASE_PRIORITY)
            for phrase, label in base_phrases.items()
        ]
    )
    keywords = license_rules.keywords | phrase_rules.keywords

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        word_counts, base_matches, detections = [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
            keyword_hits = keywords.intersection(words)
            word_counts.append(len(words))
            base_matches.append(phrase_rules.detect(words, keyword_hits))
            detections.append(
                _resolve_overlaps(license_rules.detect(words, keyword_hits))
            )
        base_matches, detections = (
            pa.array(matches, pa.list_(_DETECTION_ARROW_TYPE))
            for matches in (base_matches, detections)
        )
        return to_struct_array(
            n_words=pa.array(word_counts, pa.int64()),
            base=base_matches,
            detections=detections,
        )

    scan_result = map_texts(
        scan_batch,
        documents[text_column],
        f"n_words bigint, base {_DETECTIONS_SCHEMA}, detections {_DETECTIONS_SCHEMA}",
    )
    all_detections = concat("base", "detections")
    return (
        documents.select(id_column, scan_result.alias("_scanned"))
        .select(id_column, "_scanned.*")
        .withColumn("labels", sort_array(array_distinct(all_detections["label"])))
        .withColumn(
            "score", coalesce(array_max(all_detections["priority"]) / 100, lit(0.0))
        )
    )
