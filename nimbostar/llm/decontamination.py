"""Benchmark decontamination: find documents that contain exact or approximate matches of test items.

Texts are compared as sequences of words: lowercased runs of letters and digits, or single characters in scripts
without spaces. A document contains an item if the word-level edit distance (insertions, deletions and
substitutions) between the item and some span of the document is within the item's *error budget*.

An item with a budget of k is split into k + 1 n-grams. By the pigeonhole principle, every match contains at least
one of them unchanged. The corpus is scanned for those exact n-grams, and the text around each hit is verified with
the bit-parallel edit distance algorithm of Myers (1999). No match is missed, and the texts are never shuffled.

Any k + 1 non-overlapping n-grams work. If an item's n-grams are frequent in a batch of the corpus (a template
prefix, for example), the item is split into shorter n-grams for that batch and only the rarest ones are used.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from nimbostar.llm.batches import (
    Words,
    balanced_slices,
    to_list_array,
    map_texts,
    normalize_words,
    run_indices,
    run_positions,
    mix64,
    is_run_start,
    to_struct_array,
    rolling_hashes,
)
from nimbostar.sources.scratch import materialize

# Per-task limits on the number of hits, and of surrounding words, held in memory at a time.
_HITS_AT_ONCE, _WORDS_AT_ONCE = 1 << 18, 1 << 21
# Fallback n-gram widths, tried when there is more than one hit per _WORDS_PER_HIT words.
_FINER_WIDTHS, _WORDS_PER_HIT = (1, 2, 3), 16


@dataclass(frozen=True)
class MatchSettings:
    error_percent: int = 20
    """Error budget as a percentage (below 100) of an item's words. Rounded down, so short items must match exactly."""
    block_bytes: int = 16 << 20
    """Approximate size of the benchmark block that tasks hold in memory. Each block takes one pass over the corpus."""


def closest_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span.

    The current column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = diagonal_zero & horizontal_pos << 1 & all_rows_mask
        if distance < best[0]:
            best = distance, end
    return best


class _Hits(NamedTuple):
    """Posting lists of n-grams, grouped by item. Each n-gram occurs at ``places[first : first + count]``."""

    places: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def of_pieces(self, selector: np.ndarray | slice) -> "_Hits":
        return _Hits(self.places, *(values[selector] for values in self[1:]))

    def rarest(self, ngrams_per_item: np.ndarray) -> "_Hits":
        order = np.lexsort((self.count, self.item))
        return self.of_pieces(
            order[run_positions(np.bincount(self.item)) < ngrams_per_item[self.item]]
        )

    def spelled_out(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the position, item and offset of every hit, in chunks of bounded size."""
        matched = self.of_pieces(self.count > 0)
        for _, item, offset, first, count in map(
            matched.of_pieces, balanced_slices(matched.count, _HITS_AT_ONCE)
        ):
            yield self.places[first.repeat(count) + run_positions(count)], item.repeat(
                count
            ), offset.repeat(count)


class _ItemNgrams:
    """Index of consecutive, non-overlapping n-grams from the start of each item, built from word hashes."""

    def __init__(
        self,
        word_hashes: np.ndarray,
        items: np.ndarray,
        num_ngrams: np.ndarray,
        width: int,
    ):
        self._width = width
        self._items = items.repeat(num_ngrams)
        self._offsets = run_positions(num_ngrams) * width
        self._codes, unique_hashes = pd.factorize(
            rolling_hashes(word_hashes, width)[::width]
        )
        self._distinct = pd.Index(unique_hashes)

    def find(self, word_hashes: np.ndarray) -> _Hits:
        codes = self._distinct.get_indexer(rolling_hashes(word_hashes, self._width))
        positions = np.flatnonzero(codes >= 0)
        counts = np.bincount(codes[positions], minlength=len(self._distinct))
        starts = np.cumsum(counts) - counts
        positions = positions[np.argsort(codes[positions])]
        return _Hits(
            positions,
            self._items,
            self._offsets,
            starts[self._codes],
            counts[self._codes],
        )


class _ItemIndex:
    """N-gram index over one block of test items."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        words = Words.of(
            normalize_words(
                items["text"].combine_chunks().cast(pa.string()).fill_null("")
            )
        )
        self._ids = items["id"].combine_chunks()
        self._words = words.hashes()
        self._lengths = words.per_text
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._budgets = self._lengths * settings.error_percent // 100
        self._widths = self._lengths // (self._budgets + 1)
        self._item_words = pd.Index(
            np.unique(mix64(self._words) + run_indices(self._lengths))
        )
        by_width = (
            (np.flatnonzero(self._widths == width), width)
            for width in np.unique(self._widths)
            if width
        )
        self._widest = [
            self._cut(indices, self._budgets[indices] + 1, width)
            for indices, width in by_width
        ]

    def _cut(
        self, items: np.ndarray, num_ngrams: np.ndarray, width: int
    ) -> _ItemNgrams:
        positions = self._starts[items].repeat(num_ngrams * width) + run_positions(
            num_ngrams * width
        )
        return _ItemNgrams(self._words[positions], items, num_ngrams, width)

    def hits(self, word_hashes: np.ndarray) -> list[_Hits]:
        """Find the occurrences in ``word_hashes`` of k + 1 n-grams from each item."""
        postings, num_items = [
            ngrams.find(word_hashes) for ngrams in self._widest
        ], len(self._lengths)
        hit_counts = sum(
            (np.bincount(hits.item, hits.count, num_items) for hits in postings),
            np.zeros(num_items),
        )
        is_frequent = hit_counts > self._lengths
        for width in (
            _FINER_WIDTHS
            if hit_counts[is_frequent].sum() * _WORDS_PER_HIT > len(word_hashes)
            else ()
        ):
            is_eligible = is_frequent & (self._widths >= width)
            finer = self._cut(
                np.flatnonzero(is_eligible), self._lengths[is_eligible] // width, width
            ).find(word_hashes)
            finer = finer.rarest(self._budgets + 1)
            finer_counts = np.bincount(finer.item, finer.count, num_items)
            improved = is_eligible & (finer_counts < hit_counts)
            postings = [
                *(p.of_pieces(~improved[p.item]) for p in postings),
                finer.of_pieces(improved[finer.item]),
            ]
            hit_counts[improved] = finer_counts[improved]
        return postings

    def _stretches(
        self, word_hashes: np.ndarray, doc_bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield (document, item, start, stop) for each candidate span that shares enough words with its item."""
        for chunk in (
            chunk for hits in self.hits(word_hashes) for chunk in hits.spelled_out()
        ):
            spans = self._around(*chunk, doc_bounds)
            for span_slice in balanced_slices(spans[3] - spans[2], _WORDS_AT_ONCE):
                _, item, start, stop = spans[:, span_slice]
                span_indices = run_indices(stop - start)
                lookup_keys = (
                    mix64(
                        word_hashes[start[span_indices] + run_positions(stop - start)]
                    )
                    + item[span_indices]
                )
                overlap = np.bincount(
                    span_indices, self._item_words.get_indexer(lookup_keys) >= 0
                )
                yield from spans[:, span_slice].T[
                    overlap >= self._lengths[item] - self._budgets[item]
                ].tolist()

    def _around(
        self,
        place: np.ndarray,
        item: np.ndarray,
        offset: np.ndarray,
        doc_bounds: np.ndarray,
    ) -> np.ndarray:
        """Align each hit's item with the text, pad that span by the error budget, and merge overlapping spans."""
        doc = np.searchsorted(doc_bounds, place, side="right") - 1
        order = np.lexsort((place - offset, item, doc))
        doc = doc[order]
        item = item[order]
        aligned_start = (place - offset)[order]
        start = np.maximum(aligned_start - self._budgets[item], doc_bounds[doc])
        stop = np.minimum(
            aligned_start + self._lengths[item] + self._budgets[item],
            doc_bounds[doc + 1],
        )
        run_starts = np.flatnonzero(
            is_run_start(doc, item) | (start > np.roll(stop, 1))
        )
        return np.stack(
            [
                doc[run_starts],
                item[run_starts],
                start[run_starts],
                np.maximum.reduceat(stop, run_starts),
            ]
        )

    def search(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return the best match for every item it contains."""
        words = Words.of(normalize_words(texts))
        word_hashes = words.hashes()
        doc_bounds = np.append(0, np.cumsum(words.per_text))
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for doc, item, start, stop in self._stretches(word_hashes, doc_bounds):
            pattern = self._words[self._starts[item] :][: self._lengths[item]].tolist()
            span = word_hashes[start:stop].tolist()
            # Each word missing from the span costs an edit. This cheap lower bound prunes most false positives.
            if len(set(pattern).difference(span)) > self._budgets[item]:
                continue
            distance, end = closest_match(pattern, span)
            if distance <= self._budgets[item]:
                match = distance, start + end - doc_bounds[doc]
                best_matches[doc, item] = min(
                    match, best_matches.get((doc, item), match)
                )
        rows = sorted(key + match for key, match in best_matches.items())
        doc, item, distance, end = np.array(rows, np.int64).reshape(-1, 4).T
        matches = to_struct_array(
            distance=distance,
            item_id=self._ids.take(item),
            item_words=self._lengths[item],
            end_word=end,
        )
        return to_list_array(matches, np.bincount(doc, minlength=len(texts)))


@dataclass(frozen=True)
class Benchmark:
    """Benchmark test items, deduplicated by id and text. An item with no words never matches.

    There is no minimum item length, and very short phrases can appear in any text by chance. To exclude them,
    remove those items beforehand or filter the matches on ``item_words``.
    """

    items: DataFrame
    settings: MatchSettings = MatchSettings()
    id_column: str = "item_id"
    text_column: str = "text"

    def __post_init__(self):
        if not 0 <= self.settings.error_percent < 100:
            raise ValueError(
                "the error budget must be at least 0 and below 100 percent"
            )

    def searches(self, text: Column) -> Iterator[Column]:
        """Yield one array column per block of items, holding that block's matches in ``text``."""
        items = self.items.select(self.id_column, self.text_column).toDF("id", "text")
        num_blocks = (
            items.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // self.settings.block_bytes + 1
        id_type = items.schema["id"].dataType.simpleString()
        return_type = f"array<struct<distance: bigint, item_id: {id_type}, item_words: bigint, end_word: bigint>>"
        for block_index in range(num_blocks):
            block = items.where(
                pmod(xxhash64("id", "text"), lit(num_blocks)) == block_index
            ).where("text <> ''")
            yield map_texts(
                _ItemIndex(block.distinct().toArrow(), self.settings).search,
                text,
                return_type,
            )


def find_contamination(
    documents: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``matches``, with one entry per item found in the text.

    A match has ``distance``, ``item_id``, ``item_words`` and ``end_word``, its exclusive end offset in words.
    Matches are sorted by distance, then item id. If several spans tie for an item, the first is reported.
    """
    df = documents.select(id_column, text_column).toDF("id", "text")
    match_columns = benchmark.searches(col("text"))
    df = df.withColumn("matches", next(match_columns))
    for block_matches in match_columns:
        df = materialize(df, "matches").withColumn(
            "matches", concat("matches", block_matches)
        )
    return df.select(col("id").alias(id_column), sort_array("matches").alias("matches"))


def drop_contaminated(
    documents: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Drop rows whose text contains a benchmark item."""
    for block_index, matches in enumerate(benchmark.searches(col(text_column))):
        documents = (
            materialize(documents, "clean") if block_index else documents
        ).where(size(matches) == 0)
    return documents
