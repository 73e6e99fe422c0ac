"""Fill-in-the-middle examples (Bavarian et al., "Efficient Training of Language Models to Fill in the Middle").

A text is split at two random positions into prefix, middle and suffix. The middle is moved to the end, so a
left-to-right model learns to predict it from the context on both sides. Random values are derived from a hash of
the seed and the row's id, so the splits are deterministic across task retries.

Texts are never decoded. Split points are found in the UTF-8 bytes, and a sparse index of multibyte characters
converts between byte and code point offsets. The UDF returns only lengths; Spark slices and concatenates the bytes.
"""

from dataclasses import dataclass
from itertools import product
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from nimbostar.functions import ColumnOrName, as_column
from nimbostar.llm.batches import (
    SLICE_BYTES,
    balanced_slices,
    to_bytes_and_offsets,
    to_struct_array,
)

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLITS_SCHEMA = "n bigint, prefix_bytes int, middle_bytes int, prefix_chars bigint, middle_chars bigint"


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_unmistakable(self) -> bool:
        """Return whether no sentinels nest or overlap, which rules out false matches at segment boundaries."""
        pairs = list(product(self, repeat=2))
        has_overlap = any(
            right.startswith(left[start:])
            for left, right in pairs
            for start in range(1, len(left))
        )
        return not has_overlap and sum(left in right for left, right in pairs) == len(
            self
        )


@dataclass(frozen=True)
class InfillSettings:
    seed: int = 42
    percent: int = 50
    """Percentage of texts to transform (the FIM rate)."""
    suffix_first_percent: int = 80
    """Percentage of transformed texts that use suffix-prefix-middle (SPM) order."""
    unit: Literal["token", "character"] = "token"
    """Split granularity: a word with its leading ASCII whitespace (or whitespace ending the text), or a code point."""
    sentinels: Sentinels = Sentinels()

    def __post_init__(self):
        if self.unit not in ("token", "character"):
            raise ValueError(f"texts are cut by token or character, not by {self.unit}")
        if not self.sentinels.are_unmistakable():
            raise ValueError("no sentinel may contain or overlap a sentinel")


class OffsetIndex:
    """Sparse index for converting between UTF-8 byte offsets and code point offsets.

    Only multibyte characters are indexed. Text between entries is ASCII, so the offsets there differ by a constant.
    """

    def __init__(self, utf8: np.ndarray):
        self._at_byte = np.flatnonzero(utf8 >= 0xC0)
        lead_bytes = utf8[self._at_byte]
        self._excess_before = np.append(
            0, np.cumsum(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))
        )
        self._at_code_point = self._at_byte - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._at_byte)

    def in_bytes(self, code_points: np.ndarray) -> np.ndarray:
        return (
            code_points
            + self._excess_before[np.searchsorted(self._at_code_point, code_points)]
        )

    def in_code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must fall on character boundaries, to code point offsets."""
        return offsets - self._excess_before[np.searchsorted(self._at_byte, offsets)]


def _token_boundaries(utf8: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return token boundary offsets: the start and end of each text, and wherever whitespace follows a word."""
    is_whitespace = (utf8 == 0x20) | ((utf8 >= 0x09) & (utf8 <= 0x0D))
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _cut(texts: pa.Array, rands: np.ndarray, unit: str) -> pa.StructArray:
    """Compute a ``_SPLITS_SCHEMA`` struct for each text from two rows of random numbers."""
    utf8, text_offsets = to_bytes_and_offsets(texts)
    index = OffsetIndex(utf8)
    if unit == "token":
        boundaries = _token_boundaries(utf8, text_offsets)
        unit_offsets = np.searchsorted(boundaries, text_offsets)
        to_bytes = boundaries.take
    else:
        unit_offsets = index.in_code_points(text_offsets)
        to_bytes = index.in_bytes
    n_units = np.diff(unit_offsets)
    offsets = np.vstack(
        [
            text_offsets[:-1],
            to_bytes(unit_offsets[:-1] + np.sort(rands % (n_units + 1), axis=0)),
        ]
    )
    n_bytes = np.diff(offsets, axis=0).astype(np.int32)
    n_chars = np.diff(index.in_code_points(offsets), axis=0)
    return to_struct_array(
        n=n_units,
        prefix_bytes=n_bytes[0],
        middle_bytes=n_bytes[1],
        prefix_chars=n_chars[0],
        middle_chars=n_chars[1],
    )


def _compute_splits(text: Column, rand_a: Column, rand_b: Column, unit: str) -> Column:
    def split_batch(texts: pa.Array, rands_a: pa.Array, rands_b: pa.Array) -> pa.Array:
        rands = np.vstack([rands_a, rands_b])
        chunks = balanced_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays(
            [_cut(texts[chunk], rands[:, chunk], unit) for chunk in chunks]
        )

    return arrow_udf(split_batch, _SPLITS_SCHEMA)(text, rand_a, rand_b)


def fill_in_middle(
    documents: DataFrame,
    settings: InfillSettings = InfillSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n`` (unit count), ``form``, ``prefix_chars``, ``middle_chars`` and training ``output``.

    Plain texts pass through unchanged, with null segment lengths. Null and empty texts stay plain, as do texts
    containing a sentinel, since they could not be restored. Rows with the same id get the same random values; a null
    id is hashed as an empty string. Invalid UTF-8 bytes are replaced with U+FFFD. Runs in a single pass with no
    shuffle and supports texts of any length.
    """
    sentinels = settings.sentinels
    text = col("text")
    form = col("form")
    rows = documents.select(
        documents[id_column].alias("id"),
        make_valid_utf8(coalesce(documents[text_column], lit(""))).alias("text"),
        sha2(concat_ws("", lit(f"{settings.seed}:"), documents[id_column]), 256).alias(
            "digest"
        ),
    )
    rands = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    has_sentinel = (
        text.contains(sentinels.prefix)
        | text.contains(sentinels.suffix)
        | text.contains(sentinels.middle)
    )
    chosen_form = (
        when((rands[2] % 100 >= settings.percent) | (text == "") | has_sentinel, PLAIN)
        .when(rands[3] % 100 < settings.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    rows = rows.withColumns(
        {
            "form": chosen_form,
            "cuts": _compute_splits(text, rands[0], rands[1], settings.unit),
        }
    )

    def build_segment(
        sentinel: str, start: Column, size: Column | None = None
    ) -> Column:
        return concat(
            lit(sentinel), substr(text.cast("binary"), start + 1, size).cast("string")
        )

    prefix_len = col("cuts.prefix_bytes")
    middle_len = col("cuts.middle_bytes")
    prefix = build_segment(sentinels.prefix, lit(0), prefix_len)
    middle = build_segment(sentinels.middle, prefix_len, middle_len)
    suffix = build_segment(sentinels.suffix, prefix_len + middle_len)
    output = (
        when(form == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(text)
    )
    lengths = (
        when(form != PLAIN, col("cuts")[name]).alias(name)
        for name in ("prefix_chars", "middle_chars")
    )
    return rows.select(
        col("id").alias(id_column), "cuts.n", "form", *lengths, output.alias("output")
    )


def restore_text(
    output: ColumnOrName, form: ColumnOrName, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a ``fill_in_middle`` output."""
    prefix_and_suffix = substring_index(output, sentinels.middle, 1)

    def extract(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(prefix_and_suffix, start_sentinel, -1), end_sentinel, 1
        )

    middle = substring_index(output, sentinels.middle, -1)
    text = concat(
        extract(sentinels.prefix, sentinels.suffix),
        middle,
        extract(sentinels.suffix, sentinels.prefix),
    )
    return when(as_column(form) == PLAIN, as_column(output)).otherwise(text)
