"""Working on Arrow arrays of texts inside a task, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from nimbostar.functions import ColumnOrName

SLICE_BYTES = 4 << 20

# The scripts that are written without spaces between words.
_UNSEGMENTED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)


def balanced_slices(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive, non-empty slices that cover the weights, each with a total of about ``size`` at most."""
    ends = np.cumsum(weights)
    total = weights.sum()
    shares = np.linspace(0, total, total // size + 2)[1:-1]
    return starmap(
        slice, pairwise(np.unique([0, *np.searchsorted(ends, shares), len(weights)]))
    )


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, nulls as empty, in even slices of about ``size`` bytes. No text is cut."""
    texts = texts.cast(pa.string()).fill_null("")
    return (
        texts[part]
        for part in balanced_slices(pc.binary_length(texts).to_numpy(), size)
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    returns: str,
    size: int = SLICE_BYTES,
) -> Column:
    """A column that applies ``function``, which gives one value per text, to slices of ``text``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, text_slices(batch, size))

    return arrow_udf(apply, returns)(text)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binaries without nulls, one value after the other, and the bounds between the values."""
    values = values.cast(pa.binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """For values that lie in consecutive runs, the run of each."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """For values that lie in consecutive runs, the place of each in its run."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in any of the keys."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers, one to one. The constants are those of the SplitMix64 generator."""
    bits = values.view(np.uint64) + 0x9E3779B97F4A7C15
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, by the place of the first."""
    windows = hashes
    for offset in range(1, width):
        windows = mix64(windows[:-1]) + hashes[offset:]
    return windows


def normalize_words(texts: pa.Array) -> pa.Array:
    """Texts as lower-case runs of letters and digits between spaces.

    In a script that does not mark where words end, such as Chinese or Thai, each character stands alone.
    """
    words = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")
    return pc.replace_substring_regex(words, f"[{_UNSEGMENTED_SCRIPTS}]", r" \0 ")


@dataclass(frozen=True)
class Words:
    """The words of some texts, one text after the other. Only ASCII white space separates words."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = lists.flatten().dictionary_encode()
        per_text = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), per_text)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task."""
        hashed = map(
            xxhash.xxh3_64_intdigest,
            self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        return np.fromiter(hashed, np.uint64, len(self.distinct)).view(np.int64)[
            self.codes
        ]
