"""Shingle sets and their parity sketches, computed locally within a task.

Each shingle's 64-bit hash selects one *bucket* of the set's sketch and is XORed into it. Shingles common to two
sets cancel out in the XOR of their sketches, and every other shingle affects one bucket. The Hamming distance
(the number of differing buckets) is therefore at most the size of the sets' symmetric difference.

There are two sketch variants. 64-bit buckets are selective enough to be join keys: if two sets differ in at most
k shingles, at least one of any k + 1 buckets matches. One-bit buckets give a sketch that is small enough to
compare in full. Sketches are comparable within a *band* of set sizes, which determines the number of buckets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nimbostar.llm.batches import Words, is_run_start, rolling_hashes

_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their ``shingle_words``-word shingles is at least ``threshold``."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so floating-point error cannot drop pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Texts with too few words get one shingle; empty ones none."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_hashes = rolling_hashes(word_hashes, shingle_words)
    sets = []
    for end, n_words in zip(
        np.cumsum(words.per_text).tolist(), words.per_text.tolist()
    ):
        if n_words < shingle_words:
            sets.append(rolling_hashes(word_hashes[end - n_words : end], n_words))
        else:
            shingles = np.sort(window_hashes[end - n_words : end - shingle_words + 1])
            sets.append(shingles[is_run_start(shingles)])
    return sets


def set_digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Build a sketch with one-bit buckets. XORing its halves gives the set's sketch in the next lower band."""
    n_bits = max(64, _BITS_PER_SHINGLE << len(shingles).bit_length())
    parities = np.zeros(n_bits, np.uint8)
    np.bitwise_xor.at(parities, shingles & (n_bits - 1), 1)
    return np.packbits(parities).tobytes()


def fold_to_lowest_band(sketches: list[bytes]) -> np.ndarray:
    """XOR-fold bit sketches to the width of the narrowest and return them as rows of 64-bit words."""
    width = min(map(len, sketches)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width))
            for sketch in sketches
        ]
    )


@dataclass(frozen=True)
class BandEntry:
    """A shingle set's signatures within one band."""

    holder: int
    """Identifier of the (set, band) pair."""
    signatures: np.ndarray
    """Values of the non-empty buckets. Each value implicitly identifies its bucket and band."""
    required: int
    """Minimum number of signatures shared with any similar set in the band."""


def band_entries(
    shingles: np.ndarray, threshold_ratio: tuple[int, int]
) -> list[BandEntry]:
    """Build sketches with 64-bit buckets for the set's own band and each lower band that could hold a similar set.

    Band b covers set sizes with bit length b. A pair is matched in the band of its smaller set.
    """
    if not (size := len(shingles)):
        return []
    numerator, denominator = threshold_ratio
    min_match_size = -(-size * numerator // denominator)
    max_difference = size * (denominator - numerator) // numerator
    set_id = int.from_bytes(set_digest(shingles)[:8], signed=True)
    entries = []
    for band in range(min_match_size.bit_length(), size.bit_length() + 1):
        # Use twice as many buckets as the maximum symmetric difference allowed for the band's largest set.
        n_buckets = (2 << band) * denominator * (
            denominator - numerator
        ) // numerator**2 + 1
        bucket_starts = np.flatnonzero(
            is_run_start((shingles >> 32) * min(n_buckets, 1 << 31) >> 32)
        )
        signatures = np.bitwise_xor.reduceat(shingles, bucket_starts)
        min_overlap = len(signatures) - max_difference
        if min_overlap < 1:
            # With so few non-empty buckets, similar sets may match only on empty ones. Add a shared fallback signature.
            signatures = np.append(signatures, 0)
            min_overlap = 1
        entries.append(BandEntry(set_id ^ band, signatures + band, min_overlap))
    return entries
