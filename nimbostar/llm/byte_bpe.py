"""Byte-level byte-pair encoding (BPE) and decoding using the merge ranks from a ``.tiktoken`` file.

Special tokens are treated as ordinary text. Null or empty text encodes to no tokens, and a null or empty ID
array decodes to empty bytes. Texts of any length are encoded without truncation, in one pass with no shuffle.
"""

import base64
import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from nimbostar.functions import ColumnOrName
from nimbostar.llm.batches import to_list_array, map_texts, to_struct_array
from nimbostar.llm.pair_merging import PairMerger

# Pre-tokenization regex of the public 50k byte-level vocabularies. Each match is a piece; no token spans two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. Tokenizer libraries do not recognize them and split them as symbols.
_NEWER_UNICODE_RANGES = (
    "558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959 "
    "10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8 "
    "16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 "
    "1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed "
    "1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f"
)
_NEWER_UNICODE_CLASS = f"[{regex.sub('([0-9a-f]+) ?', lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES)}]"

# Indexed by a character's leading UTF-8 byte. Non-ASCII whitespace starts with one of the four listed bytes.
_NON_WHITESPACE_BYTE_MASK = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: TOKENIZER_DIR). Only the driver reads the file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_before_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each word's leading space, returning the segments and the segment count per text."""
    _, offsets_buffer, data_buffer = pa.concat_arrays([texts]).buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    text_bytes = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[:-2] = (text_bytes[:-1] == ord(" ")) & _NON_WHITESPACE_BYTE_MASK[
        text_bytes[1:]
    ]
    # A text's trailing space is not the leading space of the next text's first word.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(segment_offsets) - 1, pa.py_buffer(segment_offsets), data_buffer
    )
    return segments, np.diff(np.searchsorted(segment_offsets, text_offsets))


def _interleave(is_second: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Recombine two arrays that were partitioned by the ``is_second`` mask, restoring the original row order."""
    return pa.concat_arrays([first, second]).take(
        np.where(is_second, len(first) + np.cumsum(is_second), np.cumsum(~is_second))
        - 1
    )


def _find_all_matches(texts: pa.Array, pattern: str) -> pa.ListArray:
    splitter = regex.compile(pattern)
    strings = texts.to_numpy(zero_copy_only=False)
    matches = [*map(splitter.findall, strings)]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _NEWER_UNICODE_CLASS)
    ).to_pylist():
        masked_text = regex.sub(
            _NEWER_UNICODE_CLASS, "\N{REPLACEMENT CHARACTER}", strings[row]
        )
        matches[row] = [
            strings[row][match.start() : match.end()]
            for match in splitter.finditer(masked_text)
        ]
    return pa.array(matches, pa.list_(pa.string()))


def _dictionary_encode(
    piece_lists: pa.ListArray,
) -> tuple[pa.BinaryArray, pa.ListArray]:
    pieces = piece_lists.values.dictionary_encode()
    return pieces.dictionary.cast(pa.binary()), pa.ListArray.from_arrays(
        piece_lists.offsets, pieces.indices
    )


def pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Split texts into pieces, returning the distinct pieces and each text's list of indices into them.

    With ``SPLIT_PATTERN``, a word's leading space always starts a new piece. The regex therefore only runs on
    the distinct segments between those spaces, and a segment that is a single ASCII word is used as a piece
    directly. Any other pattern is matched against the full texts.
    """
    if pattern != SPLIT_PATTERN:
        return _dictionary_encode(_find_all_matches(texts, pattern))
    segments, segment_counts = _split_before_words(texts)
    segments = segments.dictionary_encode()
    distinct = segments.dictionary
    needs_regex = ~pc.ascii_is_alpha(pc.ascii_ltrim(distinct, " ")).to_numpy(
        zero_copy_only=False
    )
    words = to_list_array(
        distinct.filter(~needs_regex), np.ones(np.count_nonzero(~needs_regex), int)
    )
    pieces, indices_by_segment = _dictionary_encode(
        _interleave(
            needs_regex, words, _find_all_matches(distinct.filter(needs_regex), pattern)
        )
    )
    lengths = sum_by_text(
        indices_by_segment.value_lengths().to_numpy(),
        to_list_array(segments.indices, segment_counts),
    )
    return pieces, to_list_array(
        indices_by_segment.take(segments.indices).flatten(), lengths
    )


def sum_by_text(piece_values: np.ndarray, piece_indices: pa.ListArray) -> np.ndarray:
    """Sum the values of each text's pieces, given one value per distinct piece."""
    prefix_sums = np.append(0, np.cumsum(piece_values[piece_indices.values.to_numpy()]))
    return np.diff(prefix_sums[piece_indices.offsets.to_numpy()])


class BytePairCodec:
    """A byte-level BPE tokenizer in which a token's ID is also the rank of every merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        id_to_token = {rank: token for token, rank in ranks.items()}
        ids = range(max(id_to_token) + 1)
        merge_ranks = {
            (ranks[token[:split_at]], ranks[token[split_at:]]): rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pattern = pattern
        self._tokens = pa.array([*map(id_to_token.get, ids)], pa.binary())
        self._merger = PairMerger(
            [ranks[bytes([byte])] for byte in range(256)], merge_ranks, ids
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a vocabulary file in which each line holds a Base64-encoded token and its rank."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of token IDs."""
        return map_texts(self._encode, text, "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs to bytes, which may contain partial UTF-8 characters. Return null if any ID is unknown."""

        def decode(id_lists: pa.Array) -> pa.Array:
            return self._decode(id_lists)

        return arrow_udf(decode, "binary")(ids)

    def tokenize(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Tokenize each document, returning its ID, ``n_tokens``, ``packed_ids`` and the ``decoded`` bytes.

        Token IDs are packed as little-endian unsigned 32-bit integers, the layout that training jobs
        memory-map. Decoding in the same pass lets a job verify that the round trip is lossless.
        """
        result_schema = "n_tokens bigint, packed_ids binary, decoded binary"
        tokens = map_texts(
            self._encode_and_decode, documents[text_column], result_schema
        )
        return documents.select(id_column, tokens.alias("_tokens")).select(
            id_column, "_tokens.*"
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, piece_indices = pretokenize(texts, self._pattern)
        # A piece found in the vocabulary maps directly to that token, even if BPE merges would not produce it.
        vocab_ids = pc.index_in(pieces, self._tokens)
        needs_merge = vocab_ids.is_null().to_numpy(zero_copy_only=False)
        known_ids = vocab_ids.drop_null()
        merged_ids = self._merger.merge(pieces.filter(needs_merge))
        ids_by_piece = _interleave(
            needs_merge,
            to_list_array(known_ids, np.ones(len(known_ids), int)),
            merged_ids,
        )
        lengths = sum_by_text(ids_by_piece.value_lengths().to_numpy(), piece_indices)
        return to_list_array(ids_by_piece.take(piece_indices.values).flatten(), lengths)

    def _decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )

    def _encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        ids = self._encode(texts)
        ids_by_text = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        return to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            packed_ids=pa.array([row.tobytes() for row in ids_by_text], pa.binary()),
            decoded=self._decode(ids),
        )
