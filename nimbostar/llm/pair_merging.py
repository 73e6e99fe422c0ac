"""Byte-pair merging with a segment tree.

Each leaf represents a byte position and stores ``rank * width + position`` for the pair of active tokens starting
there. Internal nodes store the minimum of their children, so the root identifies the leftmost pair of lowest rank.
A merge updates three leaves: those of the removed token, the merged token, and its active left neighbor. A piece
of n bytes thus takes O(n log n) steps, whereas searching for the best pair each time would take O(n²).
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from nimbostar.llm.batches import to_list_array

_NO_TOKEN = -1
_NO_RANK = 1 << 30
_POSITIONS_PER_BATCH = 1 << 16
# Below this many pieces, vectorized operations are slower than a plain loop.
_MIN_VECTORIZED_PIECES = 24


def _pack_pair(left, right):
    return left << 32 | right


class PairMerger:
    """Applies byte-pair encoding (BPE) merges to convert pieces into tokens.

    ``byte_ids`` maps each byte to its token id, ``ranks`` maps each mergeable token pair to its rank, and
    ``merged_ids`` maps each rank to the resulting token id.
    """

    def __init__(
        self,
        byte_ids: Sequence[int],
        ranks: Mapping[tuple[int, int], int],
        merged_ids: Sequence[int],
    ):
        self._byte_ids = np.array(byte_ids, np.int64)
        self._merged_ids = np.array(merged_ids, np.int64)
        self._rank_of = {_pack_pair(*pair): rank for pair, rank in ranks.items()}
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), _NO_RANK], np.int64)

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece."""
        lengths = pc.binary_length(pieces).to_numpy()
        # Each tree is wider than its piece, so the last position acts as a sentinel for both ends.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        merged_batches = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths).tolist():
            piece_indices = np.flatnonzero(widths == width)
            batch_size = max(_POSITIONS_PER_BATCH // width, 1)
            for batch_indices in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                tokens = np.full((len(batch_indices), width), _NO_TOKEN)
                byte_mask = np.arange(width) < lengths[batch_indices, None]
                tokens[byte_mask] = self._byte_ids[
                    np.frombuffer(b"".join(piece_bytes[batch_indices]), np.uint8)
                ]
                if len(batch_indices) >= _MIN_VECTORIZED_PIECES:
                    self._merge_side_by_side(tokens)
                else:
                    tokens = np.array([self._merge_one(row) for row in tokens.tolist()])
                active_mask = tokens != _NO_TOKEN
                merged_batches.append(
                    to_list_array(
                        tokens[active_mask].astype(np.int32), active_mask.sum(axis=1)
                    )
                )
        return pa.concat_arrays(merged_batches).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(_pack_pair(left, right))]

    def _trees(self, tokens: np.ndarray) -> np.ndarray:
        """Build one segment tree per row of tokens. Node 1 is the root, and node k has children 2k and 2k + 1."""
        n_pieces, width = tokens.shape
        trees = np.empty((n_pieces, 2 * width), np.int64)
        ranks = self._ranks_of(tokens.ravel(), np.roll(tokens.ravel(), -1))
        trees[:, width:] = ranks.reshape(tokens.shape) * width + np.arange(width)
        while width > 1:
            children = trees[:, width : 2 * width]
            trees[:, width // 2 : width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            width //= 2
        return trees

    def _merge_one(self, tokens: list[int]) -> list[int]:
        width = len(tokens)
        tree = self._trees(np.array([tokens]))[0].tolist()
        next_index = [*range(1, width), 0]
        prev_index = [width - 1, *range(width - 1)]
        while tree[1] < _NO_RANK * width:
            rank, left = divmod(tree[1], width)
            right = next_index[left]
            tokens[left], tokens[right] = int(self._merged_ids[rank]), _NO_TOKEN
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            for position in (right, left, prev_index[left]):
                rank = self._rank_of.get(
                    _pack_pair(tokens[position], tokens[next_index[position]]), _NO_RANK
                )
                node = width + position
                min_key = rank * width + position
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return tokens

    def _merge_side_by_side(self, rows: np.ndarray) -> None:
        """Merge many pieces of the same width in place. This is the vectorized version of ``_merge_one``."""
        n_pieces, width = rows.shape
        tokens = rows.ravel()
        trees = self._trees(rows).ravel()
        flat_indices = np.arange(rows.size).reshape(rows.shape)
        next_index = np.roll(flat_indices, -1, axis=1).ravel()
        prev_index = np.roll(flat_indices, 1, axis=1).ravel()
        row_offsets = np.arange(n_pieces) * width
        while len(
            row_offsets := row_offsets[trees[2 * row_offsets + 1] < _NO_RANK * width]
        ):
            tree_offsets = 2 * row_offsets
            rank, position = np.divmod(trees[tree_offsets + 1], width)
            left = row_offsets + position
            right = next_index[left]
            tokens[left], tokens[right] = self._merged_ids[rank], _NO_TOKEN
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            for flat_index in (right, left, prev_index[left]):
                position = flat_index - row_offsets
                node = width + position
                min_key = (
                    self._ranks_of(tokens[flat_index], tokens[next_index[flat_index]])
                    * width
                    + position
                )
                trees[tree_offsets + node] = min_key
                for _ in range(width.bit_length() - 1):
                    node, min_key = node >> 1, np.minimum(
                        min_key, trees[tree_offsets + (node ^ 1)]
                    )
                    trees[tree_offsets + node] = min_key
