"""Applies byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` represents the pair starting at symbol ``i`` and stores ``rank * width + i``. Each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the
lowest rank. A merge updates three leaves and their ancestors, and merging stops when the root holds
no valid rank. A piece of ``n`` bytes therefore takes ``O(n log n)`` steps in the worst case.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from hailwind.llm.blocks import sizes_to_offsets

_REMOVED = -1
# Pieces up to this length, which is nearly all of them, are merged in vectorized NumPy batches.
_SHORT_PIECE_LENGTH = 128
_LEAVES_PER_BATCH = 2**16


class MergeTable:
    """A vocabulary's BPE merge rules as (left id, right id, merged id), lowest rank first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._rank_by_pair = {
            (left << 32) | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._no_rank = len(merges)
        self._pairs = pd.Index(list(self._rank_by_pair), dtype=np.int64)
        self._pair_ranks = np.array(
            [*self._rank_by_pair.values(), self._no_rank], np.int64
        )
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def merge_pieces(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each piece delimited by ``offsets``; return the tokens and their offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        for width in 2 ** np.arange(1, _SHORT_PIECE_LENGTH.bit_length()):
            length_bucket = np.flatnonzero((lengths > width // 2) & (lengths <= width))
            for batch_start in range(0, len(length_bucket), _LEAVES_PER_BATCH // width):
                piece_ids = length_bucket[
                    batch_start : batch_start + _LEAVES_PER_BATCH // width, None
                ]
                valid_mask = np.arange(width) < lengths[piece_ids]
                positions = (offsets[piece_ids] + np.arange(width))[valid_mask]
                padded = np.full(valid_mask.shape, _REMOVED)
                padded[valid_mask] = symbols[positions]
                symbols[positions] = self._merge_side_by_side(padded)[valid_mask]
        for piece_id in np.flatnonzero(lengths > _SHORT_PIECE_LENGTH):
            span = slice(offsets[piece_id], offsets[piece_id + 1])
            symbols[span] = self._merge_one(symbols[span].tolist())
        keep_mask = symbols != _REMOVED
        return symbols[keep_mask].astype(np.int32), sizes_to_offsets(keep_mask)[offsets]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one piece. Each merge replaces the left symbol and marks the right ``_REMOVED``."""
        n_symbols = len(symbols)
        width = 1 << (n_symbols - 1).bit_length()
        sentinel = self._no_rank * width
        tree = [sentinel] * (2 * width)
        symbols = [*symbols, _REMOVED]
        next_pos = list(range(1, n_symbols + 1))
        prev_pos = list(range(-1, n_symbols))

        def update_leaf(position: int) -> None:
            pair = (symbols[position] << 32) | symbols[next_pos[position]]
            node = width + position
            value = min(
                self._rank_by_pair.get(pair, self._no_rank) * width + position, sentinel
            )
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        for position in range(n_symbols):
            update_leaf(position)
        while tree[1] < sentinel:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _REMOVED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for position in (max(prev_pos[left], 0), right, left):
                update_leaf(position)
        return symbols[:n_symbols]

    def _merge_side_by_side(self, pieces: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`_merge_one` over matrix rows; each step applies one merge per tree."""
        n_pieces, width = pieces.shape
        symbols = np.hstack([pieces, np.full_like(pieces, _REMOVED)])
        tree = np.empty_like(symbols)
        tree[:, width:] = self._ranks(
            pieces, symbols[:, 1 : width + 1]
        ) * width + np.arange(width)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        # All four arrays are flat from here on; `base` holds each piece's start offset in them.
        symbols, tree = symbols.ravel(), tree.ravel()
        next_pos = np.tile(np.arange(2 * width) + 1, n_pieces)
        prev_pos = np.tile(np.maximum(np.arange(2 * width) - 1, 0), n_pieces)
        base = np.arange(n_pieces) * 2 * width
        while len(base := base[tree[base + 1] < self._no_rank * width]):
            rank, left = np.divmod(tree[base + 1], width)
            right = next_pos[base + left]
            symbols[base + left], symbols[base + right] = self._merged[rank], _REMOVED
            next_pos[base + left] = next_pos[base + right]
            prev_pos[base + next_pos[base + right]] = left

            positions = np.stack([prev_pos[base + left], right, left])
            ranks = self._ranks(
                symbols[base + positions], symbols[base + next_pos[base + positions]]
            )
            nodes = width + positions
            tree[base + nodes] = ranks * width + positions
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                children = base + 2 * nodes
                tree[base + nodes] = np.minimum(tree[children], tree[children + 1])
        return symbols.reshape(n_pieces, 2 * width)[:, :width]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(((left << 32) | right).ravel())
        return self._pair_ranks[pair_indices].reshape(left.shape)
