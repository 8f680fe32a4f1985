"""Vectorised application of byte-pair encoding (BPE) merges to batches of words."""

import numpy as np

from penprint.errors import InputError
from penprint.llm.ragged import lengths_to_offsets, run_start_mask, segment_sums


class MergeTable:
    """BPE merges as (left, right, merged) token ids in rank order. ``reach`` is the maximum token length in symbols."""

    def __init__(self, merges: np.ndarray, reach: int):
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        self._no_rank, self._reach = len(left), reach
        rank_by_token = np.full(merges.max(initial=0) + 1, -1)
        rank_by_token[self._merged] = ranks = np.arange(len(left))
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise InputError(
                "Every merge must come after the merges that make its two tokens."
            )
        keys = left << 32 | right
        order = np.argsort(keys)
        # Append a sentinel key so that the binary search never returns an out-of-bounds index.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._no_rank).astype(np.int32)

    def _pair_ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = symbols[positions].astype(np.int64) << 32 | symbols[positions + 1]
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_rank
        )

    def _due(self, ranks: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the positions of the pairs to merge in this iteration: those with the lowest rank in their word.

        Long words are split into tiles of ``reach`` symbols. No token can grow across a whole tile, so a pair with the
        lowest rank in its tile and both adjacent tiles is also safe to merge. This keeps the number of iterations from
        scaling with word length.
        """
        is_tile_start = is_word_start.copy()
        is_tile_start[:: self._reach] = True
        tile_starts = np.flatnonzero(is_tile_start)
        tile_min = np.minimum.reduceat(ranks, tile_starts)
        prev_min = np.where(
            is_word_start[tile_starts], self._no_rank, np.roll(tile_min, 1)
        )
        next_min = np.roll(
            np.where(is_word_start[tile_starts], self._no_rank, tile_min), -1
        )
        window_min = np.minimum(
            np.minimum(tile_min, prev_min), np.minimum(next_min, self._no_rank - 1)
        )
        candidates = np.flatnonzero(
            ranks == np.repeat(window_min, np.diff(tile_starts, append=len(ranks)))
        )
        # Pairs overlap in a run of identical symbols, so merge every second pair, counting from the run's true start.
        run_start = np.maximum.accumulate(
            candidates * run_start_mask(candidates - np.arange(len(candidates)))
        )
        return candidates[
            ((candidates - run_start) % 2 == 0)
            & (ranks[run_start - 1] != ranks[run_start])
        ]

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to concatenated non-empty words. Return the concatenated tokens and the count per word."""
        offsets = lengths_to_offsets(lengths)
        tokens, positions = np.full(len(symbols), -1, np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        symbols, is_word_start = symbols.astype(np.int32), np.zeros(len(symbols), bool)
        is_word_start[offsets[:-1]] = True
        ranks, is_stale = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)
        while len(symbols):
            is_word_end = np.roll(is_word_start, -1)
            ranks[is_word_end] = self._no_rank
            stale_idx = np.flatnonzero(is_stale & ~is_word_end)
            ranks[stale_idx] = self._pair_ranks(symbols, stale_idx)

            starts = np.flatnonzero(is_word_start)
            is_active = np.repeat(
                np.minimum.reduceat(ranks, starts) < self._no_rank,
                np.diff(starts, append=len(ranks)),
            )
            finished_idx = np.flatnonzero(~is_active)
            tokens[positions[finished_idx]] = symbols[finished_idx]

            merge_idx = self._due(ranks, is_word_start)
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            symbols, positions, is_word_start, ranks, is_stale = (
                array[active_idx]
                for array in (symbols, positions, is_word_start, ranks, is_stale)
            )
        is_token = tokens >= 0
        return tokens[is_token], segment_sums(is_token, offsets)
