"""Batched segmentation lattices over a fixed subword vocabulary, marginalised with the forward algorithm."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from penprint.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges
from penprint.llm.texts import to_code_points

WORD_START = "▁"
# Out-of-vocabulary characters map to one fallback piece per block of 128 code points, which still distinguishes scripts.
_BLOCK_BITS = 7
_N_BLOCKS = 0x110000 >> _BLOCK_BITS
_CODE_BITS = 21


class PieceTrie:
    """A trie of vocabulary pieces whose edges are looked up by binary search over sorted (node, character) keys."""

    def __init__(self, pieces: Sequence[str]):
        children, piece_by_node = {}, [-1]
        for piece_id, piece in enumerate(pieces):
            node = 0
            for character in piece:
                node = children.setdefault(
                    node << _CODE_BITS | ord(character), len(piece_by_node)
                )
                if node == len(piece_by_node):
                    piece_by_node.append(-1)
            piece_by_node[node] = piece_id
        # Append a sentinel key so that the binary search never returns an out-of-bounds index.
        self._keys, self._children = np.array(
            [*sorted(children.items()), (np.iinfo(np.int64).max, 0)]
        ).T.copy()
        self._piece_at = np.array(piece_by_node)
        self._first_block = len(pieces)
        self.n_pieces = len(pieces) + _N_BLOCKS

    def matches(
        self, characters: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, end, piece) for every piece occurrence with ``end <= limits[start]``."""
        starts = np.arange(len(characters))
        nodes = np.zeros(len(characters), np.int64)
        length = 0
        results = []
        while len(starts):
            keys = nodes << _CODE_BITS | characters[starts + length]
            indices = np.searchsorted(self._keys, keys)
            nodes = self._children[indices] * (self._keys[indices] == keys)
            pieces, length = self._piece_at[nodes], length + 1
            if length == 1:
                pieces = np.where(
                    pieces < 0, self._first_block + (characters >> _BLOCK_BITS), pieces
                )
            matched = np.flatnonzero(pieces >= 0)
            results.append((starts[matched], starts[matched] + length, pieces[matched]))
            active = np.flatnonzero((nodes > 0) & (starts + length < limits[starts]))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """A lattice with one state per character boundary and one edge per matching piece. Requires at least one word."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        characters, lengths = to_code_points(words)
        characters = np.insert(
            characters, lengths_to_offsets(lengths)[:-1], ord(WORD_START)
        )
        lengths = lengths + 1
        offsets = lengths_to_offsets(lengths)
        word_ids = segment_ids(lengths)
        starts, ends, pieces = trie.matches(characters, offsets[1:][word_ids])

        # Edges that start at the same offset in their words have distinct targets, so one vectorised step handles them.
        depths = concat_ranges(0, lengths).astype(np.min_scalar_type(lengths.max()))[
            starts
        ]
        order = np.argsort(depths, kind="stable")
        bounds = lengths_to_offsets(np.bincount(depths))
        self._steps = [slice(*step) for step in zip(bounds[:-1], bounds[1:])]
        self._words = word_ids[starts[order]]
        self._pieces = pieces[order]
        self._sources, self._targets = (
            starts[order] + self._words,
            ends[order] + self._words,
        )
        self._initial = offsets[:-1] + np.arange(len(lengths))
        self._final = self._initial + lengths

    def _sweep(self, log_probs: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return each state's log probability over all paths from the word start, or to its end if ``backward``."""
        start_states = self._initial
        sources = self._sources
        targets = self._targets
        if backward:
            start_states, sources, targets = self._final, targets, sources
        totals = np.full((self._final[-1] + 1, *log_probs.shape[1:]), -np.inf)
        totals[start_states] = 0
        for step in reversed(self._steps) if backward else self._steps:
            path_scores = totals.take(sources[step], axis=0) + log_probs.take(
                self._pieces[step], axis=0
            )
            if backward:
                np.logaddexp.at(totals, targets[step], path_scores)
            else:
                totals[targets[step]] = np.logaddexp(
                    totals.take(targets[step], axis=0), path_scores
                )
        return totals

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over its segmentations, for every column of ``log_probs``."""
        return self._sweep(log_probs)[self._final]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, using the forward-backward algorithm."""
        forward = self._sweep(log_probs)
        backward = self._sweep(log_probs, backward=True)
        edge_log_probs = (
            forward[self._sources] + log_probs[self._pieces] + backward[self._targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self._final][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probs)
        )
