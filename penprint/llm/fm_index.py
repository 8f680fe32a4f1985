"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000), with batched phrase search."""

import numpy as np

from penprint.llm.ragged import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum.

    Each iteration doubles the prefix length and only sorts the suffixes that are still tied.
    """
    last = len(symbols) - 1
    radix = max(last, int(symbols.max())) + 1
    order = np.arange(last + 1)
    tied = np.arange(last + 1)
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = (
            ranks[suffixes] * radix + ranks[np.minimum(suffixes + prefix_length, last)]
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order


class RankedBits:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(counts) - counts
        self.n_zeros = len(bits) - int(counts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, whose zeros precede its ones on the next level.

    Levels start at the least significant bit, which leaves the symbols stably sorted. A traversal from position ``i``
    with symbol ``c`` therefore ends at the number of smaller symbols plus the rank of ``c`` at ``i``.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_position(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to sorted order using ``symbols``, which default to the symbols stored at those positions."""
        for level, bits in enumerate(self._levels):
            goes_right = bits.at(positions) if symbols is None else symbols >> level & 1
            n_ones = bits.rank(positions)
            positions = np.where(goes_right, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sample_rate`` positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        order = suffix_array(symbols)
        is_sampled = order % sample_rate == 0
        self._n_rows = len(symbols)
        self._transform = WaveletTree(symbols[order - 1])
        self._is_sampled = RankedBits(is_sampled)
        self._samples = order[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search the phrases ``symbols[end - length : end]`` and return the first row and row count of each.

        A negative value represents a symbol that does not occur in the indexed sequence.
        """
        row_ranges = np.tile([[0], [self._n_rows]], len(ends))
        active, n_matched = np.arange(len(ends)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[ends[active] - n_matched]
            new_ranges = self._transform.sorted_position(
                row_ranges[:, active], symbol
            ) * (symbol >= 0)
            row_ranges[:, active] = new_ranges
            active = active[
                (new_ranges[0] < new_ranges[1]) & (lengths[active] > n_matched)
            ]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_position(rows[~is_sampled])
            steps += 1
        return positions
