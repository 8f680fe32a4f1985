"""Word shingle sets as sorted 64-bit hashes, and blocking keys such that any two similar sets share at least one."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from penprint.llm.ragged import (
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from penprint.llm.texts import Words

MIN_LEVEL = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the size of each set.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words yields one
    shingle, or none if it has no words.
    """
    words = Words(texts)
    # Zero-pad each text so that a short one still fills a complete shingle.
    padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    text_starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes = splitmix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = window_hashes[concat_ranges(text_starts, counts)]
    text_ids = segment_ids(counts)
    for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    is_distinct = run_start_mask(shingles) | run_start_mask(text_ids)
    return shingles[is_distinct], np.bincount(
        text_ids[is_distinct], minlength=len(texts)
    )


def max_differences(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum size of the symmetric difference between a set of each size and any similar set."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def level_range(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the levels of each set's smallest possible match and of the set itself.

    A set is split into ``2 ** level`` parts, more than twice the number that can differ from a similar set.
    """
    min_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    return tuple(
        np.maximum(np.frexp(2 * max_differences(n, threshold))[1], MIN_LEVEL)
        for n in (min_sizes, sizes)
    )


def iter_part_keys(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (set index, level, blocking key), each ordered by set.

    Each set is split into parts by the top ``level`` bits of its hashes, and each part is hashed to one key. A
    differing shingle changes only the key of its own part, so at the smaller set's level, two similar sets share all
    but at most ``max_differences`` of either set's keys. A set whose keys could all differ also gets a fallback key
    common to its level.

    Unlike a single shingle, a part with several shingles almost never matches by chance, regardless of corpus size.
    """
    min_levels, max_levels = level_range(sizes, threshold)
    starts = lengths_to_offsets(sizes)[:-1]
    for step in range((max_levels - min_levels).max(initial=0) + 1):
        active_sets = np.flatnonzero((max_levels - step >= min_levels) & (sizes > 0))
        levels = max_levels[active_sets] - step
        set_ids = segment_ids(sizes[active_sets])
        hashes = shingles[concat_ranges(starts[active_sets], sizes[active_sets])]
        part_starts = np.flatnonzero(
            run_start_mask(hashes >> (64 - levels).astype(np.uint64)[set_ids])
            | run_start_mask(set_ids)
        )
        digests = np.add.reduceat(splitmix64(hashes), part_starts)
        set_ids = set_ids[part_starts]
        n_parts = np.bincount(set_ids, minlength=len(active_sets))
        fallback_sets = np.flatnonzero(
            n_parts <= max_differences(sizes[active_sets], threshold)
        )
        insert_at = lengths_to_offsets(n_parts)[fallback_sets]
        digests = np.insert(digests, insert_at, 0)
        set_ids = np.insert(set_ids, insert_at, fallback_sets)
        yield active_sets[set_ids], levels[set_ids].astype(np.int8), (
            digests + splitmix64(levels)[set_ids]
        ).view(np.int64)
