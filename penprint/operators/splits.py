"""Deterministic, exactly stratified folds and holdout splits that never shuffle or sort the rows.

A seeded hash of the id orders each class pseudo-randomly, and each part (a fold, or one side of a holdout split) is
a contiguous hash range. The range boundaries are found from a few histograms. A row's part then depends only on
the row itself, regardless of input order, partitioning or class size.
"""

import logging
import math
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.functions.probabilities import array_elements, class_name_to_label
from penprint.functions.values import array_literal, total
from penprint.operators.labels import class_sizes, filter_labelled
from penprint.runtime import create_local_df

log = logging.getLogger(__name__)

KEY_BITS = 62
HISTOGRAM_CELLS = 1 << 16
MIN_STEP_BITS = 4
MAX_FOLDS = 100


def _shuffle_key(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), "id"), 64 - KEY_BITS
    )


def _compute_key_histograms(
    keys: DataFrame, parents: set[tuple[int, int]], shift: int, step_bits: int
) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Map each (label, parent bucket) to its sorted (child bucket, count) pairs. A parent bucket is ``key >> shift``."""
    if shift < KEY_BITS:
        parents_df = F.broadcast(
            create_local_df(keys.sparkSession, parents, "label int, parent bigint")
        )
        keys = keys.withColumn("parent", F.shiftright("key", shift)).join(
            parents_df, ["label", "parent"], "semi"
        )
    histograms = defaultdict(list)
    for label, bucket, count in sorted(
        keys.groupBy("label", F.shiftright("key", shift - step_bits)).count().collect()
    ):
        histograms[label, bucket >> step_bits].append((bucket, count))
    return histograms


def _find_rank_thresholds(
    keys: DataFrame, target_ranks: set[tuple[int, int]], max_class_size: int
) -> dict[tuple[int, int], int]:
    """For each (label, rank), find a threshold with exactly ``rank`` of the label's keys below it.

    Each pass subdivides the histogram buckets that contain an unresolved rank, until every rank falls on a bucket
    boundary. The data collected per pass is bounded by the number of classes and parts, not by the row count.
    """
    thresholds = {}
    # Maps each unresolved (label, rank) to the bucket that contains it and its rank within that bucket.
    pending = {(label, rank): (0, rank) for label, rank in target_ranks}
    shift = KEY_BITS
    while pending:
        parents = {(label, bucket) for (label, _), (bucket, _) in pending.items()}
        step_bits = min(
            shift, max(MIN_STEP_BITS, int(math.log2(HISTOGRAM_CELLS / len(parents))))
        )
        if shift == KEY_BITS:
            # Using about sqrt(row count) buckets balances the sizes of the first two histograms.
            step_bits = min(step_bits, max_class_size.bit_length() // 2 + 1)
        histograms = _compute_key_histograms(keys, parents, shift, step_bits)
        shift -= step_bits
        for (label, rank), (parent, local_rank) in list(pending.items()):
            children, counts = zip(*histograms[label, parent])
            offsets = [0, *accumulate(counts)]
            child_index = bisect_right(offsets, local_rank) - 1
            pending[label, rank] = (
                children[child_index],
                local_rank - offsets[child_index],
            )
            if local_rank == offsets[child_index] or shift == 0:
                thresholds[label, rank] = children[child_index] << shift
                del pending[label, rank]
    return thresholds


@dataclass(frozen=True)
class Split:
    """A stratified split. ``sizes`` (row counts per part) and ``cuts`` (hash thresholds) hold one list per class."""

    classes: list[str]
    sizes: list[list[int]]
    cuts: list[list[int]]
    n_parts: int
    seed: int

    @classmethod
    def with_sizes(
        cls, passages: DataFrame, sizes: dict[str, list[int]], n_parts: int, seed: int
    ) -> "Split":
        """Build a split with exactly the given row counts per class and part. Ids must be unique."""
        classes = list(sizes)
        boundaries = [list(accumulate(part_sizes)) for part_sizes in sizes.values()]
        keys = filter_labelled(passages).select(
            class_name_to_label("author", classes).alias("label"),
            _shuffle_key(seed).alias("key"),
        )
        target_ranks = {
            (label, rank)
            for label, ends in enumerate(boundaries)
            for rank in ends
            if rank < ends[-1]
        }
        thresholds = _find_rank_thresholds(
            keys, target_ranks, max(map(sum, sizes.values()), default=0)
        )
        # A boundary at the very end of a class gets a threshold above every possible key.
        cuts = [
            [thresholds.get((label, rank), 1 << KEY_BITS) for rank in ends[:-1]]
            for label, ends in enumerate(boundaries)
        ]
        return cls(classes, list(sizes.values()), cuts, n_parts, seed)

    @property
    def n_rows(self) -> int:
        return sum(map(sum, self.sizes))

    def sizes_outside(self, part: int) -> list[int]:
        """Return the row count of each class, excluding ``part``."""
        return [sum(part_sizes) - part_sizes[part] for part_sizes in self.sizes]

    def mark(self, passages: DataFrame, output_col: str = "fold") -> DataFrame:
        """Add each row's ``label`` and part index; both are null for unlabelled rows."""
        keyed_df = passages.withColumns(
            {
                "label": class_name_to_label("author", self.classes),
                output_col: _shuffle_key(self.seed),
            }
        )
        cuts = array_elements(
            F.get(array_literal(self.cuts, "array<array<bigint>>"), "label"),
            self.n_parts - 1,
        )
        return keyed_df.withColumn(
            output_col, total([(F.col(output_col) >= cut).cast("int") for cut in cuts])
        )

    def assign(self, passages: DataFrame, output_col: str = "fold") -> DataFrame:
        """Return the labelled passages with their ``label`` and part index."""
        return self.mark(filter_labelled(passages), output_col)


def fold_sizes(sizes: dict[str, int], n_folds: int) -> dict[str, list[int]]:
    """Allocate rows to folds round-robin, so that per-class and total fold sizes each differ by at most one."""
    offsets = accumulate(sizes.values(), initial=0)
    return {
        name: [
            size // n_folds + ((fold - offset) % n_folds < size % n_folds)
            for fold in range(n_folds)
        ]
        for (name, size), offset in zip(sizes.items(), offsets)
    }


def holdout_sizes(sizes: dict[str, int], share: float) -> dict[str, list[int]]:
    """Return [train, holdout] sizes per class, allocating ``ceil(n_rows * share)`` holdout rows by largest remainder."""
    n_rows = sum(sizes.values())
    n_holdout = math.ceil(n_rows * Fraction(str(share)))
    holdout_counts = {name: size * n_holdout // n_rows for name, size in sizes.items()}
    by_remainder = sorted(sizes, key=lambda name: -(sizes[name] * n_holdout % n_rows))
    for name in by_remainder[: n_holdout - sum(holdout_counts.values())]:
        holdout_counts[name] += 1
    return {
        name: [size - holdout_counts[name], holdout_counts[name]]
        for name, size in sizes.items()
    }


def stratified_folds(passages: DataFrame, n_folds: int = 5, seed: int = 42) -> Split:
    """Build a random k-fold split that preserves class proportions."""
    if not 2 <= n_folds <= MAX_FOLDS:
        raise InputError(
            f"The number of folds must be 2 to {MAX_FOLDS}, not {n_folds}."
        )
    sizes = class_sizes(passages)
    for name, size in sizes.items():
        if size < n_folds:
            log.warning(
                "Class %r has %d rows, fewer than the %d folds.", name, size, n_folds
            )
    return Split.with_sizes(passages, fold_sizes(sizes, n_folds), n_folds, seed)


def stratified_holdout(
    passages: DataFrame, share: float = 0.1, seed: int = 42
) -> Split:
    """Build a random holdout split that preserves class proportions. Part 0 is for training and part 1 is held out."""
    if not 0 < share < 1:
        raise InputError(f"The held-out share must lie between 0 and 1, not {share}.")
    return Split.with_sizes(
        passages, holdout_sizes(class_sizes(passages), share), 2, seed
    )


def with_holdout_flag(passages: DataFrame, holdout: Split) -> DataFrame:
    """Return the labelled passages with their ``label`` and a ``held_out`` flag."""
    return holdout.assign(passages, "held_out").withColumn(
        "held_out", F.expr("held_out = 1")
    )
