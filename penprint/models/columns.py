"""Column-oriented blocks of feature vectors, so that a task's cost scales with the number of non-zero entries."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from penprint.errors import InputError
from penprint.functions.packing import unpack_rows

BLOCK_ROWS = 50_000
BLOCK_ENTRIES = 4_000_000
# Features present in more than this fraction of a block's rows are stored as dense columns.
DENSITY_THRESHOLD = 0.2
# Number of features whose bins are stored contiguously per row, so that one copy gathers them all. Must be even.
FEATURES_PER_BUNDLE = 16
# Number of rows transposed at a time, chosen to fit in the CPU cache.
TRANSPOSE_CHUNK_ROWS = 128
_PACKED_COL = "_packed_features"


def _is_packed(df: DataFrame) -> bool:
    return df.select("features").schema[0].dataType == BinaryType()


def with_vectors(df: DataFrame) -> DataFrame:
    """Expose packed ``features`` as ML vectors for any estimator. Spark only computes them if they are read."""
    if not _is_packed(df):
        return df

    @F.arrow_udf("array<double>")
    def unpack_to_doubles(packed: pa.Array) -> pa.Array:
        return unpack_rows(packed).cast(pa.list_(pa.float64()))

    return df.withColumns(
        {
            _PACKED_COL: F.col("features"),
            "features": array_to_vector(unpack_to_doubles("features")),
        }
    )


def unwrap_features(df: DataFrame) -> Column:
    """Return ``features`` in the format tasks read: vector UDTs are unwrapped and packed rows are left unchanged."""
    if _PACKED_COL in df.columns:
        return F.col(_PACKED_COL)
    return F.col("features") if _is_packed(df) else F.unwrap_udt("features")


def stored_values(vectors: pa.Array) -> pa.Array:
    """Return the list of stored values for each vector produced by ``unwrap_features``."""
    return (
        vectors.field("values")
        if pa.types.is_struct(vectors.type)
        else unpack_rows(vectors)
    )


def iter_vector_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into blocks of bounded size. Their ``features`` column must come from ``unwrap_features``."""
    buffer, n_rows, n_entries = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        n_entries += len(stored_values(batch["features"]).flatten())
        if n_rows >= BLOCK_ROWS or n_entries >= BLOCK_ENTRIES:
            yield pa.concat_batches(buffer)
            buffer, n_rows, n_entries = [], 0, 0
    if n_rows:
        yield pa.concat_batches(buffer)


def _quantile_edges(values: np.ndarray, n_rows: int, n_bins: int) -> np.ndarray:
    """Compute equal-frequency bin edges midway between adjacent values. Rows not in ``values`` are implicit zeros."""
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if n_zeros := n_rows - counts.sum():
        zero_idx = np.searchsorted(distinct, 0)
        distinct = np.concatenate([distinct[:zero_idx], [0], distinct[zero_idx:]])
        counts = np.concatenate([counts[:zero_idx], [n_zeros], counts[zero_idx:]])
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cum_counts = np.cumsum(counts)
    edge_idx = np.arange(n_bins - 1)
    nearest_idx = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2,
        (edge_idx + 1) * n_rows / n_bins,
        "right",
    )
    # When one value spans several bins, shift the duplicate edges to the following values.
    midpoint_idx = np.maximum.accumulate(nearest_idx - edge_idx) + edge_idx
    return midpoints[midpoint_idx[midpoint_idx < len(midpoints)]]


def _transpose(matrix: np.ndarray) -> np.ndarray:
    columns = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), TRANSPOSE_CHUNK_ROWS):
        columns[:, start : start + TRANSPOSE_CHUNK_ROWS] = matrix[
            start : start + TRANSPOSE_CHUNK_ROWS
        ].T
    return columns


def _bundle_histograms(
    bins: np.ndarray,
    n_features: int,
    group_offsets: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum weights by group and bin for the first ``n_features`` columns of ``bins``.

    ``group_offsets`` holds, for each row, the start of its group in the flattened histogram.
    """
    n_groups, n_bins = shape
    if n_bins >= 256 or len(bins) <= n_groups * n_bins**2:
        sums = np.zeros((n_features, n_groups * n_bins), weights.dtype)
        for histogram, column in zip(sums, bins.T):
            np.add.at(histogram, group_offsets + column, weights)
        return sums
    # Process two features with one addition per row, since their joint histogram is small relative to the row count.
    pair_bins = bins.view("<u2")
    group_offsets = group_offsets * n_bins
    pair_bins = pair_bins - (pair_bins >> 8) * np.uint16(256 - n_bins)
    joint_histograms = np.zeros(
        (math.ceil(n_features / 2), *shape, n_bins), weights.dtype
    )
    for joint_histogram, column in zip(joint_histograms, pair_bins.T):
        np.add.at(
            joint_histogram.ravel(),
            group_offsets + column if n_groups > 1 else column.astype(np.intp),
            weights,
        )
    sums = np.stack(
        [
            np.einsum("pghl->pgl", joint_histograms),
            np.einsum("pghl->pgh", joint_histograms),
        ],
        axis=1,
    )
    return sums.reshape(-1, n_groups * n_bins)[:n_features]


@dataclass(frozen=True, eq=False)
class FeatureColumns:
    """A feature matrix that stores frequent features densely and the rest in compressed sparse column (CSC) format.

    ``dense`` maps each dense feature to its position in ``bundles``, which is indexed by bundle, row and slot.
    The entries of sparse feature ``f`` span ``starts[f]`` to ``starts[f + 1]`` in ``rows`` and ``values``. Rows
    without an entry default to ``zeros[f]``.
    """

    dense: dict[int, int]
    bundles: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    zeros: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, vectors: pa.Array, width: int | None = None) -> "FeatureColumns":
        """Build from the sparse, dense or packed vectors of ``unwrap_features``, which must all have the same width."""
        n_rows = len(vectors)
        value_lists = stored_values(vectors)
        lengths = np.diff(value_lists.offsets.to_numpy())
        values = value_lists.flatten().to_numpy()
        is_sparse, sizes = np.zeros(n_rows, bool), lengths
        if pa.types.is_struct(vectors.type):
            is_sparse = (
                vectors.field("indices").is_valid().to_numpy(zero_copy_only=False)
            )
            sizes = np.where(
                is_sparse, vectors.field("size").fill_null(0).to_numpy(), lengths
            )
        width = int(sizes[0]) if width is None else width
        if (sizes != width).any():
            raise InputError(f"Every vector must have {width} features.")
        if len(values) == n_rows * width:
            dense = dict(enumerate(range(width)))
            bundles = _transpose(values.reshape(n_rows, width))[:, :, None]
            return cls(
                dense,
                bundles,
                np.zeros(width + 1, int),
                np.zeros(0, int),
                np.zeros(0),
                np.zeros(width),
                n_rows,
            )
        row_idx = np.repeat(
            np.arange(n_rows, dtype=np.min_scalar_type(n_rows)), lengths
        )
        feature_idx = np.arange(len(values)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        feature_idx[np.repeat(is_sparse, lengths)] = (
            vectors.field("indices").flatten().to_numpy()
        )
        order = np.argsort(feature_idx.astype(np.min_scalar_type(width)), kind="stable")
        counts = np.bincount(feature_idx, minlength=width)
        row_idx = row_idx[order]
        values = values[order]
        ends = np.cumsum(counts)
        is_rare = counts <= DENSITY_THRESHOLD * n_rows
        dense = {
            feature: dense_idx
            for dense_idx, feature in enumerate(np.flatnonzero(~is_rare).tolist())
        }
        bundles = np.zeros((len(dense), n_rows, 1))
        for feature, bundle in zip(dense, bundles):
            entry_slice = slice(ends[feature] - counts[feature], ends[feature])
            bundle[row_idx[entry_slice], 0] = values[entry_slice]
        is_rare_entry = np.repeat(is_rare, counts)
        starts = np.append(0, np.cumsum(counts * is_rare))
        return cls(
            dense,
            bundles,
            starts,
            row_idx[is_rare_entry],
            values[is_rare_entry],
            np.zeros(width),
            n_rows,
        )

    @property
    def width(self) -> int:
        return len(self.zeros)

    def __getitem__(self, feature: int) -> np.ndarray:
        """Return one feature as a dense column."""
        if feature in self.dense:
            bundle_idx, slot = divmod(self.dense[feature], self.bundles.shape[2])
            return np.ascontiguousarray(self.bundles[bundle_idx, :, slot])
        column = np.full(self.n_rows, self.zeros[feature])
        entry_slice = slice(*self.starts[feature : feature + 2])
        column[self.rows[entry_slice]] = self.values[entry_slice]
        return column

    def bin_edges(self, n_bins: int) -> np.ndarray:
        """Return ``n_bins - 1`` bin edges per feature, padded with infinity if it has too few distinct values."""
        edges = np.full((self.width, n_bins - 1), np.inf)
        for feature, entries in enumerate(np.split(self.values, self.starts[1:-1])):
            feature_edges = _quantile_edges(
                self[feature] if feature in self.dense else entries, self.n_rows, n_bins
            )
            edges[feature, : len(feature_edges)] = feature_edges
        return edges

    def binned(self, edges: np.ndarray) -> "FeatureColumns":
        """Replace each value with its bin index, which is the number of its feature's edges below the value."""
        if not all(np.isfinite(values).all() for values in (self.values, self.bundles)):
            raise InputError("Trees can only be trained on finite features.")
        bin_dtype = np.min_scalar_type(edges.shape[1])
        counts = np.diff(self.starts)
        bundle_size = min(
            FEATURES_PER_BUNDLE, 2 * max(1, math.ceil(len(self.dense) / 2))
        )
        bundles = np.zeros(
            (math.ceil(len(self.dense) / bundle_size), self.n_rows, bundle_size),
            bin_dtype,
        )
        for feature, dense_idx in self.dense.items():
            is_above = self[feature] > edges[feature, :, None]
            bundles[dense_idx // bundle_size, :, dense_idx % bundle_size] = (
                is_above.view(np.uint8).sum(axis=0, dtype=bin_dtype)
            )
        values = np.zeros(len(self.values), bin_dtype)
        for edge in edges.T:
            values += self.values > np.repeat(edge, counts)
        return replace(
            self,
            bundles=bundles,
            values=values,
            zeros=(edges < 0).sum(axis=1, dtype=bin_dtype),
        )

    def histograms(
        self,
        row_idx: np.ndarray,
        groups: np.ndarray,
        weights: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Sum the weights of the selected binned rows by group, feature and bin. ``shape`` is (n_groups, n_bins)."""
        n_groups, n_bins = shape
        sums = np.zeros((self.width, n_groups * n_bins), weights.dtype)
        group_offsets = groups * n_bins
        for features, bundle in zip(
            batched(self.dense, self.bundles.shape[2]), self.bundles
        ):
            bins = (
                bundle if len(row_idx) == self.n_rows else bundle.take(row_idx, axis=0)
            )
            sums[list(features)] = _bundle_histograms(
                bins, len(features), group_offsets, weights, shape
            )
        if len(self.dense) < self.width:
            positions = np.full(self.n_rows, -1)
            positions[row_idx] = np.arange(len(row_idx))
            positions = positions.take(self.rows)
            entry_idx = np.flatnonzero(positions >= 0)
            positions = positions.take(entry_idx)
            feature_offsets = np.repeat(
                np.arange(self.width) * sums.shape[1],
                np.diff(np.searchsorted(entry_idx, self.starts)),
            )
            np.add.at(
                sums.ravel(),
                feature_offsets
                + group_offsets.take(positions)
                + self.values.take(entry_idx),
                weights.take(positions),
            )
            # Account for implicit zeros by adding each group's remaining weight to the feature's zero bin.
            totals = np.zeros(n_groups, weights.dtype)
            np.add.at(totals, groups, weights)
            by_group = sums.reshape(self.width, *shape)
            by_group[np.arange(self.width), :, self.zeros] += totals - by_group.sum(
                axis=2
            )
        return sums.reshape(self.width, *shape).swapaxes(0, 1)
