"""Latent semantic analysis: the leading right singular vectors of the uncentred TF-IDF matrix X.

Fitting uses a randomised block Krylov method (Musco and Musco, 2015). Each pass multiplies a thin block of vectors
by X'X: every task processes its own rows, and a shuffle sums the partial products in row chunks (slabs).
A few passes suffice, whereas a Lanczos solver would scan the data hundreds of times. Only matrices of vocabulary
size by component count are broadcast or collected.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.errors import ConvergenceError, InputError
from penprint.functions.packing import pack_rows
from penprint.operators.ranking import top_n_per_group
from penprint.operators.tfidf import Vocabulary
from penprint.runtime import cached, create_local_df

N_COMPONENTS = 200
OVERSAMPLING = 20
MAX_PASSES = 16
# Convergence thresholds for the relative residuals of the first component, the first ten, and all components.
RESIDUAL_TOLERANCES = ((1, 0.002), (10, 0.05), (None, 0.22))
MAX_BLOCK_CELLS = 12_000_000
MIN_TASK_ROWS = 12_000
MAX_TASK_ROWS = 1_000_000
ROWS_PER_TILE = 12
MAX_SLABS = 256
SLAB_SCHEMA = "number bigint, slab binary"
# Relative threshold below which squared norms are treated as rounding noise.
NOISE_FLOOR = 1e-13


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def _iter_dense_tiles(
    indices: pa.ListArray, values: pa.ListArray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split sparse rows into small dense tiles over their non-zero columns, yielding (rows, columns, tile)."""
    row_ids = np.repeat(np.arange(len(indices)), np.diff(indices.offsets.to_numpy()))
    tile_ids = row_ids // ROWS_PER_TILE
    # A single sort over the batch finds every tile's columns, and a single assignment fills all tiles.
    unique_keys, inverse = np.unique(
        tile_ids << 32 | indices.flatten().to_numpy(), return_inverse=True
    )
    tile_data = np.zeros((len(unique_keys), ROWS_PER_TILE))
    tile_data[inverse, row_ids % ROWS_PER_TILE] = values.flatten().to_numpy()
    row_starts = range(0, len(indices), ROWS_PER_TILE)
    bounds = np.searchsorted(unique_keys >> 32, np.arange(len(row_starts) + 1)).tolist()
    columns = unique_keys & 0xFFFFFFFF
    for row_start, start, end in zip(row_starts, bounds, bounds[1:]):
        n_rows = min(ROWS_PER_TILE, len(indices) - row_start)
        yield slice(row_start, row_start + n_rows), columns[start:end], tile_data[
            start:end, :n_rows
        ].T


def _project_rows(
    indices: pa.ListArray, values: pa.ListArray, directions: np.ndarray
) -> np.ndarray:
    latent = np.zeros((len(indices), directions.shape[1]))
    for rows, columns, tile in _iter_dense_tiles(indices, values):
        latent[rows] = tile @ directions[columns]
    return latent


def _slabs_to_batches(slabs: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for slab_id, slab in slabs.items():
        yield pa.record_batch({"number": [slab_id], "slab": [slab.tobytes()]})


def _sum_slabs(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum the slabs element-wise, grouped by ``number``."""
    sums = defaultdict(float)
    for batch in batches:
        for slab_id, slab in zip(batch["number"].to_pylist(), batch["slab"]):
            sums[slab_id] += np.frombuffer(slab.as_buffer())
    return sums


def _multiply_gram(rows: DataFrame, n_tasks: int, block: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix X'X by ``block`` in one pass over the rows of X."""
    broadcast_block = rows.sparkSession.sparkContext.broadcast(block)
    n_slabs = min(n_tasks, MAX_SLABS)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(broadcast_block.value.shape)
        for batch in batches:
            for _, columns, tile in _iter_dense_tiles(
                batch["indices"], batch["values"]
            ):
                product[columns] += tile.T @ (tile @ broadcast_block.value[columns])
        return _slabs_to_batches(dict(enumerate(np.array_split(product, n_slabs))))

    partials_df = rows.coalesce(n_tasks).mapInArrow(multiply_partition, SLAB_SCHEMA)
    repartitioned_df = partials_df.repartitionById(n_slabs, F.col("number").cast("int"))
    sums_df = repartitioned_df.mapInArrow(
        lambda batches: _slabs_to_batches(_sum_slabs(batches)), SLAB_SCHEMA
    )
    try:
        slabs = _sum_slabs(sums_df.toArrow().to_batches())
    finally:
        broadcast_block.destroy()
    return np.concatenate([slabs[slab_id] for slab_id in range(n_slabs)]).reshape(
        block.shape
    )


def _init_random_block(
    vocabulary: Vocabulary, block_size: int, seed: int
) -> np.ndarray:
    """Draw random vectors biased towards the high-weight columns of X, which dominate the leading components."""
    term_weights = (
        vocabulary.entries["doc_freq"].to_numpy()
        * vocabulary.entries["idf"].to_numpy() ** 2
    )
    # Cap the weights to keep the vectors linearly independent when a few terms dominate.
    max_weight = 10 * np.sort(term_weights)[-block_size:].min(initial=np.inf)
    noise = np.random.default_rng(seed).standard_normal((len(vocabulary), block_size))
    return noise * term_weights.clip(max=max_weight)[:, None] ** 2


def _task_count(spark: SparkSession, n_rows: int) -> int:
    """Use one task per core, since each returns a full block, unless tasks would be too small or too large."""
    return min(
        n_rows // MIN_TASK_ROWS + 2,
        max(spark.sparkContext.defaultParallelism, n_rows // MAX_TASK_ROWS),
    )


def _orthonormalise_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the part of ``block`` that is orthogonal to ``basis``.

    The first iteration only rescales weak directions, such as those dwarfed by a heavily duplicated passage.
    The second drops directions still below the noise floor, and the third removes rounding errors.
    """
    block = block / (np.linalg.norm(block) or 1)
    for threshold in (-np.inf, NOISE_FLOOR, NOISE_FLOOR):
        block = block - basis @ (basis.T @ block)
        eigenvalues, eigenvectors = np.linalg.eigh(block.T @ block)
        keep_mask = eigenvalues > threshold
        block = block @ (
            eigenvectors[:, keep_mask]
            / np.sqrt(eigenvalues[keep_mask].clip(min=NOISE_FLOOR))
        )
    return block


def _compute_top_eigenpairs(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    block: np.ndarray,
    n_components: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the largest non-zero eigenvalues of X'X and their eigenvectors, growing a Krylov subspace each pass."""
    basis, gram_products = block[:, :0], block[:, :0]
    eigenvalues = np.zeros(0)
    eigenvectors = np.zeros((0, 0))
    for _ in range(MAX_PASSES):
        new_basis = _orthonormalise_block(block, basis)
        if not new_basis.size:
            break
        block = gram_matmul(new_basis)
        basis = np.hstack([basis, new_basis])
        gram_products = np.hstack([gram_products, block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
        top_indices = np.flatnonzero(eigenvalues > NOISE_FLOOR * eigenvalues.sum())[
            ::-1
        ][:n_components]
        eigenvalues = eigenvalues[top_indices]
        eigenvectors = eigenvectors[:, top_indices]
        residuals = np.sqrt(
            np.abs(
                np.square(gram_products @ eigenvectors).sum(axis=0)
                / np.square(eigenvalues)
                - 1
            )
        )
        # With fewer components than requested, the subspace keeps growing until it spans the row space of X.
        if len(eigenvalues) == n_components and all(
            residuals[:k].max() < tol for k, tol in RESIDUAL_TOLERANCES
        ):
            break
    else:
        raise ConvergenceError(
            f"The latent components have not settled after {MAX_PASSES} passes."
        )
    return eigenvalues, basis @ eigenvectors


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """Fitted LSA directions, one column per component, by descending singular value and zero beyond the rank of X.

    Each direction's sign is chosen so that its largest absolute loading is positive. ``energy`` is the squared
    Frobenius norm of X, which equals its number of non-zero rows.
    """

    SCHEMA = "term string, loadings array<double>"

    directions: np.ndarray
    singular_values: np.ndarray
    energy: float

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        vocabulary: Vocabulary,
        n_components: int = N_COMPONENTS,
        seed: int = 42,
    ) -> "LatentSpace":
        n_terms = len(vocabulary)
        block_size = n_components + OVERSAMPLING
        if n_terms * block_size > MAX_BLOCK_CELLS:
            raise InputError(
                f"{n_terms:,} terms by {n_components} components exceed {MAX_BLOCK_CELLS:,} cells."
            )
        initial_block = _init_random_block(vocabulary, block_size, seed)
        unwrapped_df = vocabulary.transform(passages).select(
            F.unwrap_udt("tfidf").alias("parts")
        )
        with cached(unwrapped_df.select("parts.indices", "parts.values")) as rows:
            energy = rows.filter("size(indices) > 0").count()
            n_tasks = _task_count(passages.sparkSession, energy)
            eigenvalues, eigenvectors = _compute_top_eigenpairs(
                lambda block: _multiply_gram(rows, n_tasks, block),
                initial_block,
                n_components,
            )
        directions = np.zeros((n_terms, n_components))
        singular_values = np.zeros(n_components)
        if rank := len(eigenvalues):
            directions[:, :rank] = eigenvectors * np.sign(
                eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(rank)]
            )
            singular_values[:rank] = np.sqrt(eigenvalues)
        return cls(directions, singular_values, energy)

    @classmethod
    def from_loadings(
        cls, loadings: DataFrame, singular_values: Sequence[float], energy: float
    ) -> "LatentSpace":
        """Restore a latent space from its saved ``loadings``, which have one row per vocabulary term."""
        max_terms = MAX_BLOCK_CELLS // len(singular_values)
        term_loadings = (
            loadings.limit(max_terms + 1)
            .toArrow()
            .sort_by("term")["loadings"]
            .combine_chunks()
        )
        if len(term_loadings) > max_terms:
            raise InputError(f"The saved loadings exceed {MAX_BLOCK_CELLS:,} cells.")
        rank = np.count_nonzero(singular_values)
        directions = np.zeros((len(term_loadings), len(singular_values)))
        directions[:, :rank] = (
            term_loadings.flatten().to_numpy().reshape(len(term_loadings), rank)
        )
        return cls(directions, np.array(singular_values), energy)

    @property
    def rank(self) -> int:
        return int(np.count_nonzero(self.singular_values))

    def transform(self, tfidf_df: DataFrame) -> DataFrame:
        """Add ``latent``, the projection of the ``tfidf`` vector onto every direction."""
        broadcast_directions = tfidf_df.sparkSession.sparkContext.broadcast(
            self.directions
        )

        @F.arrow_udf("array<double>")
        def project(indices: pa.Array, values: pa.Array) -> pa.Array:
            return _to_list_array(
                _project_rows(indices, values, broadcast_directions.value)
            )

        unwrapped_df = tfidf_df.withColumn("latent", F.unwrap_udt("tfidf"))
        return unwrapped_df.withColumn(
            "latent", project("latent.indices", "latent.values")
        )

    def transform_packed(
        self, tfidf_df: DataFrame, prefix_col: Column, output: str
    ) -> DataFrame:
        """Add a packed binary column holding the fixed-length array ``prefix_col`` followed by the latent features."""
        broadcast_directions = tfidf_df.sparkSession.sparkContext.broadcast(
            self.directions
        )

        @F.arrow_udf("binary")
        def project(prefix: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
            prefix_matrix = prefix.flatten().to_numpy().reshape(len(prefix), -1)
            return pack_rows(
                np.hstack(
                    [
                        prefix_matrix,
                        _project_rows(indices, values, broadcast_directions.value),
                    ]
                )
            )

        unwrapped_df = tfidf_df.withColumns(
            {"_leading": prefix_col, "_parts": F.unwrap_udt("tfidf")}
        )
        packed_col = project("_leading", "_parts.indices", "_parts.values")
        return unwrapped_df.withColumn(output, packed_col).drop("_leading", "_parts")

    def spectrum(self, spark: SparkSession) -> DataFrame:
        """Return each component's singular value and the cumulative fraction of ``energy`` explained."""
        cumulative_energy = np.cumsum(np.square(self.singular_values))
        explained_ratios = (
            (cumulative_energy / self.energy).tolist()
            if self.energy
            else [None] * len(cumulative_energy)
        )
        rows = zip(
            range(len(cumulative_energy)),
            self.singular_values.tolist(),
            explained_ratios,
        )
        return create_local_df(
            spark, rows, "component int, singular_value double, cumulative_share double"
        )

    def loadings(self, spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
        """Return one row per ``term``, with its ``loadings`` on the first ``rank`` components."""
        loadings = _to_list_array(self.directions[:, : self.rank])
        table = pa.table({"term": vocabulary.entries["term"], "loadings": loadings})
        return spark.createDataFrame(table, self.SCHEMA)


def top_terms_by_loading(loadings: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` terms of each component by absolute loading."""
    exploded_df = loadings.selectExpr(
        "term", "posexplode(loadings) as (component, loading)"
    )
    ranked_df = top_n_per_group(
        exploded_df, ["component"], [F.abs("loading").desc(), "term"], n, "term_rank"
    )
    return ranked_df.select("component", "term_rank", "term", "loading")
