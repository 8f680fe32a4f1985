import pickle

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from penprint.models.columns import FeatureColumns


def test_wide_sparse_features_stay_compact_and_match_dense_histograms(spark):
    rng = np.random.default_rng(0)
    n_rows = 400
    n_features = 5010
    samples = rng.normal(size=(n_rows, n_features))
    samples[:, 5:] *= rng.random((n_rows, n_features - 5)) < 0.005
    vectors = [
        (Vectors.sparse(n_features, np.flatnonzero(sample), sample[sample != 0]),)
        for sample in samples
    ]
    table = (
        spark.createDataFrame(vectors, ["features"])
        .select(F.unwrap_udt("features"))
        .toArrow()
    )
    columns = FeatureColumns.of(table[0].combine_chunks())
    edges = columns.bin_edges(4)
    binned = columns.binned(edges)
    assert len(pickle.dumps(binned)) < n_rows * n_features / 10

    row_indices = np.arange(0, n_rows, 3)
    expected = np.zeros((2, n_features, 4), complex)
    weights = rng.normal(size=len(row_indices)) + 1j
    for row_index, weight in zip(row_indices, weights):
        expected[
            row_index % 2,
            np.arange(n_features),
            (samples[row_index, :, None] > edges).sum(axis=1),
        ] += weight
    np.testing.assert_allclose(
        binned.histograms(row_indices, row_indices % 2, weights, (2, 4)),
        expected,
        atol=1e-12,
    )
