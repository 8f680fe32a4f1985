from dataclasses import replace

import numpy as np
import pytest

from penprint.functions.packing import pack_rows
from penprint.models.columns import FeatureColumns
from penprint.operators import terms
from penprint.operators.splits import stratified_folds
from penprint.operators.tfidf import SharedVocabularyFitter, TermSettings, Vocabulary
from penprint.runtime import map_concurrently
from penprint.sources.tables import read_table


def spy_on_calls(monkeypatch, target, name: str) -> list:
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(name) or original(*args)
    )
    return calls


@pytest.mark.parametrize(("n_groups", "n_bins"), [(1, 5), (3, 5), (3, 32), (1, 300)])
def test_bundled_bin_histograms_match_naive_implementation(n_groups, n_bins):
    rng = np.random.default_rng(0)
    n_rows = 900
    n_features = 37
    points = rng.normal(size=(n_rows, n_features))
    columns = FeatureColumns.of(pack_rows(points))
    edges = columns.bin_edges(n_bins)
    row_indices = np.arange(0, n_rows, 2)
    weights = rng.normal(size=len(row_indices)) + 1j
    expected = np.zeros((n_groups, n_features, n_bins), complex)
    for row_index, weight in zip(row_indices, weights):
        expected[
            row_index % n_groups,
            np.arange(n_features),
            (points[row_index, :, None] > edges).sum(axis=1),
        ] += weight
    actual = columns.binned(edges).histograms(
        row_indices, row_indices % n_groups, weights, (n_groups, n_bins)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_shared_vocabulary_fitter_counts_terms_once(spark, tiny, monkeypatch):
    passages_df = read_table(spark, tiny, "train_texts")
    term_settings = [TermSettings(2, 200), TermSettings(3, 900)]
    expected = [
        Vocabulary.fit(passages_df, settings).entries.to_pylist()
        for settings in term_settings
    ]
    calls = spy_on_calls(monkeypatch, terms, "corpus_term_counts")
    fitter = SharedVocabularyFitter(*term_settings)
    assert (
        map_concurrently(
            spark,
            lambda settings: fitter(passages_df, settings).entries.to_pylist(),
            term_settings,
        )
        == expected
    )
    assert len(calls) == 1
