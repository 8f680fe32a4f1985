import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer

from penprint.errors import ConvergenceError, InputError, NotFittedError
from penprint.operators import lsa
from penprint.operators.featurizer import Featurizer, FittedFeaturizer
from penprint.operators.tfidf import TermSettings, Vocabulary
from penprint.queries import features
from penprint.runtime import create_local_df
from penprint.sources.tables import read_stop_words, read_texts
from tests import plain
from tests.support import read_stored_rows


def read_texts_by_id(data_dir, table_name="train_texts") -> dict:
    return {row["id"]: row["text"] for row in read_stored_rows(data_dir, table_name)}


@pytest.fixture(scope="module")
def exact(small):
    """Return the vocabulary, singular values and absolute first right singular vector of the training matrix."""
    texts = list(read_texts_by_id(small).values())
    vocabulary, matrix = plain.tfidf_matrix(texts, texts, 3, 10_000)
    eigenvalues, left_vectors = np.linalg.eigh(matrix @ matrix.T)
    return (
        vocabulary,
        np.sqrt(eigenvalues[::-1][:200]),
        np.abs(matrix.T @ left_vectors[:, -1]) / np.sqrt(eigenvalues[-1]),
    )


def assert_close_to_spectrum(actual: np.ndarray, singular_values: np.ndarray):
    np.testing.assert_allclose(actual[:10], singular_values[:10], rtol=0.01)
    np.testing.assert_allclose(actual, singular_values, rtol=0.1)
    assert (
        0.95 <= np.square(actual).sum() / np.square(singular_values).sum() <= 1 + 1e-9
    )
    assert (np.diff(actual) <= 1e-9).all()


def test_lsa_spectrum_approximates_exact_svd(spark, small, exact):
    rows = sorted(features.lsa_spectrum(spark, small).collect())
    actual = np.array([row.singular_value for row in rows])
    assert_close_to_spectrum(actual, exact[1])
    vocabulary = set(exact[0])
    n_nonzero_rows = sum(
        not vocabulary.isdisjoint(plain.terms(text, 3))
        for text in read_texts_by_id(small).values()
    )
    np.testing.assert_allclose(
        [row.cumulative_share for row in rows], np.cumsum(actual**2) / n_nonzero_rows
    )


def test_first_component_loadings_match_exact_svd(spark, small, exact):
    vocabulary, _, expected_loadings = exact
    rows = sorted(features.lsa_top_terms(spark, small).collect())
    assert [row[:2] for row in rows] == [
        (component, rank) for component in range(200) for rank in range(1, 16)
    ]
    assert all(row.loading > 0 for row in rows if row.term_rank == 1)
    for row in rows[:15]:
        assert row.loading == pytest.approx(
            expected_loadings[vocabulary.index(row.term)], abs=1e-3
        )


def test_saved_featurizer_produces_style_and_latent_features(spark, small, exact):
    rows = features.stats_lsa_features(spark, small).collect()
    texts = {
        "train": read_texts_by_id(small),
        "test": read_texts_by_id(small, "test_texts"),
    }
    stop_words = read_stop_words(spark, small)
    assert sorted(row[:3] for row in rows) == sorted(
        (split, id_, 210) for split in texts for id_ in texts[split]
    )
    matrix = np.array([row.features for row in rows])
    np.testing.assert_allclose(
        matrix[:, :10],
        [
            plain.compute_style_features(texts[row.split][row.id], stop_words)
            for row in rows
        ],
    )
    assert_close_to_spectrum(
        np.linalg.norm(matrix[[row.split == "train" for row in rows], 10:], axis=0),
        exact[1],
    )
    features_by_text = {}
    for row in rows:
        np.testing.assert_allclose(
            row.features,
            features_by_text.setdefault(texts[row.split][row.id], row.features),
            atol=1e-12,
        )


def test_low_rank_projection_is_exact_and_zero_padded(spark, awkward):
    train = read_texts_by_id(awkward)
    test = read_texts_by_id(awkward, "test_texts")
    _, matrix = plain.tfidf_matrix(
        list(train.values()), [*train.values(), *test.values()], 3, 10_000
    )
    projections = {
        (row.split, row.id): row.latent
        for row in features.lsa_projection(spark, awkward).collect()
    }
    latent = np.array(
        [
            *(projections["train", id_] for id_ in train),
            *(projections["test", id_] for id_ in test),
        ]
    )
    rank = np.linalg.matrix_rank(matrix[: len(train)])
    assert latent.shape == (len(matrix), 200)
    assert latent[:, rank - 1].any() and not latent[:, rank:].any()
    np.testing.assert_allclose(
        latent @ latent[: len(train)].T, matrix @ matrix[: len(train)].T, atol=1e-9
    )


def test_eigensolver_is_accurate_with_one_dominant_component():
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((300, 400)) / np.arange(1, 401) ** 0.5
    matrix[0] *= 1e5
    eigenvalues, _ = lsa._compute_top_eigenpairs(
        lambda block: matrix.T @ (matrix @ block), rng.standard_normal((400, 40)), 20
    )
    assert_close_to_spectrum(
        np.sqrt(eigenvalues), np.linalg.svd(matrix, compute_uv=False)[:20]
    )


def test_eigensolver_raises_when_not_converged(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((300, 400))
    monkeypatch.setattr(lsa, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        lsa._compute_top_eigenpairs(
            lambda block: matrix.T @ (matrix @ block),
            rng.standard_normal((400, 40)),
            20,
        )


def test_lsa_components_are_independent_of_task_count(spark, tiny, monkeypatch):
    passages_df = read_texts(spark, tiny)
    vocabulary = Vocabulary.fit(passages_df, TermSettings(1, 300))
    baseline = lsa.LatentSpace.fit(passages_df, vocabulary, 5)
    monkeypatch.setattr(lsa, "MAX_SLABS", 3)
    monkeypatch.setattr(lsa, "MIN_TASK_ROWS", 10)
    np.testing.assert_allclose(
        lsa.LatentSpace.fit(passages_df, vocabulary, 5).directions,
        baseline.directions,
        atol=1e-7,
    )


@pytest.mark.parametrize("n_components", [0, 3])
def test_featurizer_fits_saves_and_loads_on_corpus_without_tokens(
    spark, tmp_path, n_components
):
    passages_df = create_local_df(spark, [(1, "?"), (2, "")], "id bigint, text string")
    Featurizer(TermSettings(2, 10), ["a"], n_components).fit(passages_df).save(
        f"{tmp_path}/saved"
    )
    rows = FittedFeaturizer.load(f"{tmp_path}/saved").transform(passages_df).collect()
    assert [row.features.toArray()[:10].tolist() for row in sorted(rows)] == [
        list(plain.compute_style_features(text, [])) for text in ("?", "")
    ]
    assert not any(row.features.toArray()[10:].any() for row in rows)


def test_featurizer_works_as_pipeline_stage(spark):
    rows = [
        (id_, ["red rose", "blue sea"][id_ % 2], "xy"[id_ % 2]) for id_ in range(20)
    ]
    passages_df = create_local_df(spark, rows, "id bigint, text string, author string")
    stages = [
        StringIndexer(inputCol="author", outputCol="label"),
        Featurizer(TermSettings(2, 10), None),
        LogisticRegression(maxIter=3),
    ]
    assert (
        Pipeline(stages=stages)
        .fit(passages_df)
        .transform(passages_df)
        .filter("prediction != label")
        .isEmpty()
    )


def test_transform_and_load_raise_before_fit(spark, tmp_path):
    with pytest.raises(NotFittedError):
        Featurizer(TermSettings(1, 10), None).transform(spark.range(1))
    with pytest.raises(NotFittedError):
        FittedFeaturizer.load(str(tmp_path))


def test_rejects_vocabulary_too_large_to_broadcast():
    with pytest.raises(InputError):
        TermSettings(1, 10**9)
