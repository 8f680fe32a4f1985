from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from penprint.operators.splits import stratified_folds
from penprint.queries import features, streams, training
from penprint.runtime import create_local_df
from tests.plain import log_loss, class_prior_log_loss
from tests.support import read_authors_by_id, read_stored_rows


def make_blobs(spark, labels, seed=0, spread=1.0):
    """Return a DataFrame of ``label`` and ``features`` with one Gaussian cluster per class."""
    points = (
        np.random.default_rng(seed).normal(0, spread, (len(labels), 2))
        + np.array(labels)[:, None]
    )
    df = create_local_df(
        spark, zip(labels, points.tolist()), "label int, features array<double>"
    )
    return df.withColumn("features", array_to_vector("features"))


@pytest.fixture(scope="module")
def authors(small) -> dict:
    return read_authors_by_id(small)


@pytest.mark.parametrize(
    ("query", "gain"),
    [
        (training.linear_oof, 0.3),
        (training.linear_oof_within_folds, 0.3),
        (training.boosted_style_oof, 0.05),
    ],
)
def test_out_of_fold_probabilities_beat_class_prior_baseline(
    spark, small, authors, query, gain
):
    probs, folds = defaultdict(dict), {}
    for row in query(spark, small).collect():
        probs[row.id][row.candidate], folds[row.id] = row.probability, row.fold
    assert probs.keys() == authors.keys() and set(folds.values()) == set(range(5))
    assert all(
        len(class_probs) == 3 and sum(class_probs.values()) == pytest.approx(1)
        for class_probs in probs.values()
    )
    assert log_loss([probs[id_][author] for id_, author in authors.items()]) < (
        1 - gain
    ) * class_prior_log_loss(authors.values())


def test_classifies_language_of_long_documents(spark, tiny):
    languages = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(tiny, "documents")
    }
    rows = sorted(
        training.document_language_oof(spark, tiny).collect(),
        key=lambda row: row.probability,
    )
    assert len(rows) == len(languages) * len(set(languages.values()))
    predicted = {row.doc_id: row.candidate for row in rows}
    assert (
        np.mean([predicted[id_] == language for id_, language in languages.items()])
        >= 0.9
    )


def test_early_stopping_ends_50_rounds_after_best_round(spark, small, authors):
    rows = sorted(training.early_stopping_fit(spark, small).collect())
    (best,) = [row for row in rows if row.is_best]
    assert [row.boost_round for row in rows] == list(
        range(best.boost_round + 51)
    ) and len(rows) < best.max_rounds
    assert (
        best.val_loss
        == min(row.val_loss for row in rows)
        < 0.95 * class_prior_log_loss(authors.values())
    )


def test_batch_and_streaming_scores_match_and_follow_class_priors(
    spark, small, authors
):
    rows = training.saved_model_scoring(spark, small).collect()
    class_counts = Counter(authors.values())
    classes = sorted(class_counts)
    assert sorted(row.id for row in rows) == sorted(
        row["id"] for row in read_stored_rows(small, "test_texts")
    )
    assert all(row.predicted == classes[np.argmax(row.probabilities)] for row in rows)
    mean_probs = np.mean([row.probabilities for row in rows], axis=0)
    np.testing.assert_allclose(
        mean_probs,
        [class_counts[author] / class_counts.total() for author in classes],
        atol=0.05,
    )
    streaming_probs = {
        (row.id, row.candidate): row.probability
        for row in streams.stream_text_scoring(spark, small).collect()
    }
    assert streaming_probs == pytest.approx(
        {
            (row.id, author): p
            for row in rows
            for author, p in zip(classes, row.probabilities)
        },
        abs=1e-6,
    )
