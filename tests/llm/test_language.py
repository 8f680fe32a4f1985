import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from penprint.llm import queries
from penprint.llm.language import fit_language_model
from penprint.llm.piece_lattice import Lattice, PieceTrie
from penprint.runtime import create_local_df
from tests.llm.support import make_documents, is_held_out, make_edge_case_documents
from tests.support import read_stored_rows

PIECES = ["▁", "a", "b", "é", "▁a", "ab", "ba", "▁abab", "bé"]


def segmentations(text: str) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in segmentations(text[len(piece) :])
    ]


def test_forward_backward_matches_brute_force_segmentation():
    words = ["a", "ababab", "babé", "éé"]
    trie = PieceTrie(PIECES)
    log_probs = -np.random.default_rng(0).uniform(1, 5, (trie.n_pieces, 2))
    lattice = Lattice(trie, pa.array(words))
    counts = np.zeros(trie.n_pieces)
    for word, frequency, actual in zip(
        words, [1, 2, 3, 4], lattice.log_likelihoods(log_probs)
    ):
        paths = segmentations("▁" + word)
        probs = np.exp([log_probs[path].sum(axis=0) for path in paths])
        assert actual == pytest.approx(np.log(probs.sum(axis=0)))
        for path, posterior in zip(paths, probs[:, 0] / probs[:, 0].sum()):
            np.add.at(counts, path, frequency * posterior)
    np.testing.assert_allclose(
        lattice.expected_counts(log_probs[:, 0], np.arange(1, 5)), counts, atol=1e-12
    )


def test_log_likelihood_includes_every_character_of_long_unknown_word():
    trie, length = PieceTrie(PIECES), 1541
    actual = Lattice(trie, pa.array(["漢" * length])).log_likelihoods(
        np.full((trie.n_pieces, 1), -20.0)
    )
    assert math.isclose(actual.item(), -20 * (length + 1))


def test_language_accuracy_on_held_out_documents(spark, small):
    languages = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(small, "documents")
    }
    rows = queries.predicted_languages(spark, small).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    train_rows = [
        ("same words", "aa"),
        ("same words", "ab"),
        ("漢字 漢", "zh"),
        (None, "zh"),
        ("é", None),
    ]
    train_df = create_local_df(spark, train_rows, "text string, lang string")
    docs_df = make_edge_case_documents(spark, "score")
    model = fit_language_model(train_df, PIECES)
    assert (
        model.transform(make_documents(spark, ["words" * 1000 + "漢" * 50_000]))
        .first()
        .lang_pred
        == "zh"
    )
    rows = model.transform(docs_df).collect()
    predictions = {row.text: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == docs_df.count() and {
        predictions[text] for text in (None, "", " \t\n", "12 34")
    } == {("und", 0)}
    assert (
        predictions["same words"] == ("aa", pytest.approx(0.5, abs=0.01))
        and predictions["ÄÖ ß 漢字 🙂"][0] == "zh"
    )
    untrained_model = fit_language_model(train_df.filter(F.lit(False)), PIECES)
    assert {row.lang_pred for row in untrained_model.transform(docs_df).collect()} == {
        "und"
    }
    assert untrained_model.transform(docs_df.limit(0)).isEmpty()
