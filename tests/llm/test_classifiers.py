"""Tests for the quality and toxicity classifiers."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from penprint.llm import queries, string_kernel
from penprint.llm.fitting import sigmoid
from penprint.llm.histogram_trees import BoostingSettings, fit_forest
from penprint.llm.quality import compute_document_statistics, fit_quality_model
from penprint.llm.toxicity import fit_toxicity_model
from penprint.llm.witnesses import LabelledSentences, ToxicitySettings, WitnessTrainer
from penprint.runtime import create_local_df
from tests.llm.support import make_documents, is_held_out, make_edge_case_documents
from tests.support import read_stored_rows

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).uniform(-1, 1, (1500, 3))
    labels = (samples[:, 0] * samples[:, 1] > 0).astype(int)
    forest = fit_forest(
        samples[:1000], labels[:1000], BoostingSettings(n_trees=40, feature_share=1)
    )
    assert np.mean((forest.probabilities(samples[1000:]) > 0.5) == labels[1000:]) > 0.95

    margin = forest.base
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert forest.probabilities(samples[:1]) == pytest.approx([sigmoid(margin)])


def test_document_statistics_for_empty_and_short_text():
    statistics = compute_document_statistics(pa.array(["", "Go go go |\né."]))
    assert all(values[0] == 0 for values in statistics.values())
    expected = {
        "n_characters": 13,
        "n_words": 5,
        "upper_share": 1 / 13,
        "bar_share": 1 / 13,
        "non_ascii_share": 1 / 13,
        "repeated_words_per_word": 2 / 5,
        "repeated_pairs_per_word": 1 / 5,
        "doubled_words_per_word": 2 / 5,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)


def test_string_kernel_matches_brute_force_subsequence_count():
    def inner_product(left: str, right: str) -> float:
        total = 0.0
        for left_indices in combinations(range(len(left)), string_kernel.ORDER):
            for right_indices in combinations(range(len(right)), string_kernel.ORDER):
                gaps = [
                    indices[-1] - indices[0] + 1 - string_kernel.ORDER
                    for indices in (left_indices, right_indices)
                ]
                if max(gaps) <= string_kernel.MAX_SKIPPED and [
                    left[i] for i in left_indices
                ] == [right[i] for i in right_indices]:
                    total += string_kernel.DECAY ** sum(gaps)
        return total

    words = ["a", "cat", "cart", "banana", "bandana", "über"]
    gram_matrix = np.array(
        [
            [inner_product(f" {left} ", f" {right} ") for right in words]
            for left in words
        ]
    )
    expected = (
        gram_matrix / np.sqrt(np.outer(gram_matrix.diagonal(), gram_matrix.diagonal()))
    ) ** string_kernel.DEGREE
    np.testing.assert_allclose(
        string_kernel.Landmarks(pa.array(words)).kernel(pa.array(words)), expected
    )


def test_benign_words_in_near_duplicate_toxic_texts_are_not_flagged():
    # The sentences and the insult are synthetic test data.
    texts = [(1, ["lovely marigolds.", f"you nitwit a{n}"]) for n in range(80)]
    texts += [(0, [f"you walk b{n}"]) for n in range(80)]
    rows = [
        (label, key, *sentence)
        for key, (label, sentences) in enumerate(texts)
        for sentence in enumerate(sentences)
    ]
    table = pa.table(
        list(zip(*rows)), names=["label", "text_key", "position", "sentence"]
    )
    margins = WitnessTrainer(LabelledSentences(table), ToxicitySettings()).svm.margins(
        pa.array(["nitwit", "marigolds"])
    )
    assert margins[0] > 0.5 > -0.5 > margins[1]


def test_detects_insults_when_obfuscated_or_in_long_text(spark):
    # The sentences and insults are synthetic test data.
    rng = random.Random(0)
    insults = ["nitwit", "dunderhead", "numbskull"]
    benign_words = "you are a the garden river window quietly walks reads morning letter with under head number".split()
    texts = [
        " ".join(rng.sample(benign_words, 6) + rng.sample(insults, n % 2)) + "."
        for n in range(300)
    ]
    labels_df = create_local_df(
        spark, [(n, 1, n % 2) for n in range(300)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(make_documents(spark, texts), labels_df)
    long_text = "river " * 50_000
    toxic_texts = [
        "NITWIT!",
        "you n i t w i t",
        "d.u.n.d.e.r.h.e.a.d",
        "a numbxskull",
        "nittwit",
        f"{long_text} nitwit",
    ]
    clean_texts = [
        "the garden under a window",
        "a number with a head",
        long_text,
        "unheard words",
        "",
        None,
    ]
    assert sorted(
        model.drop_toxic(make_documents(spark, clean_texts + toxic_texts)).collect()
    ) == list(enumerate(clean_texts))


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.7), (queries.toxicity_scores, "toxic", 0.3)],
)
def test_per_class_recall_on_held_out_documents(spark, small, query, label, threshold):
    rows_by_id = {row.doc_id: row for row in query(spark, small).collect()}
    assert rows_by_id.keys() == {
        row["doc_id"] for row in read_stored_rows(small, "documents")
    }
    for doc_id, row in rows_by_id.items():
        assert (
            0 <= row.score <= 1
            and row.predicted == (row.score >= threshold)
            and row.held_out == is_held_out(doc_id)
        )
    held_out = [
        row for row in read_stored_rows(small, "labels") if is_held_out(row["doc_id"])
    ]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[row["doc_id"]].predicted == value
                    for row in held_out
                    if row[label] == value
                ]
            )
            >= 0.85
        )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
@pytest.mark.parametrize(
    "marks",
    [[], [1, 1], [0, 1, None, 0, 1, 0, 1, 1, 0]],
    ids=["none", "one class", "both"],
)
def test_handles_edge_case_rows_missing_labels_and_empty_input(spark, fit, marks):
    docs_df = make_edge_case_documents(spark, "score")
    model = fit(
        docs_df,
        create_local_df(
            spark,
            [(doc_id, label, label) for doc_id, label in enumerate(marks)],
            LABEL_SCHEMA,
        ),
    )
    rows = model.transform(docs_df).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == docs_df.count()
    assert all(
        0 <= row.score == scores[row.text] <= 1 and row["a.b"] == 7 for row in rows
    )
    assert scores[None] == scores[""] and (marks or set(scores.values()) == {0.5})
    assert model.transform(docs_df.limit(0)).isEmpty()
