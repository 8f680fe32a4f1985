"""A toxicity classifier: a subsequence string-kernel SVM with Nyström landmarks, trained on labelled sentences.

A sentence is scored by its most toxic word, so the kernel is evaluated once per distinct word in a block. A text's
score combines its maximum word score and its density of suspect words, with weights learned from the labels.
Punctuation inside words is stripped and spelled-out letters are joined; the kernel's gaps tolerate inserted letters
and digits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.llm.fitting import minimise, sigmoid
from penprint.llm.ragged import to_list_array, segment_sums
from penprint.llm.sampling import bounded_sample, sample_labelled_texts
from penprint.llm.string_kernel import KernelSVM
from penprint.llm.texts import temp_column_name, map_text_blocks
from penprint.llm.witnesses import (
    LabelledSentences,
    ToxicitySettings,
    WitnessTrainer,
    extract_normalised_words,
)
from penprint.runtime import staged, union_all

TOXIC_SCORE = 0.3
BLOCK_BYTES = 4 << 20
# Words above this margin are suspect. Their score rises linearly and saturates at SUSPECT_MARGIN + 1.
SUSPECT_MARGIN = -0.5
CALIBRATION_RIDGE = 0.02
# A sentence ends at a line break, at terminal punctuation, or at the last whitespace within 300 characters.
_SENTENCE_PATTERN = (
    r"\S[^\n]{0,300}?(?:[.!?](?=\s)|(?=\n)|\z)|\S[^\n]{0,300}(?=\s)|\S{1,300}"
)


def _compute_calibration_features(
    svm: KernelSVM | None, word_ids: np.ndarray, vocab: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's intercept, maximum word score and suspect word density, given ``extract_normalised_words`` output."""
    margins = svm.margins(vocab) if svm else np.full(len(vocab), -1.0)
    word_scores = np.clip(margins - SUSPECT_MARGIN, 0, 1).astype(np.float32)[word_ids]
    suspect_idx = np.flatnonzero(word_scores)
    text_ids = np.searchsorted(offsets, suspect_idx, "right") - 1
    n_words = np.diff(offsets)
    max_scores = np.zeros(len(n_words))
    np.maximum.at(max_scores, text_ids, word_scores[suspect_idx])
    density_pct = (
        100
        * np.bincount(text_ids, word_scores[suspect_idx], len(n_words))
        / (n_words + 100)
    )
    return np.column_stack(
        [np.ones(len(n_words)), max_scores, np.minimum(density_pct, 1.5)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic calibration weights that map a text's word margins to a probability."""

    svm: KernelSVM | None
    calibration: np.ndarray

    def _score(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            sigmoid(
                _compute_calibration_features(
                    self.svm, *extract_normalised_words(texts)
                )
                @ self.calibration
            )
        ]

    def transform(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add each text's toxicity probability as ``output_col``, replacing any existing column of that name.

        Null and empty texts score the same as texts with no suspect words. All rows are kept, including duplicates.
        """
        return map_text_blocks(
            docs, text_col, self._score, f"{output_col} double", BLOCK_BYTES
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXIC_SCORE, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        score_col = temp_column_name()
        return (
            self.transform(docs, text_col, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling weights by logistic regression with weak L2 regularisation."""

    def loss(weights: np.ndarray) -> float:
        margins = np.where(is_toxic, 1, -1) * (features @ weights)
        return (
            np.logaddexp(0, -margins).sum() + CALIBRATION_RIDGE / 2 * weights @ weights
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features @ weights)
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + CALIBRATION_RIDGE * np.eye(len(weights))
        return np.linalg.solve(
            hessian, features.T @ (is_toxic - probs) - CALIBRATION_RIDGE * weights
        )

    return minimise(loss, newton_step, features.shape[1])


def _sample_sentences(texts_df: DataFrame, max_per_class: int) -> pa.Table:
    """Collect up to ``max_per_class`` sentences per class, sampled by source text and labelled with that text's label."""
    class_sizes = dict(
        texts_df.groupBy("label").agg(F.sum(F.size("sentences"))).collect()
    )
    sentences_df = texts_df.select(
        "label", "text_key", F.posexplode("sentences").alias("position", "sentence")
    )
    strata = [
        (sentences_df.filter(F.col("label") == label), class_sizes.get(label, 0))
        for label in (0, 1)
    ]
    return union_all(
        bounded_sample(class_df, max_per_class, F.col("text_key"), n_rows)
        for class_df, n_rows in strata
    ).toArrow()


def _mine_hard_negatives(
    clean_df: DataFrame, svm: KernelSVM, limit: int
) -> dict[str, int]:
    """Return the ``limit`` highest-margin suspect words in the clean texts, with their document frequencies."""

    def find_suspect_words(texts: pa.Array) -> list[pa.Array]:
        word_ids, vocab, offsets = extract_normalised_words(texts)
        excess = svm.margins(vocab) - SUSPECT_MARGIN
        is_suspect = (excess > 0)[word_ids]
        suspect_words = pa.StructArray.from_arrays(
            [vocab, excess], ["word", "excess"]
        ).take(word_ids[is_suspect])
        return [to_list_array(suspect_words, segment_sums(is_suspect, offsets))]

    suspects_df = map_text_blocks(
        clean_df,
        "text",
        find_suspect_words,
        "found array<struct<word: string, excess: double>>",
        BLOCK_BYTES,
    )
    by_word = suspects_df.select(F.inline(F.array_distinct("found"))).groupBy("word")
    ranked_df = by_word.agg(F.count("*"), F.max("excess").alias("excess")).orderBy(
        F.desc(F.round("excess", 6)), "word"
    )
    return dict(ranked_df.limit(limit).drop("excess").collect())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the (doc_id, text) rows labelled 0 or 1 in ``labels``.

    A row may be one sentence or a whole document, whose sentences inherit its label. Duplicates count once. The SVM
    is fitted on the collected sentences, then refitted with hard negatives mined on the executors from all sampled
    clean texts. If a class is missing, all texts get the same score; with no labels at all, that score is 0.5.
    """
    sample_df = sample_labelled_texts(
        docs, labels, label_col, settings.max_texts, per_class=True
    )
    sentences_expr = F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0).alias(
        "sentences"
    )
    sample_df = sample_df.distinct().select(
        "label", F.xxhash64("text").alias("text_key"), sentences_expr
    )
    with staged(sample_df, "sentences") as texts_df:
        sentences = LabelledSentences(
            _sample_sentences(texts_df, settings.max_sentences)
        )
        trainer = WitnessTrainer(sentences, settings)
        if trainer.svm:
            clean_df = texts_df.filter("label = 0").select(
                F.array_join("sentences", " ").alias("text")
            )
            trainer.correct(
                _mine_hard_negatives(
                    clean_df, trainer.svm, settings.negatives_per_round
                )
            )
    text_offsets = sentences.offsets[np.append(sentences.opens_text, True)]
    features = _compute_calibration_features(
        trainer.svm, sentences.numbers, sentences.words, text_offsets
    )
    return ToxicityModel(
        trainer.svm,
        _fit_platt_scaling(features, sentences.is_toxic[sentences.opens_text]),
    )
