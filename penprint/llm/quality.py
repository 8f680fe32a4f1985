"""A document quality classifier using histogram gradient-boosted trees on document-level text statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from penprint.llm.histogram_trees import BoostingSettings, FlatForest, fit_forest
from penprint.llm.ragged import (
    to_list_array,
    splitmix64,
    segment_ids,
    run_start_mask,
    segment_sums,
)
from penprint.llm.sampling import sample_labelled_texts
from penprint.llm.texts import Words, to_flat_bytes, map_text_blocks

MAX_TRAINING_DOCUMENTS = 50_000
# Character classes whose frequencies are used as features. A non-ASCII character is counted by its UTF-8 lead byte.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t",
    "line_break": b"\n",
    "sentence_end": b".!?",
    "pause": b",;:",
    "quote": b"\"'()-",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}


def _count_character_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, lengths = to_flat_bytes(texts)
    counts = np.bincount(
        segment_ids(lengths) * 256 + data, minlength=len(texts) * 256
    ).reshape(-1, 256)
    class_counts = {
        name: counts[:, list(members)].sum(axis=1)
        for name, members in CHARACTER_CLASSES.items()
    }
    return class_counts | {"any": lengths - counts[:, 0x80:0xC0].sum(axis=1)}


def _count_distinct_per_text(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count distinct hashes per text in a single sort by packing the text index into the high bits."""
    shift = n_texts.bit_length()
    keys = np.sort(text_ids.astype(np.uint64) << (64 - shift) | hashes >> shift)
    return np.bincount(text_ids[run_start_mask(keys)], minlength=n_texts)


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character class, word length and repetition features. A ratio with a zero denominator is 0."""
    class_counts = _count_character_classes(texts)
    words = Words(texts)
    n_characters = class_counts.pop("any")
    hashes = words.hashes()
    text_ids = segment_ids(words.counts)
    bigram_ends = np.flatnonzero(~run_start_mask(text_ids))
    bigrams = splitmix64(hashes[bigram_ends] + splitmix64(hashes[bigram_ends - 1]))
    totals = {
        "word_length": segment_sums(words.lengths, words.offsets),
        "short_words": segment_sums(
            (words.lengths >= 2) & (words.lengths <= 3), words.offsets
        ),
        "long_words": segment_sums(words.lengths >= 15, words.offsets),
        "repeated_words": words.counts
        - _count_distinct_per_text(hashes, text_ids, len(texts)),
        "repeated_pairs": np.maximum(words.counts - 1, 0)
        - _count_distinct_per_text(bigrams, text_ids[bigram_ends], len(texts)),
        "doubled_words": np.bincount(
            text_ids[bigram_ends],
            hashes[bigram_ends] == hashes[bigram_ends - 1],
            len(texts),
        ),
        "sentences": class_counts["sentence_end"],
        "lines": class_counts["line_break"],
    }
    return (
        {"n_characters": n_characters, "n_words": words.counts}
        | {
            f"{name}_share": count / np.maximum(n_characters, 1)
            for name, count in class_counts.items()
        }
        | {
            f"{name}_per_word": total / np.maximum(words.counts, 1)
            for name, total in totals.items()
        }
    )


def _build_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


@dataclass(frozen=True)
class QualityModel:
    forest: FlatForest

    def transform(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add the probability of good quality as ``output_col``, replacing any existing column of that name.

        Null text is scored as an empty string, and identical texts get the same score. Duplicate rows are preserved.
        """

        def score_texts(texts: pa.Array) -> list[np.ndarray]:
            return [self.forest.probabilities(_build_statistics_matrix(texts))]

        return map_text_blocks(docs, text_col, score_texts, f"{output_col} double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityModel:
    """Fit the classifier on at most ``max_documents`` (doc_id, text) rows that are labelled 0 or 1 in ``labels``.

    Features are computed on the executors; only the 21 feature values per sampled document are collected to the
    driver. If no document is labelled, the model scores every text as 0.5.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        matrix = _build_statistics_matrix(texts)
        return [to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))]

    sample = sample_labelled_texts(docs, labels, label_col, max_documents)
    features_df = map_text_blocks(
        sample, "text", extract_features, "statistics array<double>"
    )
    # Deduplicate so that a heavily repeated text neither overloads the driver nor dominates the fit.
    table = (
        features_df.select("statistics", "label")
        .distinct()
        .limit(max_documents)
        .toArrow()
    )
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1 if len(table) else 0)
    )
    targets = table["label"].to_numpy()
    order = np.lexsort((targets, *features.T))
    return QualityModel(fit_forest(features[order], targets[order], settings))
