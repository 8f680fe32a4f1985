"""Language identification using unigram models over a fixed public subword vocabulary.

Each language has a probability for every piece, and a text's likelihood is the sum over all its segmentations. Pieces
never span words, so the sum factorises over words, and each distinct word in a block is scored only once. Words are
runs of ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from penprint.llm.piece_lattice import Lattice, PieceTrie
from penprint.llm.ragged import segment_sums
from penprint.llm.texts import (
    Words,
    ascii_except,
    iter_text_blocks,
    sanitize_text,
    map_text_blocks,
)
from penprint.runtime import collect_bounded, repartition_fixed, staged

PIECE_VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
MAX_LANGUAGES = 256
SEPARATORS = ascii_except(string.ascii_letters)
BLOCK_BYTES = 8 << 20
LATTICE_BYTES = 128 << 10
# Longer runs of characters are split into several words to bound the lattice size.
MAX_WORD_LENGTH = 512
PIECE_PRIOR = 0.01
# Probability that a word is a loanword. This smoothing keeps any single word from dominating the prediction.
LOANWORD_FRACTION = 0.01


def read_pieces(path: str) -> list[str]:
    """Read the pieces of a SentencePiece model, excluding control, unknown and byte pieces. Scores are ignored."""
    model = SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    return [
        model.id_to_piece(piece)
        for piece in range(len(model))
        if not any(check(piece) for check in special_checks)
    ]


def _split_words(texts: pa.Array) -> Words:
    words = Words(texts, SEPARATORS)
    if words.lengths.max(initial=0) <= MAX_WORD_LENGTH:
        return words
    long_word_pattern = re.compile(
        f"[^{re.escape(SEPARATORS.decode())}]{{{MAX_WORD_LENGTH}}}"
    )
    return Words(
        pa.array(
            [long_word_pattern.sub(r"\g<0> ", text) for text in texts.to_pylist()]
        ),
        SEPARATORS,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model. ``log_probs`` has one row per piece and one column per language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray

    @property
    def _memory_factor(self) -> int:
        return len(self.languages) // 16 + 1

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.empty((len(self.languages), len(words)))
        for batch in iter_text_blocks(words, LATTICE_BYTES // self._memory_factor):
            log_likelihoods = (
                Lattice(self.trie, words[batch]).log_likelihoods(self.log_probs).T
            )
            relative = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
            scores[:, batch] = np.log(
                (1 - LOANWORD_FRACTION) * relative
                + LOANWORD_FRACTION * relative.mean(axis=0)
            )
        return scores

    def _predict(self, texts: pa.Array) -> list[np.ndarray | pa.Array]:
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        words = _split_words(texts)
        word_ids, vocabulary = words.encoded()
        totals = np.array(
            [
                segment_sums(scores[word_ids], words.offsets, np.float64)
                for scores in self._word_scores(vocabulary)
            ]
        )
        totals += self.log_priors[:, None]
        posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(totals.argmax(axis=0))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0.0),
        ]

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, replacing any existing columns with those names.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties resolve to the first language in sorted order. All rows are kept, including duplicates.
        """
        block_bytes = BLOCK_BYTES // self._memory_factor
        return map_text_blocks(
            docs, text_col, self._predict, "lang_pred string, score double", block_bytes
        )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in pc.unique(batch["lang"]).to_pylist():
        yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(labelled_docs: DataFrame) -> DataFrame:
    """Return word counts as (lang, word, n). Counts are pre-aggregated within each block before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in _group_by_language(batch):
                for block in iter_text_blocks(rows["text"], BLOCK_BYTES):
                    words, counts = (
                        _split_words(rows["text"][block])
                        .strings()
                        .value_counts()
                        .flatten()
                    )
                    columns = [
                        pa.repeat(language, len(words)),
                        words.cast(pa.string()),
                        counts,
                    ]
                    yield pa.record_batch(columns, names=["lang", "word", "n"])

    partial_counts = labelled_docs.mapInArrow(
        count_partition, "lang string, word string, n bigint"
    )
    return (
        repartition_fixed(partial_counts, "lang", "word")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )


def _run_em_step(
    word_counts: DataFrame,
    trie: PieceTrie,
    languages: Sequence[str],
    log_probs: np.ndarray,
) -> np.ndarray:
    """Run one expectation-maximisation step. At most one value per piece and language is collected to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros_like(log_probs)
        for batch in batches:
            for language, rows in _group_by_language(batch):
                lang_idx = languages.index(language)
                counts = rows["n"].to_numpy()
                lang_log_probs = np.ascontiguousarray(log_probs[:, lang_idx])
                for block in iter_text_blocks(rows["word"], LATTICE_BYTES):
                    expected[:, lang_idx] += Lattice(
                        trie, rows["word"][block]
                    ).expected_counts(lang_log_probs, counts[block])
        nonzero_idx = np.flatnonzero(expected)
        yield pa.record_batch(
            [nonzero_idx, expected.flat[nonzero_idx]], names=["cell", "n"]
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell bigint, n double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full_like(log_probs, PIECE_PRIOR)
    counts.flat[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    return np.log(counts / counts.sum(axis=0))


def fit_language_model(
    docs: DataFrame,
    pieces: Sequence[str],
    n_rounds: int = 2,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities on all documents with a language label, without sampling.

    The texts are read once, and the ``n_rounds`` expectation-maximisation steps run over the distinct words.
    Duplicate rows are counted each time they occur. At most 256 languages are supported.
    """
    labelled_docs = docs.select(
        F.col(language_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull())
    doc_counts = dict(
        sorted(
            collect_bounded(
                labelled_docs.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    languages = tuple(doc_counts)
    trie = PieceTrie(pieces)
    # This uniform initialisation only mildly favours long pieces, so every segmentation contributes to the first step.
    log_probs = np.full((trie.n_pieces, len(languages)), -1.0)
    with staged(_count_words(labelled_docs), "word-counts") as word_counts:
        for _ in range(n_rounds):
            log_probs = _run_em_step(word_counts, trie, languages, log_probs)
    return LanguageModel(trie, languages, np.log(list(doc_counts.values())), log_probs)
