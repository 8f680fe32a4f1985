"""Train the string-kernel SVM on labelled sentences, each represented by its highest-scoring word.

That word is the sentence's witness, as in a multiple-instance SVM (Andrews et al., 2002).
"""

import re
import string
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from penprint.llm.ragged import lengths_to_offsets, run_start_mask, segment_sums
from penprint.llm.string_kernel import KernelSVM, Landmarks, fit_svm
from penprint.llm.texts import Words, from_flat_bytes, dictionary_encode, to_flat_bytes

# Longer runs of non-whitespace characters are split into several words to bound the time and memory per word.
_LONG_RUN_PATTERN = r"\S{48}"
_SPELLED_OUT_PATTERN = r"(?:^|\s)(?:[A-Za-z]\s+){3,}[A-Za-z](?:\s|$)"
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))
_STEM_LENGTHS = (5, 7, 9)
_MIN_ODDS_RATIO = 4.0
_STRONG_EVIDENCE_THRESHOLD = 7.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. For each class, up to ``max_texts`` texts are read and ``max_sentences`` sentences collected.

    Each round adds up to ``negatives_per_round`` negative words; the hardest ``landmarks_per_round`` become landmarks.
    """

    max_texts: int = 20_000
    max_sentences: int = 60_000
    n_rounds: int = 2
    max_positives: int = 4_000
    positive_landmarks: int = 192
    n_disguised: int = 32
    negatives_per_round: int = 2_000
    landmarks_per_round: int = 48
    cost: float = 2.0


def _normalise_spacing(text: str) -> str:
    joined = re.sub(
        _SPELLED_OUT_PATTERN,
        lambda match: f" {''.join(match[0].split())} ",
        text,
        flags=re.ASCII,
    )
    return re.sub(_LONG_RUN_PATTERN, r"\g<0> ", joined, flags=re.ASCII)


def extract_normalised_words(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Tokenise the texts and return the word ids, the vocabulary and the offset of each text's first word.

    Words are lowercased and stripped of ASCII punctuation, and spelled-out letters ("w o r d") are joined.
    """
    data, lengths = to_flat_bytes(texts)
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    stripped = from_flat_bytes(
        data[~is_punctuation],
        lengths - segment_sums(is_punctuation, lengths_to_offsets(lengths)),
    )
    needs_respacing = pc.match_substring_regex(
        stripped, f"{_SPELLED_OUT_PATTERN}|{_LONG_RUN_PATTERN}"
    )
    respaced = pa.array(
        map(_normalise_spacing, stripped.filter(needs_respacing).to_pylist()),
        pa.large_string(),
    )
    words = Words(pc.replace_with_mask(stripped, needs_respacing, respaced))
    word_ids, vocab = words.encoded()
    lowercase_ids, vocab = dictionary_encode(pc.utf8_lower(vocab))
    return lowercase_ids[word_ids], vocab, words.offsets


class LabelledSentences:
    """Labelled sentences encoded as word ids and sorted by label and source text.

    Duplicate sentences count once; otherwise, near-duplicates of one toxic text would make all its words look toxic.
    """

    def __init__(self, table: pa.Table):
        table = table.sort_by(
            [(name, "ascending") for name in ("label", "text_key", "position")]
        ).combine_chunks()
        self.numbers, self.words, self.offsets = extract_normalised_words(
            table["sentence"].combine_chunks()
        )
        self.is_toxic = table["label"].to_numpy() == 1
        self.opens_text = run_start_mask(table["text_key"].to_numpy()) | run_start_mask(
            self.is_toxic
        )
        sentence_ids, _ = dictionary_encode(table["sentence"].combine_chunks())
        self._is_new = np.zeros(len(table), bool)
        self._is_new[
            np.unique(2 * sentence_ids + self.is_toxic, return_index=True)[1]
        ] = True

    def witness_counts(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count, for each word, the toxic sentences and the clean sentences in which it has the highest score."""
        order = np.argsort(scores, kind="stable")
        non_empty_idx = np.flatnonzero(np.diff(self.offsets))
        max_ranks = np.maximum.reduceat(
            np.argsort(order)[self.numbers], self.offsets[non_empty_idx]
        )
        witnesses = order[max_ranks][self._is_new[non_empty_idx]]
        is_toxic = self.is_toxic[non_empty_idx][self._is_new[non_empty_idx]]
        return tuple(
            np.bincount(witnesses[mask], minlength=len(scores))
            for mask in (is_toxic, ~is_toxic)
        )

    def leading(
        self, counts: np.ndarray, scores: np.ndarray, limit: int
    ) -> dict[str, int]:
        """Return the ``limit`` highest-scoring words with a non-zero count, mapped to their counts."""
        nonzero_ids = np.flatnonzero(counts)
        top_ids = nonzero_ids[np.argsort(-scores[nonzero_ids], kind="stable")[:limit]]
        return dict(zip(self.words.take(top_ids).to_pylist(), counts[top_ids].tolist()))

    def _stem_evidence(
        self, toxic_word_ids: np.ndarray, clean_word_ids: np.ndarray
    ) -> np.ndarray:
        """Return each word's log-likelihood ratio that one of its stems is several times as likely in toxic texts."""
        null_rate = 1 / (
            1 + len(clean_word_ids) / (_MIN_ODDS_RATIO * len(toxic_word_ids))
        )
        evidence = np.zeros(len(self.words))
        for length in _STEM_LENGTHS:
            stem_ids, _ = dictionary_encode(
                pc.utf8_slice_codeunits(self.words, 0, length)
            )
            n_toxic, n_clean = (
                np.bincount(stem_ids[ids], minlength=len(stem_ids))
                for ids in (toxic_word_ids, clean_word_ids)
            )
            toxic_rate = np.clip(
                n_toxic / np.maximum(n_toxic + n_clean, 1), null_rate, 1 - 1e-12
            )
            log_ratio = n_toxic * np.log(toxic_rate / null_rate) + n_clean * np.log(
                (1 - toxic_rate) / (1 - null_rate)
            )
            evidence = np.maximum(evidence, log_ratio[stem_ids])
        return evidence

    def first_suspects(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's evidence score and a mask of the words eligible as witnesses before the first SVM fit.

        Most sentences in a toxic text are harmless, so the labels alone cannot identify witnesses. Toxic texts with
        no suspect word are rescored separately in a second pass, which finds insults in underrepresented languages.
        """
        n_words = np.diff(self.offsets)
        word_text_ids = np.repeat(np.cumsum(self.opens_text) - 1, n_words)
        pair_keys = np.sort(
            (word_text_ids * len(self.words) + self.numbers)[
                np.repeat(self._is_new, n_words)
            ]
        )
        text_ids, word_ids = np.divmod(
            pair_keys[run_start_mask(pair_keys)], len(self.words)
        )
        in_toxic_text = self.is_toxic[self.opens_text][text_ids]
        evidence = self._stem_evidence(
            word_ids[in_toxic_text], word_ids[~in_toxic_text]
        )
        threshold = min(_STRONG_EVIDENCE_THRESHOLD, evidence.max() / 3)
        needs_rescoring = in_toxic_text & ~np.isin(
            text_ids, word_text_ids[evidence[self.numbers] > threshold]
        )
        if needs_rescoring.any():
            rescored = self._stem_evidence(
                word_ids[needs_rescoring], word_ids[~in_toxic_text]
            )
            evidence = np.where(
                rescored > _STRONG_EVIDENCE_THRESHOLD,
                np.maximum(evidence, rescored),
                evidence,
            )
        return evidence, evidence > threshold


def _augment_with_insertions(word_counts: dict[str, int]) -> dict[str, float]:
    """Generate one variant per interior position of each word by inserting a NUL, splitting the word's count evenly."""
    return {
        f"{word[:i]}\0{word[i:]}": n / (len(word) - 1)
        for word, n in word_counts.items()
        for i in range(1, len(word))
    }


class WitnessTrainer:
    """Alternates between selecting each sentence's witness and fitting the SVM to the witnesses.

    ``svm`` remains None if no suspect words are found in the sentences.
    """

    def __init__(self, sentences: LabelledSentences, settings: ToxicitySettings):
        self.svm: KernelSVM | None = None
        self._settings = settings
        self._positives = {}
        self._negatives = {}
        self._negative_landmarks = []
        n_words = np.diff(sentences.offsets)
        if (
            not n_words[sentences.is_toxic].any()
            or not n_words[~sentences.is_toxic].any()
        ):
            return
        scores, is_suspect = sentences.first_suspects()
        for _ in range(settings.n_rounds if is_suspect.any() else 0):
            if self.svm:
                scores = self.svm.margins(sentences.words)
                is_suspect |= scores > 0
            toxic_counts, clean_counts = sentences.witness_counts(scores)
            self._positives = sentences.leading(
                toxic_counts * is_suspect, toxic_counts, settings.max_positives
            )
            self.correct(
                sentences.leading(clean_counts, scores, settings.negatives_per_round)
            )

    def correct(self, hard_negatives: dict[str, int]) -> None:
        """Refit the SVM with additional negative words and their counts, which must be ordered hardest first."""
        settings = self._settings
        positives = self._positives
        self._negatives |= hard_negatives
        landmark_candidates = (
            word for word in hard_negatives if word not in self._negative_landmarks
        )
        self._negative_landmarks += list(
            islice(landmark_candidates, settings.landmarks_per_round)
        )
        landmarks = dict.fromkeys(
            [*islice(positives, settings.positive_landmarks), *self._negative_landmarks]
        )

        augmented_positives = positives | _augment_with_insertions(
            dict(islice(positives.items(), settings.n_disguised))
        )
        labels = np.repeat(
            [1.0, -1.0], [len(augmented_positives), len(self._negatives)]
        )
        costs = settings.cost * np.array(
            [*augmented_positives.values(), *self._negatives.values()]
        )
        self.svm = fit_svm(
            Landmarks(pa.array(list(landmarks))),
            pa.array([*augmented_positives, *self._negatives]),
            labels,
            costs,
        )
