"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a small landmark set, and a kernel SVM."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from penprint.llm.fitting import minimise
from penprint.llm.ragged import segment_ids, concat_ranges, run_start_mask
from penprint.llm.texts import to_code_points, iter_text_blocks

ORDER = 3
MAX_SKIPPED = 2
DECAY = 0.7
DEGREE = 3
_BATCH_BYTES = 16 << 10
_WORD_BOUNDARY = ord(" ")
# Subsequences are packed at 16 bits per character, leaving 14 bits for the word index and 2 for the gap count.
_CHARACTER_BITS = 16


def _subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised feature vectors as sparse (subsequence, word index, weight) entries, sorted by subsequence.

    Each word is padded with a boundary marker at both ends. Every occurrence of an ``ORDER``-character subsequence
    that skips at most ``MAX_SKIPPED`` characters contributes ``DECAY`` raised to the number of skipped characters.
    """
    characters, lengths = to_code_points(words)
    padded = np.full(len(characters) + 2 * len(words), _WORD_BOUNDARY, np.uint64)
    padded[np.arange(len(characters)) + 2 * segment_ids(lengths) + 1] = characters % (
        1 << _CHARACTER_BITS
    )
    word_ids = segment_ids(lengths + 2)
    n_remaining = (lengths + 2)[word_ids] - concat_ranges(0, lengths + 2)
    entries = []
    for offsets in combinations(range(1, ORDER + MAX_SKIPPED), ORDER - 1):
        starts = np.flatnonzero(n_remaining > offsets[-1])
        subsequences = padded[starts]
        for offset in offsets:
            subsequences = subsequences << _CHARACTER_BITS | padded[starts + offset]
        entries.append(
            subsequences << 16
            | (word_ids[starts] << 2 | offsets[-1] + 1 - ORDER).astype(np.uint64)
        )
    entries = np.sort(np.concatenate(entries))
    is_run_start = run_start_mask(entries >> 2)
    weights = np.bincount(
        np.cumsum(is_run_start) - 1,
        (DECAY ** np.arange(4))[(entries & 3).astype(np.int64)],
    )
    subsequences = entries[is_run_start] >> 16
    word_ids = (entries[is_run_start] & 0xFFFF).astype(np.int64) >> 2
    return (
        subsequences,
        word_ids,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """The reference words that the kernel is evaluated against, indexed by subsequence."""

    def __init__(self, words: pa.Array):
        self.words = words
        batches = [
            (batch.start, *_subsequences(words[batch]))
            for batch in iter_text_blocks(words, _BATCH_BYTES)
        ]
        parts = [
            (subsequences, word_ids + start, weights)
            for start, subsequences, word_ids, weights in batches
        ]
        subsequences, word_ids, weights = map(np.concatenate, zip(*parts))
        order = np.argsort(subsequences)
        self._subsequences = subsequences[order]
        self._owners = word_ids[order]
        self._weights = weights[order]

    def kernel_batches(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in batches of rows.

        The kernel is cosine similarity raised to the power ``DEGREE``, which suppresses the scores of unrelated words.
        """
        for batch in iter_text_blocks(words, _BATCH_BYTES):
            subsequences, word_ids, weights = _subsequences(words[batch])
            match_starts = np.searchsorted(subsequences, self._subsequences)
            n_matches = (
                np.searchsorted(subsequences, self._subsequences, "right")
                - match_starts
            )
            matches = concat_ranges(match_starts, n_matches)
            shape = (batch.stop - batch.start, len(self.words))
            flat_ids = word_ids[matches] * shape[1] + np.repeat(self._owners, n_matches)
            cosines = np.bincount(
                flat_ids,
                weights[matches] * np.repeat(self._weights, n_matches),
                shape[0] * shape[1],
            )
            yield (np.square(cosines) * cosines ** (DEGREE - 2)).reshape(shape)

    def kernel(self, words: pa.Array) -> np.ndarray:
        return np.vstack(list(self.kernel_batches(words)))


@dataclass(frozen=True)
class KernelSVM:
    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        batches = [
            kernel @ self.coefficients
            for kernel in self.landmarks.kernel_batches(words)
        ]
        return np.concatenate([np.empty(0), *batches]) + self.bias


def fit_svm(
    landmarks: Landmarks, words: pa.Array, signs: np.ndarray, costs: np.ndarray
) -> KernelSVM:
    """Fit an SVM by minimising the squared hinge loss over the words' Nystrom features with Newton's method.

    The bias is fixed at -1 because nearly all words are non-toxic, so a word unlike any landmark has a margin of -1.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel(landmarks.words))
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    features = landmarks.kernel(words) @ whitening
    bias = -1.0

    def slacks(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - signs * (features @ weights + bias))

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ slacks(weights) ** 2

    def newton_step(weights: np.ndarray) -> np.ndarray:
        active = slacks(weights) > 0
        weighted_features = features[active].T * costs[active]
        hessian = np.eye(len(weights)) + weighted_features @ features[active]
        return (
            np.linalg.solve(hessian, weighted_features @ (signs[active] - bias))
            - weights
        )

    return KernelSVM(
        landmarks, whitening @ minimise(loss, newton_step, features.shape[1]), bias
    )
