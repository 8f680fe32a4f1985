"""Naive Python reference implementations of the text processing and metrics, used to test the Spark versions."""

import math
import string
import unicodedata
from collections import Counter
from itertools import groupby

import numpy as np


def clean_text(text: str | None) -> str:
    lowered = ("nan" if text is None else text).lower()
    return " ".join(
        "".join(char for char in lowered if char not in string.punctuation).split()
    )


def tokens(text: str | None) -> list[str]:
    runs = groupby(
        clean_text(text), key=lambda char: unicodedata.category(char)[0] in "LN"
    )
    return [
        token for is_alnum, run in runs if is_alnum and len(token := "".join(run)) > 1
    ]


def terms(text: str | None, max_ngram: int) -> list[str]:
    words = tokens(text)
    return [
        " ".join(words[start : start + n])
        for n in range(1, max_ngram + 1)
        for start in range(len(words) - n + 1)
    ]


def compute_style_features(text: str | None, stop_words) -> tuple:
    filled_text = "nan" if text is None else text
    char_counts = Counter(filled_text)
    word_counts = Counter(filled_text.lower().split())
    return (
        char_counts.total(),
        word_counts.total(),
        sum(char_counts[char] for char in string.punctuation),
        char_counts.total() / (word_counts.total() + 1),
        sum(count for char, count in char_counts.items() if char.isupper())
        / (char_counts.total() + 1),
        char_counts["!"],
        char_counts["?"],
        char_counts[","],
        sum(word_counts[word] for word in set(stop_words)),
        len(word_counts) / (word_counts.total() + 1),
    )


def tfidf_matrix(
    train_texts: list, texts: list, max_ngram: int, max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return the vocabulary fitted on ``train_texts`` and the dense TF-IDF matrix of ``texts``."""
    doc_term_counts = [Counter(terms(text, max_ngram)) for text in train_texts]
    corpus_freq = Counter(
        term for counts in doc_term_counts for term in counts.elements()
    )
    doc_freq = Counter(term for counts in doc_term_counts for term in counts)
    vocabulary = sorted(
        sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[:max_terms]
    )
    term_to_index = {term: index for index, term in enumerate(vocabulary)}
    matrix = np.zeros((len(texts), len(vocabulary)))
    for row, text in zip(matrix, texts):
        for term in filter(term_to_index.__contains__, terms(text, max_ngram)):
            row[term_to_index[term]] += (
                math.log((1 + len(doc_term_counts)) / (1 + doc_freq[term])) + 1
            )
        row /= np.linalg.norm(row) or 1
    return vocabulary, matrix


def log_loss(true_class_probs) -> float:
    return float(-np.log(np.clip(true_class_probs, 1e-15, 1 - 1e-15)).mean())


def class_prior_log_loss(authors) -> float:
    """Return the log loss of a baseline that always predicts the class priors."""
    counts = Counter(authors)
    return log_loss([counts[author] / counts.total() for author in counts.elements()])
