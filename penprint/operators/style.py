"""The ten style features of a passage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.functions import text

STYLE_FEATURES = (
    "char_count",
    "word_count",
    "punctuation_count",
    "avg_word_len",
    "upper_ratio",
    "exclamation_count",
    "question_count",
    "comma_count",
    "stopword_count",
    "unique_word_ratio",
)
LENGTH_FEATURES = ("char_count", "word_count")
KEY_STYLE_FEATURES = (
    "punctuation_count",
    "stopword_count",
    "avg_word_len",
    "upper_ratio",
)


def with_lengths(passages: DataFrame) -> DataFrame:
    """Add ``char_count`` and ``word_count``; both are null if the text is null."""
    return passages.withColumns(
        {"char_count": F.length("text"), "word_count": text.word_count("text")}
    )


def with_style(
    passages: DataFrame,
    stop_words: Sequence[str],
    missing_text: str = text.MISSING_TEXT,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``STYLE_FEATURES`` of a text column, computed independently for each row.

    Ratios divide by the count plus one, so empty text yields zeros. Punctuation is not stripped from words
    before they are matched against the stop words.
    """
    filled_text = text.fill_missing_text(text_col, missing_text)
    words_df = passages.withColumns(
        {"_body": filled_text, "_words": text.words(text.lower_case(filled_text))}
    )
    n_chars = F.length("_body")
    n_words = F.size("_words")
    return words_df.withColumns(
        {
            "char_count": n_chars,
            "word_count": n_words,
            "punctuation_count": text.match_count("_body", text.PUNCTUATION),
            "avg_word_len": n_chars / (n_words + 1),
            "upper_ratio": text.match_count("_body", text.UPPER_CASE) / (n_chars + 1),
            "exclamation_count": text.char_count("_body", "!"),
            "question_count": text.char_count("_body", "?"),
            "comma_count": text.char_count("_body", ","),
            "stopword_count": F.size(
                F.filter("_words", lambda word: word.isin(*stop_words))
            ),
            "unique_word_ratio": F.size(F.array_distinct("_words")) / (n_words + 1),
        }
    ).drop("_body", "_words")
