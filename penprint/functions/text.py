"""Column expressions for tokenizing and normalising text.

A *word* is a whitespace-delimited string, including punctuation. A *token* is a run of letters or numbers in the
cleaned text. A *term* is an n-gram of one or more consecutive tokens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space and the four information separators.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The 32 ASCII punctuation marks.
PUNCTUATION = r"\p{Punct}"
UPPER_CASE = r"\p{IsUppercase}"
# Two or more letters or numbers of any script.
TOKEN = r"[\p{L}\p{N}]{2,}+"
# Placeholder for null text.
MISSING_TEXT = "nan"


def fill_missing_text(text: Column | str, fill_value: str = MISSING_TEXT) -> Column:
    return F.coalesce(text, F.lit(fill_value))


def lower_case(text: Column | str) -> Column:
    """Lowercase text with full Unicode rules. The collation makes the result independent of the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def word_count(text: Column | str) -> Column:
    return F.array_size(words(text))


def is_blank(text: Column | str) -> Column:
    return F.rlike(text, F.lit(rf"\A{WHITE_SPACE}*+\z"))


def is_alphabetic(word: Column | str) -> Column:
    return F.rlike(word, F.lit(r"\A\p{L}++\z"))


def match_count(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def char_count(text: Column | str, char: str) -> Column:
    """Count the occurrences of a single ASCII character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def _lower_without_punctuation(text: Column | str) -> Column:
    return F.regexp_replace(lower_case(fill_missing_text(text)), PUNCTUATION, "")


def cleaned(text: Column | str) -> Column:
    """Lowercase the text, remove ASCII punctuation, and collapse and trim whitespace."""
    return F.array_join(words(_lower_without_punctuation(text)), " ")


def tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(_lower_without_punctuation(text), F.lit(TOKEN), 0)


def ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of ``n`` consecutive tokens as space-separated strings."""
    if n == 1:
        return tokens
    # The lookahead captures a whole n-gram while the match advances by one token, so n-grams can overlap.
    ngram_pattern = " ".join(["[^ ]++"] * n)
    return F.regexp_extract_all(
        F.array_join(tokens, " "), F.lit(rf"\G(?=({ngram_pattern}))[^ ]++ "), 1
    )


def terms(tokens: Column, max_n: int) -> Column:
    """Return all n-grams of one to ``max_n`` tokens."""
    return F.concat(*[ngrams(tokens, n) for n in range(1, max_n + 1)])
