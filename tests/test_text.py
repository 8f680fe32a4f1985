import string
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from penprint.functions import text
from penprint.operators import terms
from penprint.operators.style import STYLE_FEATURES, with_style
from penprint.runtime import create_local_df
from tests import plain
from tests.awkward import STOP_WORDS, TEXTS, WHITE_SPACE
from tests.support import assert_same_rows

ALPHABET = string.printable + WHITE_SPACE + "aaabbb   éÉßİǅⒶΣςσΑя霧²Ⅳ𝐀😀’—\u200b\u0301"
TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.text(ALPHABET, max_size=60), min_size=30, max_size=60
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def make_passages_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "id bigint, text string")


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_LISTS_STRATEGY)
def test_style_features_match_python_reference(spark, texts):
    texts = [*texts, *TEXTS]
    actual_df = with_style(make_passages_df(spark, texts), STOP_WORDS).select(
        "id", *STYLE_FEATURES
    )
    assert_same_rows(
        actual_df,
        [
            (id_, *plain.compute_style_features(passage, STOP_WORDS))
            for id_, passage in enumerate(texts)
        ],
    )


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_LISTS_STRATEGY)
def test_cleaning_and_tokenization_match_python_reference(spark, texts):
    texts = [*texts, *TEXTS, "ΟΔΟΣ ΟΔΟΣ. Σ"]
    cleaned_col = text.cleaned("text")
    actual_df = make_passages_df(spark, texts).select(
        "id",
        cleaned_col.alias("once"),
        text.cleaned(cleaned_col).alias("twice"),
        text.tokenize("text"),
    )
    expected = [
        (
            id_,
            plain.clean_text(passage),
            plain.clean_text(passage),
            plain.tokens(passage),
        )
        for id_, passage in enumerate(texts)
    ]
    assert_same_rows(actual_df, expected)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(st.text("ab ", max_size=40), min_size=30, max_size=60))
def test_term_counts_include_overlapping_ngrams(spark, texts):
    term_counters = [Counter(plain.terms(passage, 4)) for passage in texts]
    passages_df = make_passages_df(spark, texts)
    per_passage = [
        (id_, term, term.count(" ") + 1, n)
        for id_, counter in enumerate(term_counters)
        for term, n in counter.items()
    ]
    per_corpus = [
        (term, n, sum(term in counter for counter in term_counters))
        for term, n in sum(term_counters, Counter()).items()
    ]
    assert_same_rows(terms.passage_term_counts(passages_df, 4), per_passage)
    assert_same_rows(terms.corpus_term_counts(passages_df, 4), per_corpus)


def test_style_features_match_hand_computed_values(spark):
    row = (
        with_style(make_passages_df(spark, ["The cat, the CAT?!"]), ["the"])
        .select(*STYLE_FEATURES)
        .first()
    )
    assert row == (18, 4, 3, 18 / 5, 4 / 19, 1, 1, 1, 2, 3 / 5)


def test_style_features_support_null_text_default_and_empty_stop_words(spark):
    row = (
        with_style(make_passages_df(spark, [None]), [], missing_text="")
        .select(*STYLE_FEATURES)
        .first()
    )
    assert row == (0,) * 10


def test_lower_case_ignores_default_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert (
            make_passages_df(spark, ["TITLE İ"])
            .select(text.lower_case("text"))
            .first()[0]
            == "TITLE İ".lower()
        )
    finally:
        locale.setDefault(original_locale)


def test_long_passage_is_not_truncated(spark):
    n_words = 300_000
    passages_df = make_passages_df(spark, [" ".join(f"w{i}" for i in range(n_words))])
    counts_df = (
        terms.passage_term_counts(passages_df, 3).groupBy("n_words").sum("occurrences")
    )
    assert dict(counts_df.collect()) == {1: n_words, 2: n_words - 1, 3: n_words - 2}
    assert with_style(passages_df, []).first().unique_word_ratio == n_words / (
        n_words + 1
    )
