from collections import Counter, defaultdict

import numpy as np
import pytest

from penprint.operators import boxes, profile, terms, words
from penprint.operators.style import STYLE_FEATURES
from penprint.queries import exploration, features
from penprint.runtime import create_local_df
from penprint.sources.tables import read_stop_words, read_texts
from tests import plain
from tests.support import assert_same_rows, to_tuples, run_sql, read_stored_rows


def test_box_plot_stats_match_numpy_for_any_sign_scale_and_group_size(spark):
    rng = np.random.default_rng(1)
    groups = {
        "hot": rng.standard_cauchy(20_000),
        "tiny values": rng.random(101) * 1e-6,
        "tied": rng.integers(0, 3, 50).astype(float),
        "single": np.array([7.0]),
        "whisker inside the box": np.array([0.0, 100.0, 100.0, 100.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    values_df = create_local_df(spark, rows, "name string, value double")
    expected = []
    for name, group in groups.items():
        q1, median, q3 = np.quantile(group, [0.25, 0.5, 0.75]).tolist()
        inliers = group[
            (group >= q1 - 1.5 * (q3 - q1) - 1e-9)
            & (group <= q3 + 1.5 * (q3 - q1) + 1e-9)
        ].tolist()
        expected.append(
            (
                name,
                len(group),
                q1,
                median,
                q3,
                min(q1, *inliers),
                max(q3, *inliers),
                len(group) - len(inliers),
            )
        )
    assert_same_rows(
        boxes.compute_box_plot_stats(boxes.value_counts(values_df, ["name"]), ["name"]),
        expected,
    )


def test_correlations_use_numeric_columns_and_are_null_for_constants(spark):
    rows = [("x", i, float(i**2), 0.1) for i in range(50)]
    df = create_local_df(
        spark, rows, "name string, a int, b double, flat double"
    ).repartition(7)
    actual = {(a, b): value for a, b, value in profile.correlations(df).collect()}
    assert len(actual) == 9
    assert actual["a", "a"] == 1
    assert (
        actual["a", "b"]
        == actual["b", "a"]
        == pytest.approx(np.corrcoef(range(50), np.arange(50) ** 2)[0, 1])
    )
    assert {value for pair, value in actual.items() if "flat" in pair} == {None}
    assert {row.correlation for row in profile.correlations(df.limit(0)).collect()} == {
        None
    }


def test_approx_quartiles_are_within_one_percent_rank_error(spark, small):
    stop_words = read_stop_words(spark, small)
    features_by_author = defaultdict(list)
    for row in read_stored_rows(small, "train_texts"):
        features_by_author[row["author"]].append(
            plain.compute_style_features(row["text"], stop_words)
        )
    actual = exploration.approx_style_quartiles(spark, small).collect()
    assert len(actual) == 30
    for row in actual:
        values = np.array(features_by_author[row.author])[
            :, STYLE_FEATURES.index(row.feature)
        ]
        assert (row.n_rows, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in boxes.QUARTILES.items():
            assert (values < row[name]).mean() <= quantile + 0.01
            assert (values <= row[name]).mean() >= quantile - 0.01


def assert_heavy_hitters(
    estimates: dict, exact_counts: Counter, n: int, max_error: float
):
    assert len(estimates) == min(n, len(exact_counts))
    assert all(
        exact_counts[item] and abs(estimate - exact_counts[item]) <= max_error
        for item, estimate in estimates.items()
    )
    max_omitted_count = max(
        (count for item, count in exact_counts.items() if item not in estimates),
        default=0,
    )
    assert (
        max_omitted_count
        <= min(exact_counts[item] for item in estimates) + 2 * max_error
    )
    assert list(estimates) == sorted(
        estimates, key=lambda item: (-estimates[item], item)
    )


@pytest.mark.parametrize(
    ("counters", "precision"), [(6_000, 2000), (700, 1024 / 3.5), (20, 32 / 3.5)]
)
def test_top_words_sketch_is_within_error_bound(spark, small, counters, precision):
    exact_counts = defaultdict(Counter)
    for author, word, count in to_tuples(
        run_sql(small, exploration.WORD_FREQUENCIES_SQL)
    ):
        exact_counts[author][word] = count
    top_words_df = words.sketch_top_words(
        read_texts(spark, small),
        "author",
        read_stop_words(spark, small),
        counters=counters,
    )
    actual = sorted(top_words_df.collect())
    for author, counts in exact_counts.items():
        author_rows = [row for row in actual if row.author == author]
        assert [(row.word_rank, row.total_words) for row in author_rows] == [
            (rank, counts.total()) for rank in range(1, 16)
        ]
        assert_heavy_hitters(
            {row.word: row.estimate for row in author_rows},
            counts,
            15,
            counts.total() / precision,
        )


@pytest.mark.parametrize(
    ("data", "n", "precision"),
    [("small", 10_000, 10**6), ("small", 100, 10**4), ("awkward", 10_000, 10**6)],
)
def test_estimated_top_terms_are_within_error_bound(spark, request, data, n, precision):
    data_dir = request.getfixturevalue(data)
    exact_counts = Counter(
        term
        for row in read_stored_rows(data_dir, "train_texts")
        for term in plain.terms(row["text"], 3)
    )
    actual = sorted(
        terms.estimate_top_terms(read_texts(spark, data_dir), 3, n, precision).collect()
    )
    assert [(row.term_rank, row.total_terms) for row in actual] == [
        (rank + 1, exact_counts.total()) for rank in range(len(actual))
    ]
    assert_heavy_hitters(
        {row.term: row.estimate for row in actual},
        exact_counts,
        n,
        exact_counts.total() / precision,
    )


def test_top_words_sketch_returns_n_words_when_all_are_rare(spark):
    df = spark.range(20_000).selectExpr(
        "'x' as author", "translate(string(id), '0123456789', 'abcdefghij') as text"
    )
    assert (
        words.sketch_top_words(df, "author", [], counters=20)
        .select("word")
        .distinct()
        .count()
        == 15
    )


def test_estimate_top_terms_returns_n_terms_when_all_are_rare(spark):
    df = create_local_df(
        spark, [(id_, f"word{id_}") for id_ in range(4000)], "id bigint, text string"
    )
    actual = terms.estimate_top_terms(df, 1, 50, precision=100).collect()
    assert len({row.term for row in actual}) == 50
    assert {(row.estimate, row.total_terms) for row in actual} == {(1, 4000)}


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_approx_distinct_terms_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = defaultdict(Counter)
    for row in read_stored_rows(data_dir, "train_texts"):
        for term in plain.terms(row["text"], 3) if row["author"] is not None else ():
            exact_counts[row["author"], term.count(" ") + 1][term] += 1
    actual = features.approx_distinct_terms(spark, data_dir).collect()
    assert {(row.author, row.n_words): row.occurrences for row in actual} == {
        key: counts.total() for key, counts in exact_counts.items()
    }
    for row in actual:
        assert row.distinct_terms == pytest.approx(
            len(exact_counts[row.author, row.n_words]), rel=0.05
        )
