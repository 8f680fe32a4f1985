import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from penprint.errors import InputError
from penprint.operators import splits
from penprint.queries import splits as queries
from penprint.sources.tables import read_table
from tests.support import read_authors_by_id

CLASS_SIZES_STRATEGY = st.dictionaries(
    st.text("abcdef", min_size=1, max_size=2),
    st.integers(1, 60),
    min_size=1,
    max_size=8,
)


def spread_of(counts) -> int:
    counts = list(counts)
    return max(counts) - min(counts)


def assert_folds_balanced(rows, n_folds):
    author_fold_counts = Counter((row.author, row.fold) for row in rows)
    assert {row.fold for row in rows} <= set(range(n_folds))
    assert (
        spread_of(sum(row.fold == fold for row in rows) for fold in range(n_folds)) <= 1
    )
    for author in {row.author for row in rows}:
        assert (
            spread_of(author_fold_counts[author, fold] for fold in range(n_folds)) <= 1
        )


@settings(database=None)
@given(sizes=CLASS_SIZES_STRATEGY, n_folds=st.integers(2, 7))
def test_fold_sizes_are_balanced_per_class_and_overall(sizes, n_folds):
    fold_sizes_by_class = splits.fold_sizes(sizes, n_folds)
    assert {
        label: sum(fold_sizes) for label, fold_sizes in fold_sizes_by_class.items()
    } == sizes
    assert max(map(spread_of, fold_sizes_by_class.values())) <= 1
    assert spread_of(map(sum, zip(*fold_sizes_by_class.values()))) <= 1


@settings(database=None)
@given(sizes=CLASS_SIZES_STRATEGY)
def test_holdout_sizes_are_proportional_and_total_ten_percent(sizes):
    holdout_counts = {
        label: split_sizes[1]
        for label, split_sizes in splits.holdout_sizes(sizes, 0.1).items()
    }
    n_rows = sum(sizes.values())
    n_holdout = sum(holdout_counts.values())
    assert n_holdout == -(-n_rows // 10)
    assert all(
        abs(holdout_counts[label] - size * n_holdout / n_rows) < 1
        for label, size in sizes.items()
    )


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_folds_are_balanced_and_cover_all_labelled_rows(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = queries.stratified_folds(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(read_authors_by_id(folder).items())
    assert_folds_balanced(rows, 5)


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_holdout_matches_allocated_size_per_class(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = queries.stratified_holdout(spark, folder).collect()
    sizes = dict(sorted(Counter(read_authors_by_id(folder).values()).items()))
    holdout_counts = Counter(row.author for row in rows if row.held_out)
    assert holdout_counts.total() == math.ceil(len(rows) / 10)
    assert {
        label: [size - holdout_counts[label], holdout_counts[label]]
        for label, size in sizes.items()
    } == splits.holdout_sizes(sizes, 0.1)


def test_folds_depend_on_seed_but_not_on_row_or_id_order(spark, small):
    passages_df = read_table(spark, small, "train_texts")

    def get_folds_by_id(df, seed):
        return dict(
            splits.stratified_folds(df, 5, seed)
            .assign(df)
            .select("id", "fold")
            .collect()
        )

    baseline_folds = get_folds_by_id(passages_df, 42)
    assert (
        get_folds_by_id(passages_df.repartition(7).sortWithinPartitions("text"), 42)
        == baseline_folds
    )
    reseeded_folds = get_folds_by_id(passages_df, 43)
    assert np.mean(
        [reseeded_folds[id_] == fold for id_, fold in baseline_folds.items()]
    ) == pytest.approx(0.2, abs=0.04)
    assert (
        abs(np.corrcoef(list(baseline_folds), list(baseline_folds.values()))[0, 1])
        < 0.06
    )


def test_folds_stay_balanced_when_boundaries_need_multiple_histogram_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(splits, "HISTOGRAM_CELLS", 16)
    passages_df = spark.range(50_003).selectExpr(
        "concat('id', id) as id", "if(id % 10 < 9, 'hot', string(id % 4)) as author"
    )
    assert_folds_balanced(
        splits.stratified_folds(passages_df, 4).assign(passages_df).collect(), 4
    )


def test_warns_when_class_has_fewer_rows_than_folds(spark, awkward, caplog):
    queries.stratified_folds(spark, awkward)
    assert "'solo' has 1 rows" in caplog.text


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(InputError):
        splits.stratified_folds(spark.range(1), n_folds=1)
    with pytest.raises(InputError):
        splits.stratified_holdout(spark.range(1), share=1.0)
