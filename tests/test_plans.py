"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from penprint.operators import splits, terms, words
from penprint.operators.featurizer import Featurizer
from penprint.operators.style import with_style
from penprint.operators.tfidf import TermSettings
from penprint.queries import blending, evaluation, exploration, tables, tuning
from penprint.runtime import MAX_BROADCAST_ROWS, broadcast_if_small, session_settings
from penprint.sources.tables import read_table, read_texts
from tests.support import append_parquet_file


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def passages(spark, tiny) -> DataFrame:
    return read_table(spark, tiny, "train_texts")


def test_features_and_folds_avoid_shuffles_and_python_udfs(plan_of, passages):
    for df in (
        with_style(passages, ["the"]),
        terms.passage_term_counts(passages, 3),
        Featurizer(TermSettings(2, 50), ["the"]).fit(passages).transform(passages),
        splits.stratified_folds(passages).assign(passages),
    ):
        assert not re.search("Exchange|Python|Arrow", plan_of(df))


def test_term_counts_use_partial_aggregation_and_single_shuffle(plan_of, passages):
    plan = plan_of(terms.corpus_term_counts(passages, 3))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_top_words_apply_partial_window_group_limit(plan_of, passages):
    plan = plan_of(
        words.rank_words(words.word_counts(passages, "author", ["the"]), "author")
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_only_small_tables_get_broadcast_hint(spark, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for n_rows, expect_broadcast in (
            (MAX_BROADCAST_ROWS, True),
            (MAX_BROADCAST_ROWS + 1, False),
        ):
            joined_df = spark.range(9).join(
                broadcast_if_small(spark.range(n_rows)), "id"
            )
            assert ("BroadcastHashJoin" in plan_of(joined_df)) == expect_broadcast


def test_summary_queries_scan_input_once(spark, plan_of, tiny):
    for query in (
        exploration.length_box_by_work,
        exploration.top_words_by_work,
        tuning.trial_mean_loss,
    ):
        df = query(spark, tiny)
        df.collect()
        assert plan_of(df).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_only_tables_with_few_files_are_repartitioned(spark, plan_of, tmp_path):
    for i in range(spark.sparkContext.defaultParallelism):
        append_parquet_file(tmp_path, "train_texts", [(i, "a", "x", 1)])
        has_enough_files = i + 1 == spark.sparkContext.defaultParallelism
        assert (
            "Exchange" in plan_of(read_texts(spark, str(tmp_path)))
        ) != has_enough_files


@pytest.mark.parametrize(
    "query",
    [
        evaluation.metrics_by_work,
        blending.blend_loss_grid,
        tables.handoff_checks,
        exploration.class_distribution,
    ],
)
def test_unused_text_column_is_pruned(spark, plan_of, tiny, query):
    assert "text:string" not in plan_of(query(spark, tiny))


@pytest.mark.parametrize(
    "query",
    [
        exploration.feature_correlations,
        exploration.length_outliers,
        evaluation.confusion_matrix,
        tuning.best_trial,
    ],
)
def test_all_joins_are_equi_joins(spark, plan_of, tiny, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query(spark, tiny)))
