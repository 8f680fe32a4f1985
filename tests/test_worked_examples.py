"""Small test cases with hand-computed expected results."""

from math import hypot, log, sqrt

from penprint.queries import evaluation, exploration, features, tables, tuning
from tests.support import assert_same_rows, append_parquet_file


def test_distinctive_words(spark, tmp_path):
    append_parquet_file(
        tmp_path, "train_texts", [(1, "rose rose sea the", "x", 1), (2, "sea", "y", 1)]
    )
    actual_df = exploration.distinctive_words(spark, str(tmp_path)).select(
        "author", "word_rank", "word", "z_score"
    )
    expected = [
        ("x", 1, "rose", log(2.5 / 1.5 * 1.5 / 0.5) / sqrt(1 / 2.5 + 1 / 0.5)),
        ("x", 2, "sea", -log(5) / sqrt(2 / 1.5)),
        ("y", 1, "sea", log(5) / sqrt(2 / 1.5)),
    ]
    assert_same_rows(actual_df, expected)


def test_calibration_and_model_pairs(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "train_texts",
        [(1, "", "dvk", 1), (2, "", "lmr", 1), (3, "", "tzo", 1)],
    )
    model_a_rows = [
        (1, "a", 0, 0.5, 0.25, 0.25),
        (2, "a", 0, 0.55, 0.25, 0.2),
        (3, "a", 0, 0.0, 0.0, 1.0),
    ]
    other_model_rows = [
        (1, "b", 0, 0.125, 0.875, 0.0),
        (2, "b", 0, 0.0, 0.25, 0.75),
        (3, "c", 0, 0.25, 0.25, 0.5),
    ]
    append_parquet_file(
        tmp_path, "oof_probs", [*model_a_rows, model_a_rows[0], *other_model_rows]
    )
    calibration_df = evaluation.calibration_by_confidence(spark, str(tmp_path)).filter(
        "model = 'a'"
    )
    assert_same_rows(
        calibration_df,
        [("a", 5, 2, 0.525, 0.5, 1.5 * log(2)), ("a", 9, 1, 1.0, 1.0, 0.0)],
    )
    expected_pairs = [
        ("a", "b", 2, 1, 0, 1, 0.5, log(2), log(2)),
        ("a", "c", 1, 0, 0, 0, 0.0, log(2), None),
    ]
    assert_same_rows(
        evaluation.model_pair_comparison(spark, str(tmp_path)), expected_pairs
    )


def test_tfidf_within_folds(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "train_texts",
        [(1, "bb bb zz aa", "x", 1), (2, "aa", "x", 1), (3, "aa bb", "x", 1)],
    )
    append_parquet_file(
        tmp_path,
        "oof_probs",
        [(id_, "ensemble", int(id_ > 1), 1.0, 0.0, 0.0) for id_ in (1, 2, 3)],
    )
    bb_tfidf = 2 * (log(3 / 2) + 1)
    expected = [
        (1, "aa", 0, 1 / hypot(1, bb_tfidf)),
        (1, "bb", 0, bb_tfidf / hypot(1, bb_tfidf)),
        (2, "aa", 1, 1.0),
    ]
    expected += [(3, "aa", 1, sqrt(0.5)), (3, "bb", 1, sqrt(0.5))]
    assert_same_rows(features.tfidf_within_folds(spark, str(tmp_path)), expected)


def test_vocabulary_coverage(spark, tmp_path):
    append_parquet_file(tmp_path, "train_texts", [(1, "aa bb", "x", 1)])
    append_parquet_file(tmp_path, "test_texts", [(2, "aa bb cc")])
    expected = [
        ("train", 1, 2, 2, 1.0),
        ("train", 2, 1, 1, 1.0),
        ("train", 3, 0, 0, None),
    ]
    expected += [
        ("test", 1, 3, 2, 2 / 3),
        ("test", 2, 2, 1, 0.5),
        ("test", 3, 1, 0, 0.0),
    ]
    assert_same_rows(features.vocabulary_coverage(spark, str(tmp_path)), expected)


def test_holdout_comparison(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "train_texts",
        [(1, "", "dvk", 1), (2, "", "lmr", 1), (3, "", "lmr", 1)],
    )
    append_parquet_file(
        tmp_path, "oof_probs", [(id_, "m", 0, 0.25, 0.5, 0.25) for id_ in (1, 2, 3)]
    )
    append_parquet_file(
        tmp_path, "epoch_logits", [(id_, "val", 1, [0.0, 0.0, 0.0]) for id_ in (1, 2)]
    )
    expected = [
        ("oof", "m", 2, 0.5, 1 / 3, 1.5 * log(2)),
        ("encoder", "epoch_1", 2, 0.5, 1 / 3, log(3)),
    ]
    assert_same_rows(evaluation.holdout_comparison(spark, str(tmp_path)), expected)


def test_handoff_checks(spark, tmp_path):
    append_parquet_file(
        tmp_path, "train_texts", [(id_, "", "dvk", 1) for id_ in (1, 2, 3, 4)]
    )
    append_parquet_file(tmp_path, "test_texts", [(5, "")])
    valid_row = (1, "m", 0, 0.5, 0.25, 0.25)
    append_parquet_file(
        tmp_path,
        "oof_probs",
        [
            valid_row,
            valid_row,
            valid_row,
            (2, "m", 0, None, 0.5, 0.5),
            (9, "m", 0, 0.5, 0.5, 0.5),
        ],
    )
    append_parquet_file(tmp_path, "test_probs", [(5, "m", -1, 1.0, 0.0, 0.0)])
    expected = [("oof", "m", 5, 2, 2, 1, 1, 1), ("test", "m", 1, 0, 0, 0, 0, 0)]
    assert_same_rows(tables.handoff_checks(spark, str(tmp_path)), expected)


def test_best_step_per_run(spark, tmp_path):
    losses = [
        (10, 0.1, 1),
        (10, 0.5, 2),
        (20, 0.3, 1),
        (30, 0.3, 1),
        (40, float("nan"), 1),
    ]
    events = [
        (1, "eval/log_loss", step, value, event_time, 9)
        for step, value, event_time in losses
    ]
    append_parquet_file(
        tmp_path,
        "scalar_events",
        [*events, (1, "eval/accuracy", 20, 0.8, 1, 9), (2, "train/loss", 1, 0.2, 1, 9)],
    )
    (best,) = tuning.best_step_per_run(spark, str(tmp_path)).collect()
    assert (best.run_id, best.best_step, best.log_loss, best.accuracy) == (
        1,
        20,
        0.3,
        0.8,
    )
