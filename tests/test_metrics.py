import math

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector

from penprint.functions import probabilities as P
from penprint.operators import metrics, predictions
from penprint.runtime import create_local_df

PREDICTIONS_SCHEMA = "label int, probs array<double>"


def compute_metrics_summary(spark, rows):
    return metrics.summarise_metrics(
        metrics.with_prediction_and_loss(
            create_local_df(spark, rows, PREDICTIONS_SCHEMA)
        ),
        [],
    ).first()


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (0, [0.5, 0.5, 0.0, 0.0]),
        (0, [1.0, 0.0, 0.0, 0.0]),
        (1, [0.25, 0.75, 0.0, 0.0]),
        (2, [1.0, 0.0, 0.0, 0.0]),
    ]
    # Class 2 is never predicted, so its F1 is 0; class 3 never occurs and is excluded from the average.
    f1_macro = (4 / 5 + 1 + 0) / 3
    loss = -(math.log(0.5) + math.log(0.75) + math.log(1e-15)) / 4
    assert tuple(compute_metrics_summary(spark, rows)) == pytest.approx(
        (4, 0.75, f1_macro, loss)
    )


def test_metrics_match_spark_ml_evaluator(spark):
    rng = np.random.default_rng(0)
    rows = list(
        zip(rng.integers(0, 5, 400).tolist(), rng.dirichlet(np.ones(5), 400).tolist())
    )
    scored_df = metrics.with_prediction_and_loss(
        create_local_df(spark, rows, PREDICTIONS_SCHEMA)
    ).selectExpr("*", "double(predicted) as prediction")
    scored_df = scored_df.withColumn("probability", array_to_vector("probs"))

    def evaluate(metric_name, label=0):
        return MulticlassClassificationEvaluator(
            metricName=metric_name, metricLabel=label
        ).evaluate(scored_df)

    f1_macro = np.mean([evaluate("fMeasureByLabel", label) for label in range(5)])
    assert compute_metrics_summary(spark, rows)[1:] == pytest.approx(
        (evaluate("accuracy"), f1_macro, evaluate("logLoss"))
    )


def test_metrics_ignore_unlabelled_rows(spark):
    rows = [(0, [0.5, 0.25, 0.25]), (None, [0.0, 1.0, 0.0]), (None, [1.0, 0.0, 0.0])]
    assert tuple(compute_metrics_summary(spark, rows)) == pytest.approx(
        (1, 1, 1, math.log(2))
    )
    assert (
        tuple(compute_metrics_summary(spark, rows[1:]))
        == tuple(compute_metrics_summary(spark, []))
        == (0, None, None, None)
    )


def test_metrics_support_1000_classes(spark):
    # Each even class is predicted for itself and for the next class, so F1 is 2/3 for even classes and 0 for odd ones.
    probs_df = spark.range(1000).selectExpr(
        "id", "transform(sequence(0, 999), i -> double(i = id - id % 2)) as probs"
    )
    evaluated_df = metrics.evaluate_predictions(
        probs_df.union(probs_df),
        spark.range(1000).selectExpr("id", "int(id) as label"),
        1000,
    )
    assert tuple(metrics.summarise_metrics(evaluated_df, []).first()) == pytest.approx(
        (1000, 0.5, 1 / 3, -math.log(1e-15) / 2)
    )


@pytest.mark.parametrize(
    "n_classes", [P.MAX_UNROLLED_CLASSES, P.MAX_UNROLLED_CLASSES + 1]
)
def test_missing_probabilities_are_imputed_consistently_across_unroll_threshold(
    spark, n_classes
):
    uniform_prob = 1 / n_classes
    valid_probs = [0.5] * (n_classes - 2)
    rows = [
        (1, [None, math.nan, *valid_probs]),
        (1, [None, math.nan, *valid_probs]),
        (2, None),
        (3, valid_probs),
    ]
    cleaned_df = predictions.clean_predictions(
        create_local_df(spark, rows, "id int, probs array<double>"), n_classes
    )
    expected = [
        (1, [uniform_prob, uniform_prob, *valid_probs], 2),
        (2, [uniform_prob] * n_classes, n_classes),
        (3, [*valid_probs, uniform_prob, uniform_prob], 2),
    ]
    assert sorted(cleaned_df.collect()) == expected


def test_softmax_is_numerically_stable_and_shift_invariant(spark):
    rows = [([0.0, 1.0],), ([1000.0, 1001.0],), ([-3e38, 3e38],), ([3e38, 3e38],)]
    actual = (
        create_local_df(spark, rows, "logits array<float>")
        .select(P.softmax("logits", 2))
        .collect()
    )
    low_prob = 1 / (1 + math.e)
    np.testing.assert_allclose(
        [row[0] for row in actual],
        [[low_prob, 1 - low_prob], [low_prob, 1 - low_prob], [0, 1], [0.5, 0.5]],
    )


def test_earliest_checkpoint_is_best_when_losses_differ_by_rounding_error(spark):
    summary_df = create_local_df(
        spark, [(1, 0.6), (2, 0.1 + 0.2), (3, 0.3)], "epoch int, loss double"
    )
    assert [
        row.epoch
        for row in metrics.with_best_flag(summary_df, "loss", "epoch")
        .filter("is_best")
        .collect()
    ] == [2]
