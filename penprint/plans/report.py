"""Compare models by accuracy, macro F1 and log loss. All metrics are computed from predicted probabilities."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from penprint.operators import encoder, metrics, predictions
from penprint.runtime import collect_bounded, create_local_df
from penprint.sources import handoff
from penprint.sources.corpus import open_table
from penprint.sources.results import Result

log = logging.getLogger(__name__)

COMPARISON = "comparison_metrics.csv"
COMPARISON_SCHEMA = (
    "model string, n_rows bigint, accuracy double, f1_macro double, log_loss double"
)
# Maps column names to their CSV headers in the comparison file.
COMPARISON_HEADER = {
    "model": "Model",
    "accuracy": "Accuracy",
    "f1_macro": "F1-Macro",
    "log_loss": "LogLoss",
}
UNMATCHED_COUNT_COLUMNS = ("n_without_label", "n_without_prediction")


def _score_models(
    probabilities: handoff.Probabilities, passages: DataFrame
) -> list[Row]:
    """Return one row per model with its name, ``REPORT_METRICS`` and ``UNMATCHED_COUNT_COLUMNS``."""
    if not probabilities.classes:
        return []
    labels = metrics.get_true_labels(passages, probabilities.classes)
    scored_df = metrics.evaluate_predictions(
        probabilities.rows, labels, len(probabilities.classes), "left"
    )
    per_model = metrics.aggregate_class_counts(scored_df, ["model"]).groupBy("model")
    summary = per_model.agg(
        *metrics.metric_columns(),
        F.expr("sum(if(class is null, n_true, 0)) as n_without_label")
    )
    summary = summary.withColumn(
        "n_without_prediction", labels.select(F.count("*")).scalar() - F.col("n_rows")
    )
    return sorted(collect_bounded(summary, predictions.MAX_MODELS, "models"))


def publish_comparison(
    probabilities: handoff.Probabilities,
    passages: DataFrame,
    output_folder: str,
    expected_models: Sequence[str] = (),
) -> DataFrame:
    """Score each model on its own ids and publish the comparison file, noting the ids that fail to line up."""
    spark = passages.sparkSession
    model_scores = _score_models(probabilities, passages)
    for model in sorted(set(expected_models) - {row.model for row in model_scores}):
        log.warning("Model %r has no probabilities and is skipped.", model)
    unmatched_counts = {
        row.model: {name: row[name] for name in UNMATCHED_COUNT_COLUMNS}
        for row in model_scores
    }
    for model, counts in unmatched_counts.items():
        if any(counts.values()):
            log.warning(
                "Ids of model %r fail to line up with the labels: %s.", model, counts
            )
    metric_rows = [
        (row.model, *[row[name] for name in metrics.REPORT_METRICS])
        for row in model_scores
        if row.n_rows
    ]
    comparison = create_local_df(spark, metric_rows, COMPARISON_SCHEMA)
    # There is only one row per model, so coalesce to a single output file.
    csv_df = (
        comparison.select(*COMPARISON_HEADER)
        .toDF(*COMPARISON_HEADER.values())
        .coalesce(1)
    )
    Result(spark, output_folder, COMPARISON).write_csv(
        csv_df, {"alignment": unmatched_counts}
    )
    return comparison


def report_metrics(
    spark: SparkSession,
    input_folder: str,
    probability_folder: str,
    output_folder: str,
    models: Sequence[str] | None = None,
) -> DataFrame:
    """Compare the out-of-fold probabilities of the given models, defaulting to all available models."""
    train = open_table(spark, input_folder, "train_texts")
    oof = handoff.read(spark, probability_folder, handoff.OOF, models, train.id_type)
    return publish_comparison(oof, train.rows, output_folder, models or ())


def _union_models_and_epochs(
    models_df: DataFrame, epochs_df: DataFrame, *columns: str
) -> DataFrame:
    return models_df.selectExpr("'oof' as source", "model", *columns).unionByName(
        epochs_df.selectExpr(
            "'encoder' as source", "concat('epoch_', epoch) as model", *columns
        )
    )


def compare_on_same_passages(
    oof: DataFrame, epoch_logits: DataFrame, passages: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Score cross-validated models and encoder checkpoints on only the passages common to all of them."""
    n_classes = len(classes)
    n_candidates = (
        _union_models_and_epochs(oof, epoch_logits.filter("split = 'val'"))
        .distinct()
        .count()
    )
    models_df = predictions.clean_predictions(oof, n_classes)
    epochs_df = encoder.filter_valid_logits(epoch_logits, "val", n_classes)
    common_df = metrics.filter_common_ids(
        _union_models_and_epochs(models_df, epochs_df, "id", "probs"), n_candidates
    )
    scored_df = metrics.with_prediction_and_loss(
        common_df.join(metrics.get_true_labels(passages, classes), "id")
    )
    return metrics.summarise_metrics(scored_df, ["source", "model"])
