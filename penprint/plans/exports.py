"""Export stored predictions as complete out-of-fold and submission files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.functions import probabilities as P
from penprint.operators import encoder, predictions
from penprint.runtime import collect_bounded, map_concurrently, materialize
from penprint.sources import handoff

log = logging.getLogger(__name__)

ENCODER = "encoder"


def _export_per_model(
    df: DataFrame,
    classes: Sequence[str],
    folder: str,
    kind: str,
    warn_condition: str,
    warning: str,
    is_copy: bool = True,
) -> DataFrame:
    """Publish one file per model, and warn with each model's count of rows matching ``warn_condition``, if any."""
    materialized = materialize(df, kind)
    spark = df.sparkSession
    flagged_counts = materialized.groupBy("model").agg(
        F.count_if(F.expr(warn_condition))
    )
    n_flagged_by_model = dict(
        sorted(collect_bounded(flagged_counts, predictions.MAX_MODELS, "models"))
    )

    def write_predictions(model: str) -> None:
        handoff.write(
            materialized.filter(F.col("model") == model),
            classes,
            folder,
            kind,
            model,
            is_export=is_copy,
        )

    map_concurrently(spark, write_predictions, n_flagged_by_model)
    for model, count in n_flagged_by_model.items():
        if count:
            log.warning("Model %r: %d ids %s.", model, count, warning)
    return materialized


def export_out_of_fold(
    oof: DataFrame, classes: Sequence[str], folder: str
) -> DataFrame:
    """Fill probabilities missing from incomplete folds and publish each model's out-of-fold file."""
    cleaned = predictions.clean_predictions(
        oof.select("model", "id", "probs"), len(classes)
    )
    return _export_per_model(
        cleaned,
        classes,
        folder,
        handoff.OOF,
        "n_filled > 0",
        "had missing probabilities, now filled",
    )


def export_submissions(
    submissions: DataFrame, passages: DataFrame, classes: Sequence[str], folder: str
) -> DataFrame:
    """Publish each model's submission with exactly one row per test passage."""
    filled = predictions.fill_missing_predictions(
        submissions,
        passages,
        predictions.collect_model_names(submissions),
        len(classes),
    )
    warning = "had no prediction and get equal probabilities"
    return _export_per_model(
        filled, classes, folder, handoff.SUBMISSION, "was_missing", warning
    )


def export_fold_averages(
    fold_predictions: DataFrame, classes: Sequence[str], folder: str, n_folds: int = 5
) -> DataFrame:
    """Publish the mean of each model's fold predictions as its submission."""
    averaged = predictions.average_over_folds(fold_predictions, len(classes))
    warning = f"have fewer than {n_folds} folds"
    return _export_per_model(
        averaged,
        classes,
        folder,
        handoff.SUBMISSION,
        f"n_folds < {n_folds}",
        warning,
        is_copy=False,
    )


def export_best_checkpoint(
    epoch_logits: DataFrame,
    train: DataFrame,
    test: DataFrame,
    classes: Sequence[str],
    folder: str,
) -> DataFrame:
    """Publish test probabilities from the epoch with the lowest validation loss, never falling back to other epochs."""
    best = (
        encoder.compute_checkpoint_metrics(epoch_logits, train, classes)
        .filter("is_best")
        .first()
    )
    epoch = F.lit(best.epoch if best else None).cast("int")
    best_predictions = encoder.filter_valid_logits(
        epoch_logits.filter(F.col("epoch") == epoch), "test", len(classes)
    )
    submission = (
        test.select("id")
        .join(best_predictions.select("id", "probs"), "id", "left")
        .select(
            "id",
            epoch.alias("epoch"),
            F.coalesce("probs", P.uniform(len(classes))).alias("probs"),
        )
    )
    if best is None:
        log.warning("No epoch can be scored, so no submission is written.")
        return submission.filter("epoch is not null")
    handoff.write(submission, classes, folder, handoff.SUBMISSION, ENCODER)
    return submission
