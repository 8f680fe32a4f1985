"""Blending jobs: fixed weights, fitted weights, and a cross-validated estimate of the gain from fitting."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.models.blend_weights import (
    BlendFit,
    fit_weights,
    fit_weights_without_each_fold,
)
from penprint.operators import blending
from penprint.operators.blending import Alignment
from penprint.operators.metrics import get_true_labels
from penprint.operators.predictions import collect_model_names, pivot_predictions
from penprint.operators.splits import MAX_FOLDS
from penprint.runtime import (
    cached,
    collect_bounded,
    create_local_df,
    materialize,
    run_concurrently,
)
from penprint.sources import handoff
from penprint.sources.corpus import open_table
from penprint.sources.results import Result

log = logging.getLogger(__name__)

BLEND = "blend"
# The name under which the blended submission is published.
FINAL_BLEND = "final_blend"
WEIGHTS = "blend_weights"
DEFAULT_MODELS = ("ensemble", "boosted")
WEIGHT_SCHEMA = "model string, weight double, n_rows bigint, model_log_loss double, blend_log_loss double"


def _log_alignment(context: str, alignment: Alignment) -> None:
    level = logging.WARNING if alignment.n_left_out else logging.INFO
    log.log(
        level,
        "%s: %d of %d ids fail to line up and are left out.",
        context,
        alignment.n_left_out,
        alignment.n_ids,
    )


def _save_weights(
    output: Result, models: Sequence[str], fit: BlendFit, **metadata
) -> DataFrame:
    log.info(
        "Weights %s give an out-of-fold log loss of %s.",
        dict(zip(models, fit.weights)),
        fit.log_loss,
    )
    rows = [
        (model, weight, fit.n_rows, loss, fit.log_loss)
        for model, weight, loss in zip(models, fit.weights, fit.model_losses)
    ]
    weights_df = create_local_df(output.spark, rows, WEIGHT_SCHEMA).coalesce(1)
    return output.write_table(weights_df, {"models": models, **asdict(fit), **metadata})


def get_true_class_probs(
    oof: DataFrame, passages: DataFrame, models: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Return ``id`` and the true-class probabilities (``truths``) of labelled passages that every model scored."""
    aligned = pivot_predictions(oof, "model", models, len(classes)).join(
        get_true_labels(passages, classes), "id"
    )
    return blending.with_true_class_probs(aligned, len(models))


def blend_with_fixed_weights(
    df: DataFrame, n_classes: int, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Return ``id`` and blended ``probs`` for the ids that every model scored. Weights are normalized to sum to 1.

    Defaults to equal weights for all models in ``df``. Logs the number of dropped ids.
    """
    weights = weights or dict.fromkeys(collect_model_names(df), 1.0)
    if not weights:
        return df.select("id", "probs")
    aligned = materialize(
        pivot_predictions(df, "model", list(weights), n_classes), "aligned"
    )
    _log_alignment(BLEND, Alignment.of(aligned, list(weights)))
    return blending.with_blend(aligned, list(weights.values()), n_classes)


def fit_all_weights(
    oof: DataFrame, passages: DataFrame, classes: Sequence[str], output_folder: str
) -> DataFrame:
    """Fit and publish blend weights for all models in the out-of-fold predictions."""
    models = collect_model_names(oof)
    fit = BlendFit([])
    if models:
        with cached(
            get_true_class_probs(oof, passages, models, classes).select("truths")
        ) as true_class_probs:
            fit = fit_weights(true_class_probs, len(models))
    return _save_weights(Result(oof.sparkSession, output_folder, WEIGHTS), models, fit)


def cross_validate_weights(
    oof: DataFrame,
    passages: DataFrame,
    classes: Sequence[str],
    models: Sequence[str] = DEFAULT_MODELS,
) -> DataFrame:
    """For each of the first model's folds, fit ``weights`` on the rest and report training and held-out log loss."""
    fold_by_id = (
        oof.filter(F.col("model") == models[0])
        .groupBy("id")
        .agg(F.max("fold").alias("fold"))
    )
    true_class_probs = materialize(
        get_true_class_probs(oof, passages, models, classes)
        .join(fold_by_id, "id")
        .drop("id"),
        "truths",
    )
    folds = [
        row.fold
        for row in collect_bounded(
            true_class_probs.select("fold").distinct(), MAX_FOLDS, "folds"
        )
    ]
    fits = fit_weights_without_each_fold(true_class_probs, folds, len(models))
    fold_weights = create_local_df(
        oof.sparkSession,
        [(fold, fit.weights, fit.log_loss) for fold, fit in zip(folds, fits)],
        "fold int, weights array<double>, fit_log_loss double",
    )
    held_out_loss = blending.compute_blend_loss(
        true_class_probs.join(F.broadcast(fold_weights), "fold"),
        fold_weights.columns,
        len(models),
    )
    return held_out_loss.withColumnRenamed("log_loss", "heldout_log_loss")


def _missing_models_error(models: Sequence[str], kind: str, folder: str) -> InputError:
    return InputError(
        f"Cannot blend: {folder} has no {kind} probabilities of {list(models)}. Train them first."
    )


def _read_oof_and_submissions(
    spark: SparkSession, folder: str, models: Sequence[str], id_type: str
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Return the out-of-fold and submission probabilities, each pivoted by model, and their shared classes."""
    probs_by_kind = {
        kind: handoff.read(spark, folder, kind, models, id_type)
        for kind in (handoff.OOF, handoff.SUBMISSION)
    }
    for kind, probabilities in probs_by_kind.items():
        if not probabilities.classes:
            raise _missing_models_error(models, kind, folder)
    classes = probs_by_kind[handoff.OOF].classes
    if classes != probs_by_kind[handoff.SUBMISSION].classes:
        raise InputError(
            f"Cannot blend: the submissions in {folder} do not have the classes {classes}."
        )
    oof, submissions = (
        pivot_predictions(probs.rows, "model", models, len(classes))
        for probs in probs_by_kind.values()
    )
    return oof, submissions, classes


def blend_submissions(
    spark: SparkSession,
    input_folder: str,
    probability_folder: str,
    output_folder: str,
    models: Sequence[str] = DEFAULT_MODELS,
) -> tuple[handoff.Probabilities, BlendFit]:
    """Fit the models' weights on their out-of-fold probabilities and publish the blended submission.

    The weights are published along with the log loss and the counts of unmatched ids. Nothing is
    written if any model's probabilities are missing.
    """
    train = open_table(spark, input_folder, "train_texts")
    oof, submissions, classes = _read_oof_and_submissions(
        spark, probability_folder, models, train.id_type
    )
    with cached(
        oof.join(get_true_labels(train.rows, classes), "id", "full")
    ) as labelled, cached(submissions):
        counts = run_concurrently(
            spark,
            lambda: Alignment.of(labelled, models),
            lambda: Alignment.of(submissions, models),
        )
        alignments = dict(zip((handoff.OOF, handoff.SUBMISSION), counts))
        for kind, alignment in alignments.items():
            if alignment.absent_models:
                raise _missing_models_error(
                    alignment.absent_models, kind, probability_folder
                )
            _log_alignment(kind, alignment)

        fit = fit_weights(
            blending.with_true_class_probs(labelled, len(models)), len(models)
        )
        blended = blending.with_blend(submissions, fit.weights, len(classes))
        alignment_metadata = {
            kind: asdict(alignment) for kind, alignment in alignments.items()
        }
        run_concurrently(
            spark,
            lambda: _save_weights(
                Result(spark, output_folder, WEIGHTS),
                models,
                fit,
                alignment=alignment_metadata,
            ),
            lambda: handoff.write(
                blended, classes, output_folder, handoff.SUBMISSION, FINAL_BLEND
            ),
        )
    return (
        handoff.Probabilities(
            blended.select(F.lit(BLEND).alias("model"), "id", "probs"), classes
        ),
        fit,
    )
