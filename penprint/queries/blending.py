"""Queries that blend stored model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.functions import probabilities as P
from penprint.operators import blending
from penprint.plans import blend
from penprint.queries import shared_sql as sql
from penprint.runtime import scratch_folder
from penprint.sources import handoff
from penprint.sources.tables import AUTHORS, read_table

# Blended probabilities this close to the maximum count as ties, so summation order cannot change the argmax.
TIE_TOLERANCE = 1e-9


def _read_oof_and_passages(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return handoff.read_stored_probabilities(spark, folder, "oof_probs"), read_table(
        spark, folder, "train_texts"
    )


def blend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit blend weights for the ensemble and boosted models, and publish their blended submission."""
    submission, fit_result = blend.blend_submissions(
        spark, folder, folder, scratch_folder(spark, "blend")
    )
    return submission.rows.select(
        "id",
        *P.to_class_columns("probs", submission.classes),
        F.lit(fit_result.weights[0]).alias("ensemble_weight"),
        F.lit(fit_result.log_loss).cast("double").alias("oof_log_loss"),
    )


def blend_equal_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Blend all models' out-of-fold probabilities with equal weights, as a baseline for fitted weights."""
    blended = blend.blend_with_fixed_weights(
        handoff.read_stored_probabilities(spark, folder, "oof_probs"), len(AUTHORS)
    )
    predicted = P.label_to_class_name(
        P.argmax_with_tolerance("probs", len(AUTHORS), TIE_TOLERANCE), AUTHORS
    )
    return blended.select(
        "id", *P.to_class_columns("probs", AUTHORS), predicted.alias("predicted")
    )


def blend_loss_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the two-model blend's log loss over a grid of weights to show its sensitivity to the weight."""
    true_class_probs = blend.get_true_class_probs(
        *_read_oof_and_passages(spark, folder), blend.DEFAULT_MODELS, AUTHORS
    )
    return blending.compute_loss_grid(
        true_class_probs, range(0, 101, 5)
    ).withColumnRenamed("percent", "ensemble_percent")


def blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and publish the blend weights over all models that minimise out-of-fold log loss."""
    return blend.fit_all_weights(
        *_read_oof_and_passages(spark, folder), AUTHORS, scratch_folder(spark, "blend")
    )


def blend_cross_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the blend's held-out log loss for each fold, using weights fitted on the other folds."""
    fold_results = blend.cross_validate_weights(
        *_read_oof_and_passages(spark, folder), AUTHORS
    )
    return fold_results.selectExpr(
        "fold",
        "n_rows",
        "weights[0] as ensemble_weight",
        "fit_log_loss",
        "heldout_log_loss",
    )


BLEND_EQUAL_WEIGHTS_SQL = f"""
    SELECT *, CASE WHEN dvk >= greatest(lmr, tzo) - 1e-9 THEN 'dvk' WHEN lmr >= tzo - 1e-9 THEN 'lmr' ELSE 'tzo' END
        AS predicted
    FROM (SELECT id, avg(dvk) AS dvk, avg(lmr) AS lmr, avg(tzo) AS tzo FROM {sql.imputed_probabilities("oof_probs")}
          GROUP BY id HAVING count(*) = (SELECT count(DISTINCT model) FROM oof_probs))"""

BLEND_LOSS_GRID_SQL = f"""
    WITH scored AS {sql.OOF_SCORED_PREDICTIONS}
    SELECT w::INT AS ensemble_percent, count(*) AS n_rows,
        avg({sql.log_loss("w / 100 * ensemble + (1 - w / 100) * boosted")}) AS log_loss
    FROM (SELECT a.truth AS ensemble, b.truth AS boosted, unnest(range(0, 101, 5)) AS w
          FROM scored a JOIN scored b USING (id) WHERE a.model = 'ensemble' AND b.model = 'boosted')
    GROUP BY w"""
