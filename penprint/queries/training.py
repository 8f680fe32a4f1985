"""Queries that train and cross-validate classifiers.

These queries do not sample rows or truncate texts. By default, boosting and hyperparameter search use the ``QUICK``
budget, which is recorded in their outputs. Pass ``Budget()`` for the full budget.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.config import QUICK, Budget, RunConfig
from penprint.models.boosting import BoostedTrees
from penprint.operators.featurizer import build_sparse_featurizer
from penprint.operators.predictions import explode_probs_to_rows
from penprint.plans import (
    attribution,
    blend,
    delivered,
    full_run,
    head,
    resumable,
    studies,
    trainers,
)
from penprint.runtime import scratch_folder, run_concurrently
from penprint.sources import handoff
from penprint.sources.corpus import union_splits
from penprint.sources.tables import read_stop_words, read_texts


def _new_run_config(
    spark: SparkSession, folder: str, name: str, budget: Budget = QUICK
) -> RunConfig:
    return RunConfig(folder, scratch_folder(spark, name), budget=budget)


def ensemble_train_job(
    spark: SparkSession, folder: str, budget: Budget = QUICK
) -> DataFrame:
    """Train the baseline: a cross-validated ensemble on style features and TF-IDF."""
    return trainers.train_ensemble(
        spark, _new_run_config(spark, folder, "ensemble", budget)
    )


def boosted_train_job(
    spark: SparkSession, folder: str, budget: Budget = QUICK
) -> DataFrame:
    """Tune hyperparameters, then train five boosted-tree fold models on style and latent features."""
    return trainers.train_boosted(
        spark, _new_run_config(spark, folder, "boosted", budget)
    )


def encoder_head_job(
    spark: SparkSession, folder: str, budget: Budget = QUICK
) -> DataFrame:
    """Train a classification head on stored encoder vectors with a 10% holdout, keeping the best epoch."""
    return head.train_head(spark, _new_run_config(spark, folder, "head", budget))


def full_run_job(spark: SparkSession, folder: str, budget: Budget = QUICK) -> DataFrame:
    """Run the end-to-end pipeline: exploration, three trainers, blending and the model comparison report."""
    return full_run.run_all(spark, _new_run_config(spark, folder, "full-run", budget))


def feature_ablation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate the same learner with and without style features to measure their gain over TF-IDF alone."""
    output_folder = scratch_folder(spark, "ablation")
    return studies.ablate_style(
        read_texts(spark, folder), read_stop_words(spark, folder), output_folder
    )


def linear_oof(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-fold probabilities of the ensemble's linear model."""
    featurizer = build_sparse_featurizer(read_stop_words(spark, folder), log_style=True)
    return studies.cross_validate_text(read_texts(spark, folder), featurizer)


def linear_oof_within_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``linear_oof``, but refit the vocabulary and IDF per fold to measure the leakage from fitting them once."""
    featurizer = build_sparse_featurizer(read_stop_words(spark, folder), log_style=True)
    return studies.cross_validate_text_strictly(read_texts(spark, folder), featurizer)


def boosted_style_oof(
    spark: SparkSession, folder: str, budget: Budget = QUICK
) -> DataFrame:
    """Return the out-of-fold probabilities of boosted trees trained on only the ten style features."""
    estimator = BoostedTrees(budget.boosted_rounds, learning_rate=0.3, max_depth=2)
    return studies.cross_validate_style(
        read_texts(spark, folder), read_stop_words(spark, folder), estimator
    )


def document_language_oof(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate the text classifier on long documents, using their language as the label."""
    documents = read_texts(spark, folder, "documents").filter("lang is not null")
    documents = documents.selectExpr("doc_id as id", "text", "lang as author")
    return studies.cross_validate_text(
        documents, build_sparse_featurizer(stop_words=None)
    ).withColumnRenamed("id", "doc_id")


def hyperparameter_search(
    spark: SparkSession, folder: str, budget: Budget = QUICK
) -> DataFrame:
    """Run a three-fold search over boosted-tree hyperparameters and return all trials."""
    return trainers.search_settings(
        spark, _new_run_config(spark, folder, "search", budget)
    ).drop("folds")


def early_stopping_fit(
    spark: SparkSession, folder: str, budget: Budget = Budget()
) -> DataFrame:
    """Fit boosted trees on the style features with early stopping on a validation fold; return the learning curve."""
    estimator = BoostedTrees(budget.search_rounds, learning_rate=0.3, max_depth=2)
    passages = read_texts(spark, folder)
    return studies.style_learning_curve(
        passages, read_stop_words(spark, folder), estimator, budget.patience
    )


def head_epoch_metrics(
    spark: SparkSession, folder: str, budget: Budget = QUICK
) -> DataFrame:
    """Return the classification head's holdout metrics per epoch, with the best epoch flagged."""
    return head.train_epochs(spark, _new_run_config(spark, folder, "head", budget))


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a classifier, then reload it and predict the author of every unlabelled passage."""
    output_folder = scratch_folder(spark, "attribution")
    attribution.train_classifier(spark, folder, output_folder)
    predictions = attribution.attribute(spark, folder, output_folder, output_folder)
    return predictions.withColumnRenamed("probs", "probabilities")


def saved_models_predict_job(
    spark: SparkSession, folder: str, budget: Budget = QUICK
) -> DataFrame:
    """Train, blend and save both models, then reload them, score all passages and join the submitted probabilities."""
    config = _new_run_config(spark, folder, "saved-models", budget)
    output_folder = config.output_folder
    run_concurrently(
        spark,
        lambda: trainers.train_ensemble(spark, config),
        lambda: trainers.train_boosted(spark, config),
    )
    blend.blend_submissions(spark, folder, output_folder, output_folder)

    saved_blend = attribution.SavedBlend(spark, output_folder)
    train, test = run_concurrently(
        spark,
        lambda: saved_blend.predict(
            read_texts(spark, folder), output_folder, "train_prediction"
        ),
        lambda: saved_blend.predict(
            read_texts(spark, folder, "test_texts"), output_folder
        ),
    )
    submissions = handoff.read(spark, output_folder, handoff.SUBMISSION).rows.replace(
        blend.FINAL_BLEND, blend.BLEND, "model"
    )
    test = test.join(
        submissions.withColumnRenamed("probs", "submitted"), ["model", "id"], "left"
    )
    return explode_probs_to_rows(union_splits(train, test), saved_blend.classes).select(
        "model",
        "split",
        "id",
        "candidate",
        "probability",
        F.get("submitted", "position").alias("submitted"),
        F.lit(saved_blend.weights[trainers.ENSEMBLE]).alias("ensemble_weight"),
    )


def csv_to_submission_job(
    spark: SparkSession, folder: str, budget: Budget = QUICK
) -> DataFrame:
    """Train the ensemble on uploaded CSV files and return its probabilities keyed by the original ids."""
    return delivered.train_from_uploads(
        spark, _new_run_config(spark, folder, "delivered", budget)
    )


def resume_unfinished_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Stop cross-validation after three folds, resume it in a second run, and return both runs' probabilities."""
    config = _new_run_config(spark, folder, "resumable")
    interim = resumable.train_pending_folds(spark, config, only=range(3))
    final = resumable.train_pending_folds(spark, config)
    joined = final.rows.join(interim.rows.selectExpr("id", "probs as interim"), "id")
    return explode_probs_to_rows(joined, final.classes).select(
        "id",
        "candidate",
        "fold",
        F.get("interim", "position").alias("interim_probability"),
        "probability",
    )
