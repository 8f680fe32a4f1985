"""Encoder job: train a classification head on precomputed passage embeddings and keep the best checkpoint."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.config import RunConfig
from penprint.errors import InputError
from penprint.functions import probabilities as P
from penprint.functions.values import is_finite_array
from penprint.models.head import EpochResult, HeadTrainer, best_epoch
from penprint.operators import predictions
from penprint.operators.events import EVAL_ACCURACY, EVAL_LOSS
from penprint.operators.labels import filter_labelled
from penprint.operators.splits import stratified_holdout, with_holdout_flag
from penprint.runtime import (
    map_concurrently,
    create_local_df,
    materialize,
    run_concurrently,
)
from penprint.sources import files, handoff
from penprint.sources.corpus import union_splits, open_table
from penprint.sources.outputs import VersionedOutput
from penprint.sources.scalar_log import ScalarLog

log = logging.getLogger(__name__)

HEAD = "head"
CHECKPOINTS = "head_checkpoints"
HOLDOUT_FRACTION = 0.1


@dataclass(frozen=True)
class _TrainingRun:
    vectors: DataFrame
    rows: DataFrame
    trainer: HeadTrainer
    results: list[EpochResult]


def _train(spark: SparkSession, config: RunConfig) -> _TrainingRun:
    passages, vectors = map_concurrently(
        spark,
        lambda name: open_table(spark, config.input_folder, name),
        ["train_texts", "text_vectors"],
    )
    valid_vectors = vectors.rows.filter(
        is_finite_array("embedding", config.embedding_width)
    ).distinct()
    examples = materialize(
        valid_vectors.join(filter_labelled(passages.rows).select("id", "author"), "id"),
        "head-examples",
    )
    holdout = stratified_holdout(examples, HOLDOUT_FRACTION, config.seed)
    if not holdout.n_rows:
        raise InputError(
            f"No labelled passage has an embedding of {config.embedding_width} finite values."
        )
    split_examples = with_holdout_flag(examples, holdout)
    run_key = files.fingerprint(
        spark, [passages.path, vectors.path], [astuple(holdout), config.embedding_width]
    )
    checkpoints = VersionedOutput(spark, config.output_folder, CHECKPOINTS)
    trainer = HeadTrainer(
        split_examples, holdout, config.embedding_width, checkpoints, run_key
    )
    results = trainer.train(config.budget.epochs)
    ScalarLog(spark, config.output_folder).append_values(
        (HEAD, tag, result.epoch, result.n_validation, value)
        for result in results
        for tag, value in (
            (EVAL_ACCURACY, result.accuracy),
            (EVAL_LOSS, result.log_loss),
        )
    )
    return _TrainingRun(valid_vectors, split_examples, trainer, results)


def train_epochs(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Train the head, or resume an interrupted run, and return each epoch's validation metrics."""
    results = _train(spark, config).results
    rows = [(*astuple(result), result is best_epoch(results)) for result in results]
    return create_local_df(spark, rows, f"{EpochResult.SCHEMA}, is_best boolean")


def train_head(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Train the head, reload its best checkpoint, and publish held-out probabilities and a submission.

    Returns one row per split, passage and class. Test passages without a valid embedding get uniform probabilities.
    """
    test_ids = open_table(spark, config.input_folder, "test_texts").rows.select("id")
    training_run = _train(spark, config)
    epoch = best_epoch(training_run.results).epoch
    head = training_run.trainer.load(epoch)
    train_probs = head.score(training_run.rows).select("id", "held_out", "probs")
    test_probs = head.score(test_ids.join(training_run.vectors, "id", "left")).select(
        "id",
        F.lit(False).alias("held_out"),
        F.coalesce("probs", P.uniform(len(head.classes))).alias("probs"),
    )
    test_probs = materialize(test_probs, "head-submission")
    run_concurrently(
        spark,
        lambda: log.info(
            "Kept checkpoint: %s", training_run.trainer.evaluate(head, epoch)
        ),
        lambda: handoff.write(
            train_probs.filter("held_out"),
            head.classes,
            config.output_folder,
            handoff.HOLDOUT,
            HEAD,
        ),
        lambda: handoff.write(
            test_probs, head.classes, config.output_folder, handoff.SUBMISSION, HEAD
        ),
    )
    exploded = predictions.explode_probs_to_rows(
        union_splits(train_probs, test_probs), head.classes
    )
    return exploded.select("split", "id", "candidate", "held_out", "probability")
