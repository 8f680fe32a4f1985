"""Resumable cross-validation that checkpoints each fold and can publish partial results."""

import logging
from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from penprint.config import RunConfig
from penprint.models.crossval import FoldedData
from penprint.models.linear import Linear
from penprint.models.training import ClassPriorScorer, Learner
from penprint.operators.featurizer import build_sparse_featurizer
from penprint.operators.labels import filter_labelled
from penprint.operators.splits import Split, stratified_folds
from penprint.runtime import map_concurrently, run_concurrently
from penprint.sources import files, handoff
from penprint.sources.corpus import open_table
from penprint.sources.outputs import VersionedOutput
from penprint.sources.tables import read_stop_words

log = logging.getLogger(__name__)


def _load_or_prepare_folds(
    spark: SparkSession, config: RunConfig, progress_folder: str
) -> tuple[FoldedData, str]:
    """Return the cached features and folds for these inputs and their cache key, computing them on a cache miss."""
    train = open_table(spark, config.input_folder, "train_texts")
    stop_words = read_stop_words(spark, config.input_folder)
    cache_key = files.fingerprint(
        spark, [train.path], [stop_words, config.seed, config.n_folds]
    )
    output = VersionedOutput(spark, progress_folder, "features")
    if not output.versions(cache_key):
        featurizer, folds = run_concurrently(
            spark,
            lambda: build_sparse_featurizer(stop_words, log_style=True).fit(
                train.texts
            ),
            lambda: stratified_folds(train.rows, config.n_folds, config.seed),
        )
        features = featurizer.transform(filter_labelled(train.texts)).select(
            "id", "author", "features"
        )
        with output.publish(asdict(folds), cache_key) as version_path:
            features.write.parquet(version_path)
    version_path = output.versions(cache_key)[-1]
    return (
        FoldedData(
            spark.read.parquet(version_path), Split(**output.notes(version_path))
        ),
        cache_key,
    )


def train_pending_folds(
    spark: SparkSession,
    config: RunConfig,
    model: str = "linear",
    learner: Learner = Linear(),
    only: Collection[int] | None = None,
) -> handoff.Probabilities:
    """Train the pending folds, optionally restricted to those in ``only``, and publish the out-of-fold file.

    Each fold's probabilities are saved as soon as it finishes and are never recomputed. Rows in folds that are
    still pending afterwards get uniform probabilities. The returned rows also include a ``fold`` column.
    """
    progress_folder = f"{config.output_folder}/progress/{model}"
    data, data_key = _load_or_prepare_folds(spark, config, progress_folder)
    cache_key = files.fingerprint(spark, [], [data_key, repr(learner)])
    outputs = [
        VersionedOutput(spark, progress_folder, f"fold_{fold}")
        for fold in range(config.n_folds)
    ]

    def get_pending_folds() -> list[int]:
        return [
            fold
            for fold, output in enumerate(outputs)
            if not output.versions(cache_key)
        ]

    folds_to_train = [
        fold for fold in get_pending_folds() if only is None or fold in only
    ]
    map_concurrently(
        spark,
        lambda fold: outputs[fold].append_once(
            data.predict_fold(learner, fold), cache_key
        ),
        folds_to_train,
        data.n_slots,
    )

    classes = data.folds.classes
    pending_folds = get_pending_folds()
    if pending_folds:
        log.warning(
            "Folds %s of %s are unfinished; their rows get equal probabilities.",
            pending_folds,
            model,
        )
    pending_df = data.rows.filter(F.col("fold").isin(pending_folds))
    pending_df = ClassPriorScorer([1] * len(classes)).score(
        pending_df.select("id", "fold")
    )
    completed_paths = [
        version_path
        for output in outputs
        for version_path in output.versions(cache_key)[-1:]
    ]
    oof_df = (
        spark.read.schema(pending_df.schema)
        .parquet(*completed_paths)
        .unionByName(pending_df)
    )
    handoff.write(oof_df, classes, config.output_folder, handoff.OOF, model)
    return handoff.Probabilities(
        oof_df.select(F.lit(model).alias("model"), "*"), classes
    )
