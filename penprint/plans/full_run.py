"""The full pipeline: exploration, three trainers, blending and the final model comparison.

Stages exchange data only through published files. A stage is marked as finished once all its outputs are complete,
and later runs with the same inputs and configuration skip it.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.config import RunConfig
from penprint.operators import blending, predictions
from penprint.operators.tfidf import BIGRAMS, TRIGRAMS, SharedVocabularyFitter
from penprint.plans import blend, exploration, head, report, trainers
from penprint.runtime import map_concurrently, union_all
from penprint.sources import files, handoff
from penprint.sources.corpus import open_table
from penprint.sources.outputs import VersionedOutput
from penprint.sources.results import Result
from penprint.sources.tables import read_stop_words

log = logging.getLogger(__name__)

BLENDED_MODELS = (trainers.ENSEMBLE, trainers.BOOSTED)


def _run_stage_if_needed(
    spark: SparkSession,
    folder: str,
    name: str,
    cache_key: object,
    run_stage: Callable[[], object],
) -> str:
    """Run a stage unless its last run finished with this cache key, and return its completion marker's version."""
    marker = VersionedOutput(spark, folder, f"stages/{name}")
    finished_state = {"key": cache_key, "finished": True}
    if marker.exists() and marker.notes() == finished_state:
        log.info("Stage %s is finished and is skipped.", name)
    else:
        marker.write_notes({"key": cache_key, "finished": False})
        run_stage()
        marker.write_notes(finished_state)
    return marker.current().rsplit("/", 1)[1]


def _read_published_probabilities(
    spark: SparkSession, config: RunConfig, id_type: str
) -> handoff.Probabilities:
    """Union both out-of-fold files, their blend using the published weights, and the head's holdout file if enabled."""
    folder = config.output_folder
    oof = handoff.read(spark, folder, handoff.OOF, BLENDED_MODELS, id_type)
    aligned = predictions.pivot_predictions(
        oof.rows, "model", BLENDED_MODELS, len(oof.classes)
    )
    blended = blending.with_blend(
        aligned,
        Result(spark, folder, blend.WEIGHTS).notes()["weights"],
        len(oof.classes),
    )
    dfs = [oof.rows, blended.withColumn("model", F.lit(blend.BLEND))]
    if config.with_head:
        dfs.append(
            handoff.read(spark, folder, handoff.HOLDOUT, [head.HEAD], id_type).over(
                oof.classes
            )
        )
    return handoff.Probabilities(union_all(dfs), oof.classes)


def _run_stages(
    spark: SparkSession, config: RunConfig, cache_key: str, concurrent_stages: int
) -> None:
    input_folder = config.input_folder
    output_folder = config.output_folder
    fit_vocabulary = SharedVocabularyFitter(BIGRAMS, TRIGRAMS)
    independent_stages = {
        trainers.BOOSTED: lambda: trainers.train_boosted(spark, config, fit_vocabulary),
        trainers.ENSEMBLE: lambda: trainers.train_ensemble(
            spark, config, fit_vocabulary
        ),
        exploration.REPORT: lambda: exploration.explore(
            spark, input_folder, output_folder, config.top_words
        ),
    }
    if config.with_head:
        independent_stages[head.HEAD] = lambda: head.train_head(spark, config)
    upstream_versions = map_concurrently(
        spark,
        lambda name: _run_stage_if_needed(
            spark, output_folder, name, cache_key, independent_stages[name]
        ),
        independent_stages,
        concurrent_stages,
    )
    # Use the upstream marker versions as the cache key, so the blend reruns whenever an upstream stage does.
    run_blend = partial(
        blend.blend_submissions,
        spark,
        input_folder,
        output_folder,
        output_folder,
        BLENDED_MODELS,
    )
    _run_stage_if_needed(
        spark, output_folder, blend.BLEND, upstream_versions, run_blend
    )


def run_all(
    spark: SparkSession, config: RunConfig, concurrent_stages: int = 4
) -> DataFrame:
    """Run every unfinished stage, publish the comparison, and return one row of metrics per model."""
    required_tables = [
        "train_texts",
        "test_texts",
        *(["text_vectors"] if config.with_head else []),
    ]
    inputs = {
        name: open_table(spark, config.input_folder, name) for name in required_tables
    }
    settings = [asdict(config), read_stop_words(spark, config.input_folder)]
    cache_key = files.fingerprint(
        spark, [table.path for table in inputs.values()], settings
    )
    _run_stages(spark, config, cache_key, concurrent_stages)

    train = inputs["train_texts"]
    probabilities = _read_published_probabilities(spark, config, train.id_type)
    comparison = report.publish_comparison(
        probabilities, train.rows, config.output_folder
    )
    scored_on = F.when(F.col("model") == head.HEAD, handoff.HOLDOUT).otherwise(
        handoff.OOF
    )
    return comparison.select(
        "model", scored_on.alias("scored_on"), *comparison.columns[1:]
    )
