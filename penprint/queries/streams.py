"""Streaming queries. Each processes all available files of its source table and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from penprint.operators.featurizer import build_sparse_featurizer
from penprint.operators.predictions import expand_probs_to_columns
from penprint.plans import attribution
from penprint.queries import shared_sql as sql
from penprint.queries.encoder import VECTOR_SCORES_SQL, load_saved_head
from penprint.queries.features import STATS_TFIDF_FEATURES_SQL
from penprint.runtime import scratch_folder
from penprint.sources import handoff
from penprint.sources.tables import (
    AUTHORS,
    read_stop_words,
    read_table,
    read_texts,
    stream_table,
    stream_texts,
)
from penprint.streaming import deliveries, monitoring, profiles, scoring
from penprint.streaming.runner import StreamRun


def _new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(scratch_folder(spark, "stream"))


def stream_csv_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming uploads into the labelled table, with later uploads overwriting earlier passages."""
    return deliveries.follow_labelled_uploads(
        stream_table(spark, folder, "csv_files"), _new_run(spark)
    )


def stream_text_features(spark: SparkSession, folder: str) -> DataFrame:
    """Featurize incoming passages using a pre-fitted vocabulary."""
    featurizer = build_sparse_featurizer(read_stop_words(spark, folder)).fit(
        read_texts(spark, folder)
    )
    return scoring.stream_features(
        stream_texts(spark, folder, "test_texts"), featurizer, _new_run(spark)
    )


def stream_author_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the class balance and passage length per author as labelled passages arrive."""
    return profiles.follow_author_profile(
        stream_texts(spark, folder, "train_texts"), _new_run(spark)
    )


def stream_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each author's 15 most frequent words as labelled passages arrive."""
    passages = stream_texts(spark, folder, "train_texts")
    return profiles.follow_top_words(
        passages, read_stop_words(spark, folder), _new_run(spark)
    )


def stream_text_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the authors of incoming passages with a saved classifier."""
    run = _new_run(spark)
    attribution.train_classifier(spark, folder, run.folder)
    classifier = attribution.load_classifier(spark, run.folder)
    return scoring.stream_predictions(
        stream_texts(spark, folder, "test_texts"), classifier, run
    )


def stream_vector_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming encoder vectors once per passage, quarantining invalid vectors."""
    head = load_saved_head(spark, folder)
    return scoring.stream_vector_scores(
        stream_table(spark, folder, "text_vectors"), head, _new_run(spark)
    )


def stream_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Blend the ensemble and boosted predictions with equal weights once both models have scored a passage."""
    predictions = handoff.filter_final_predictions(
        handoff.pack_probabilities(stream_table(spark, folder, "test_probs"), AUTHORS)
    )
    blended = scoring.follow_blend(
        predictions, {"ensemble": 0.5, "boosted": 0.5}, len(AUTHORS), _new_run(spark)
    )
    return expand_probs_to_columns(blended, AUTHORS)


def stream_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the model comparison metrics as each fold's probabilities arrive."""
    oof = handoff.pack_probabilities(stream_table(spark, folder, "oof_probs"), AUTHORS)
    return monitoring.follow_model_metrics(
        oof, read_table(spark, folder, "train_texts"), AUTHORS, _new_run(spark)
    )


def stream_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each run's logged metrics by hour, including late events."""
    return monitoring.follow_hourly_metrics(
        stream_table(spark, folder, "scalar_events"), _new_run(spark)
    )


TEST_FEATURES_SQL = f"SELECT id, feature_index, value FROM ({STATS_TFIDF_FEATURES_SQL}) WHERE split = 'test'"

AUTHOR_PROFILE_SQL = f"""
    SELECT author, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS percent,
        avg(length(text)) AS mean_chars, avg(len({sql.WORDS})) FILTER (text IS NOT NULL) AS mean_words
    FROM train_texts WHERE author IS NOT NULL GROUP BY author"""

USABLE_VECTOR_SCORES_SQL = (
    f"SELECT * FROM ({VECTOR_SCORES_SQL}) WHERE predicted IS NOT NULL"
)

EVEN_BLEND_SQL = f"""
    SELECT id, avg(dvk) AS dvk, avg(lmr) AS lmr, avg(tzo) AS tzo FROM {sql.imputed_probabilities("test_probs")}
    WHERE fold = -1 AND model IN ('ensemble', 'boosted') GROUP BY id HAVING count(*) = 2"""

HOURLY_METRICS_SQL = """
    SELECT run_id, tag, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start, count(*) AS n_events,
        avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM scalar_events WHERE isfinite(value)) GROUP BY ALL"""
