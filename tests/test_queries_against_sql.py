"""Check every query expressible in SQL against its reference SQL, on generated tables and on edge cases."""

import pytest

from penprint.queries import (
    blending,
    encoder,
    evaluation,
    exploration,
    features,
    splits,
    streams,
    tables,
    tuning,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    exploration.eda_report_job: exploration.EDA_REPORT_SQL,
    exploration.class_distribution: exploration.CLASS_DISTRIBUTION_SQL,
    exploration.length_box_summary: exploration.LENGTH_BOX_SUMMARY_SQL,
    exploration.style_box_summary: exploration.STYLE_BOX_SUMMARY_SQL,
    exploration.length_outliers: exploration.LENGTH_OUTLIERS_SQL,
    exploration.length_box_by_work: exploration.LENGTH_BOX_BY_WORK_SQL,
    exploration.word_frequencies: exploration.WORD_FREQUENCIES_SQL,
    exploration.top_words: exploration.TOP_WORDS_SQL,
    exploration.top_words_by_work: exploration.TOP_WORDS_BY_WORK_SQL,
    exploration.distinctive_words: exploration.DISTINCTIVE_WORDS_SQL,
    exploration.feature_correlations: exploration.FEATURE_CORRELATIONS_SQL,
    exploration.style_profile_by_author: exploration.STYLE_PROFILE_BY_AUTHOR_SQL,
    tables.text_table_checks: tables.TEXT_TABLE_CHECKS_SQL,
    tables.handoff_checks: tables.HANDOFF_CHECKS_SQL,
    tables.oof_repair_export: tables.REPAIRED_OOF_SQL,
    tables.submission_export: tables.COMPLETE_SUBMISSIONS_SQL,
    tables.fold_average_submission: tables.FOLD_AVERAGE_SQL,
    features.text_stats: features.TEXT_STATS_SQL,
    features.clean_text: features.CLEAN_TEXT_SQL,
    features.word_tokens: features.WORD_TOKENS_SQL,
    features.ngram_counts: features.NGRAM_COUNTS_SQL,
    features.document_frequencies: features.DOCUMENT_FREQUENCIES_SQL,
    features.tfidf_vocabularies: features.TFIDF_VOCABULARIES_SQL,
    features.tfidf_bigrams: features.TFIDF_BIGRAMS_SQL,
    features.tfidf_trigrams: features.TFIDF_TRIGRAMS_SQL,
    features.tfidf_within_folds: features.TFIDF_WITHIN_FOLDS_SQL,
    features.vocabulary_coverage: features.VOCABULARY_COVERAGE_SQL,
    features.stats_tfidf_features: features.STATS_TFIDF_FEATURES_SQL,
    splits.label_encoding: splits.LABEL_ENCODING_SQL,
    encoder.logits_to_probabilities: encoder.LOGITS_TO_PROBABILITIES_SQL,
    encoder.checkpoint_metrics: encoder.CHECKPOINT_METRICS_SQL,
    encoder.best_checkpoint_submission: encoder.BEST_CHECKPOINT_SUBMISSION_SQL,
    encoder.batch_score_vectors: encoder.VECTOR_SCORES_SQL,
    evaluation.metrics_report_job: evaluation.MODEL_METRICS_SQL,
    evaluation.predicted_authors: evaluation.PREDICTED_AUTHORS_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.per_author_f1: evaluation.PER_AUTHOR_F1_SQL,
    evaluation.fold_log_loss: evaluation.FOLD_LOG_LOSS_SQL,
    evaluation.metrics_by_length: evaluation.METRICS_BY_LENGTH_SQL,
    evaluation.metrics_by_work: evaluation.METRICS_BY_WORK_SQL,
    evaluation.calibration_by_confidence: evaluation.CALIBRATION_BY_CONFIDENCE_SQL,
    evaluation.holdout_comparison: evaluation.HOLDOUT_COMPARISON_SQL,
    evaluation.model_pair_comparison: evaluation.MODEL_PAIR_COMPARISON_SQL,
    blending.blend_equal_weights: blending.BLEND_EQUAL_WEIGHTS_SQL,
    blending.blend_loss_grid: blending.BLEND_LOSS_GRID_SQL,
    tuning.early_stopping_rounds: tuning.EARLY_STOPPING_ROUNDS_SQL,
    tuning.trial_mean_loss: tuning.TRIAL_MEAN_LOSS_SQL,
    tuning.best_trial: tuning.BEST_TRIAL_SQL,
    tuning.best_step_per_run: tuning.BEST_STEP_PER_RUN_SQL,
    tuning.scalar_log_upsert: tuning.CURRENT_METRICS_SQL,
    streams.stream_text_features: streams.TEST_FEATURES_SQL,
    streams.stream_author_profile: streams.AUTHOR_PROFILE_SQL,
    streams.stream_top_words: exploration.TOP_WORDS_SQL,
    streams.stream_vector_scoring: streams.USABLE_VECTOR_SCORES_SQL,
    streams.stream_blend: streams.EVEN_BLEND_SQL,
    streams.stream_model_metrics: evaluation.MODEL_METRICS_SQL,
    streams.stream_hourly_metrics: streams.HOURLY_METRICS_SQL,
}


@pytest.mark.parametrize("data", ["small", "awkward"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
