"""Queries over hyperparameter search and training history: learning curves, trials and the metric log."""

from pyspark.sql import DataFrame, SparkSession

from penprint.operators import curves, events
from penprint.plans import ingest
from penprint.runtime import scratch_folder
from penprint.sources.tables import read_table


def early_stopping_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the early stopping point of each recorded learning curve, using a patience of 50 rounds."""
    return curves.stopping_points(read_table(spark, folder, "search_rounds"))


def trial_mean_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's best loss averaged over its folds, with the running minimum per study."""
    return curves.with_best_so_far(
        curves.trial_scores(read_table(spark, folder, "search_rounds"))
    )


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's best trial, with the hyperparameters to use for final training."""
    scores = curves.trial_scores(read_table(spark, folder, "search_rounds"))
    return curves.study_winners(scores, read_table(spark, folder, "search_trials"))


def best_step_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's best checkpoint by validation log loss, with its accuracy."""
    return events.select_best_checkpoints(read_table(spark, folder, "scalar_events"))


def scalar_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert logged events into the metric table, so a restarted run's new values replace its old ones."""
    return ingest.backfill_metrics(
        read_table(spark, folder, "scalar_events"), scratch_folder(spark, "metrics")
    )


EARLY_STOPPING_ROUNDS_SQL = """
    WITH counted AS (SELECT DISTINCT * FROM search_rounds WHERE isfinite(val_loss)),
    improving AS (
        SELECT * FROM counted
        QUALIFY coalesce(val_loss < min(val_loss) OVER (PARTITION BY study_id, trial_id, fold ORDER BY boost_round
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
    settled AS (
        SELECT * FROM improving
        QUALIFY coalesce(lead(boost_round) OVER (PARTITION BY study_id, trial_id, fold ORDER BY boost_round)
            > boost_round::BIGINT + 50, true)),
    best AS (
        SELECT study_id, trial_id, fold, min(boost_round) AS best_round, arg_min(val_loss, boost_round) AS best_loss
        FROM settled GROUP BY ALL)
    SELECT study_id, trial_id, fold, best_round, best_loss,
        bool_or(boost_round >= best_round::BIGINT + 50) AS stopped_early,
        count(*) FILTER (boost_round > best_round::BIGINT + 50) AS n_wasted
    FROM best JOIN counted USING (study_id, trial_id, fold) GROUP BY ALL"""

TRIAL_MEAN_LOSS_SQL = f"""
    SELECT *, min(if(n_folds >= 3, mean_loss, NULL)) OVER (PARTITION BY study_id ORDER BY trial_id) AS best_so_far
    FROM (SELECT study_id, trial_id, count(*)::INT AS n_folds, avg(best_loss) AS mean_loss
          FROM ({EARLY_STOPPING_ROUNDS_SQL}) GROUP BY ALL)"""

BEST_TRIAL_SQL = f"""
    WITH complete AS (
        SELECT *, count(*) OVER study AS n_complete, min(mean_loss) OVER study AS lowest
        FROM ({TRIAL_MEAN_LOSS_SQL}) WHERE n_folds >= 3 WINDOW study AS (PARTITION BY study_id))
    SELECT study_id, trial_id, n_complete, mean_loss,
        params.learning_rate, params.max_depth, params.row_share, params.feature_share, params.min_gain
    FROM complete LEFT JOIN (SELECT trial_id, params FROM search_trials) USING (trial_id)
    WHERE mean_loss - lowest <= 1e-9 QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY trial_id) = 1"""

CURRENT_METRICS_SQL = """
    SELECT run_id, tag, step, value, logged_at FROM scalar_events WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY run_id, tag, step ORDER BY logged_at DESC, value DESC) = 1"""

BEST_STEP_PER_RUN_SQL = f"""
    WITH latest AS ({CURRENT_METRICS_SQL})
    SELECT run_id, count(*) OVER (PARTITION BY run_id) AS n_checkpoints, step AS best_step,
        losses.value AS log_loss, accuracies.value AS accuracy
    FROM (FROM latest WHERE tag = 'eval/log_loss') losses
        LEFT JOIN (FROM latest WHERE tag = 'eval/accuracy') accuracies USING (run_id, step)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY losses.value, step) = 1"""
