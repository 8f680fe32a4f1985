"""Validate and aggregate the metric events logged by training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.functions.values import is_finite
from penprint.operators.copies import deduplicate

EVAL_LOSS = "eval/log_loss"
EVAL_ACCURACY = "eval/accuracy"


def filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(is_finite("value")).select(
        "run_id", "tag", "step", "value", "logged_at"
    )


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return the events with a null or non-finite value, adding a ``reason`` column."""
    reason = "case when value is null then 'missing' when isnan(value) then 'not_a_number' else 'infinite' end"
    return events.filter(~is_finite("value")).withColumn("reason", F.expr(reason))


def select_best_checkpoints(events: DataFrame) -> DataFrame:
    """Return each run's step with the lowest validation loss, and its accuracy, using the latest values per step."""

    def latest_value(tag: str, alias: str):
        return F.expr(
            f"max(if(tag = '{tag}', struct(logged_at, value), null)).value as {alias}"
        )

    step_metrics_df = (
        filter_valid_events(events)
        .filter(F.col("tag").isin(EVAL_LOSS, EVAL_ACCURACY))
        .groupBy("run_id", F.col("step").alias("best_step"))
        .agg(
            latest_value(EVAL_LOSS, "log_loss"), latest_value(EVAL_ACCURACY, "accuracy")
        )
    )
    return (
        step_metrics_df.filter("log_loss is not null")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_checkpoints"),
            F.expr("min(struct(log_loss, best_step, accuracy)) as best"),
        )
        .select(
            "run_id",
            "n_checkpoints",
            "best.best_step",
            "best.log_loss",
            "best.accuracy",
        )
    )


def summarise_hourly(events: DataFrame) -> DataFrame:
    """Compute count, mean, min and max of distinct events per run, tag and UTC hour, in batch or streaming mode."""
    hour_start = F.expr(
        "timestamp_micros(unix_micros(logged_at) - pmod(unix_micros(logged_at), 3600000000))"
    )
    # Adding zero normalises -0.0 to 0.0; the streaming state store would otherwise treat them as different keys.
    valid_df = filter_valid_events(events).withColumn("value", F.expr("value + 0d"))
    return (
        deduplicate(valid_df, valid_df.columns)
        .groupBy("run_id", "tag", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_events"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
