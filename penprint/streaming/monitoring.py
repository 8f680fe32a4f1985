"""Streaming metrics for monitoring training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from penprint.operators import events, metrics
from penprint.runtime import bucketed
from penprint.sources.keyed import KeyedTable
from penprint.sources.outputs import VersionedOutput
from penprint.streaming.runner import StreamRun


def follow_model_metrics(
    oof_df: DataFrame, passages: DataFrame, classes: Sequence[str], run: StreamRun
) -> DataFrame:
    """Publish each model's cumulative metrics after every micro-batch.

    The labels are written once, bucketed by id, so the join only shuffles the micro-batch side.
    """
    with bucketed(metrics.get_true_labels(passages, classes), "id") as labels_df:
        evaluated_df = metrics.evaluate_predictions(
            oof_df.select("model", "id", "probs"), labels_df, len(classes)
        )
        class_counts_df = metrics.aggregate_class_counts(evaluated_df, ["model"])
        return run.publish_state(
            class_counts_df,
            "comparison",
            lambda df: metrics.summarise_class_counts(df, ["model"]),
        )


def follow_hourly_metrics(logged: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert one row per run, tag and hour, including events that arrive arbitrarily late."""
    hourly_df = events.summarise_hourly(logged)
    # An hour's event count increases with every update, so the highest count identifies its latest row.
    table = KeyedTable(
        VersionedOutput(logged.sparkSession, run.folder, "hourly_metrics"),
        hourly_df.schema,
        keys=("run_id", "tag", "hour_start"),
        precedence=("n_events",),
    )
    run.each_batch(hourly_df, "update", lambda batch_df, _: table.upsert(batch_df))
    return table.read()
