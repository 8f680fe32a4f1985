"""Ingest uploads and metric events into tables, quarantining invalid files and records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.operators import events
from penprint.runtime import run_concurrently
from penprint.sources import uploads
from penprint.sources.keyed import KeyedTable
from penprint.sources.outputs import VersionedOutput

QUARANTINE = "quarantine"
# Target table for the valid records of each file kind.
TABLE_BY_KIND = {
    "train": "labelled",
    "test": "unlabelled",
    "oof": "probabilities",
    "submission": "probabilities",
}


def load_uploads(
    csv_files: DataFrame, layout: uploads.Layout, output: VersionedOutput
) -> DataFrame:
    """Parse the uploads once, publish all their tables as one version, and return the valid records.

    The version has a ``table=<name>`` partition for each table in ``TABLE_BY_KIND`` and one for the quarantine,
    which holds rejected files and records with the rejection reason.
    """
    target_table = F.when(F.isnotnull("reason"), QUARANTINE)
    for kind in layout.needed:
        target_table = target_table.when(F.col("kind") == kind, TABLE_BY_KIND[kind])
    parsed = uploads.parse(csv_files, layout).filter(
        "position is not null or reason is not null"
    )
    routed = parsed.drop("status").withColumn("table", target_table)
    with output.publish() as version_path:
        routed.write.partitionBy("table").parquet(version_path)
    published = output.read_versions([version_path], routed.schema)
    return published.filter(F.col("table") != QUARANTINE).select(
        "file_id", "kind", *layout.columns
    )


def current_metrics(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of the latest logged value per run, tag and step, with ties broken by the largest value."""
    schema = "run_id bigint, tag string, step bigint, value double, logged_at timestamp"
    output = VersionedOutput(spark, folder, "current_metrics")
    return KeyedTable(
        output,
        schema,
        keys=("run_id", "tag", "step"),
        precedence=("logged_at", "value"),
    )


def merge_metric_load(load_df: DataFrame, load_name: str, folder: str) -> None:
    """Upsert one named load of metric events. Idempotent: safe to rerun after a complete or interrupted load."""
    spark = load_df.sparkSession
    run_concurrently(
        spark,
        lambda: current_metrics(spark, folder).upsert(
            events.filter_valid_events(load_df)
        ),
        lambda: VersionedOutput(spark, folder, QUARANTINE).append_once(
            events.filter_invalid_events(load_df), load_name
        ),
    )


def _compute_load_boundaries(events_df: DataFrame, n_loads: int) -> Sequence[int]:
    min_ts, max_ts = events_df.selectExpr(
        "min(unix_micros(received_at))", "max(unix_micros(received_at))"
    ).first()
    return (
        []
        if min_ts is None
        else [min_ts + (max_ts + 1 - min_ts) * i // n_loads for i in range(n_loads + 1)]
    )


def backfill_metrics(events_df: DataFrame, folder: str, n_loads: int = 2) -> DataFrame:
    """Backfill metric events in ``n_loads`` equal ``received_at`` intervals and return the final table."""
    boundaries = _compute_load_boundaries(events_df, n_loads)
    for start, end in zip(boundaries, boundaries[1:]):
        load_df = events_df.filter(
            f"received_at >= timestamp_micros({start}) and received_at < timestamp_micros({end})"
        )
        merge_metric_load(load_df, f"{start}_{end}", folder)
    return current_metrics(events_df.sparkSession, folder).read()
