"""Streaming ingestion of CSV uploads into the labelled table."""

from pyspark.sql import DataFrame

from penprint.operators.copies import deduplicate
from penprint.runtime import cached
from penprint.sources import uploads
from penprint.sources.keyed import KeyedTable
from penprint.sources.outputs import VersionedOutput
from penprint.streaming.runner import StreamRun

SCHEMA = "id string, text string, author string, file_id bigint, arrived_at timestamp, position int"


def follow_labelled_uploads(csv_files: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert each micro-batch's passages by id, and quarantine its rejected files and records.

    The record with the latest ``arrived_at`` is kept, with ties broken by the highest ``file_id``, then ``position``.
    An older file processed late therefore never overwrites newer data, and replaying a file or batch is idempotent.
    """
    spark = csv_files.sparkSession
    table = KeyedTable(
        VersionedOutput(spark, run.folder, "labelled"),
        SCHEMA,
        keys=("id",),
        precedence=("arrived_at", "file_id", "position"),
    )
    quarantine = VersionedOutput(spark, run.folder, "quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(uploads.parse(batch_df, uploads.LABELLED_LAYOUT)) as parsed_df:
            table.upsert(
                uploads.filter_accepted(parsed_df).select(
                    "id", "text", "author", "file_id", "arrived_at", "position"
                )
            )
            quarantine.append_once(
                uploads.filter_rejected(parsed_df), f"batch_{batch_id}"
            )

    run.each_batch(
        deduplicate(csv_files.filter("kind = 'train'"), ["file_id"]),
        "append",
        process_batch,
    )
    return table.read().drop("position")
