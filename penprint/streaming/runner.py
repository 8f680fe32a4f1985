"""Run streaming queries with checkpointing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from penprint.runtime import is_local, session_settings
from penprint.sources.outputs import VersionedOutput

# Duplicates and join matches can arrive arbitrarily late, so state never expires and is kept on disk, not on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
RETAINED_SNAPSHOTS = 3
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return ``ROCKSDB_STATE_CONF`` defaults for unset keys; in local mode, cap state partitions at the core count."""
    settings = {
        key: value
        for key, value in ROCKSDB_STATE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    if is_local(spark):
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
                spark.sparkContext.defaultParallelism,
            )
        )
    return settings


@dataclass(frozen=True)
class StreamRun:
    """The output and checkpoint folder and the trigger interval of one streaming query.

    Without an ``interval`` the query processes all available data and stops; with one, such as '1 minute', it
    runs until it is stopped. Restarting it with the same folder resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``batch_fn`` with each micro-batch and its id. The last batch may be replayed after a failure."""
        self._run(
            stream_df,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_fn),
        )

    def append(
        self, stream_df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append each row exactly once to a Parquet table, and return the table."""
        path = f"{self.folder}/{name}"
        self._run(
            stream_df,
            stream_df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", path),
        )
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)

    def publish_state(
        self,
        aggregate_df: DataFrame,
        name: str,
        transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Publish a full snapshot of a small streaming aggregate after each micro-batch, and return the latest one."""
        output = VersionedOutput(aggregate_df.sparkSession, self.folder, name)

        def publish_snapshot(snapshot_df: DataFrame, _: int) -> None:
            output.write_table(transform_fn(snapshot_df))
            output.retire(RETAINED_SNAPSHOTS)

        self.each_batch(aggregate_df, "complete", publish_snapshot)
        return output.read_table(transform_fn(aggregate_df).schema)

    def _run(self, stream_df: DataFrame, writer: DataStreamWriter) -> None:
        spark = stream_df.sparkSession
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        with session_settings(spark, _state_settings(spark)):
            query = (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
