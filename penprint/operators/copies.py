"""Deduplicate rows that were delivered more than once."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", [np.arange(len(batch))]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )["_row_min"]
        yield (
            batch
            if len(first_indices) == len(batch)
            else batch.take(first_indices.to_numpy())
        )


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming that rows with equal keys are exact duplicates.

    Streaming queries keep their keys in state indefinitely. Spark does no map-side combine on streaming rows, so
    each Arrow batch is deduplicated before the shuffle; otherwise a heavily redelivered row would overload one task.
    """
    if not df.isStreaming:
        return df.distinct()
    keys = list(keys)
    return df.mapInArrow(
        lambda batches: _deduplicate_batches(batches, keys), df.schema
    ).dropDuplicates(keys)
