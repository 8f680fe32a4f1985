"""Blocking for the similarity join: group shingle sets into disjoint neighbourhoods that no similar pair spans.

Both steps are exact filters on the part keys from ``shingles``. The first prunes documents with too many exclusive keys
(keys that no other document has) to match anything, which is most of a corpus. The second connects each remaining set
to the sets that share its rarest keys.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from penprint.llm.components import connected_components
from penprint.llm.ragged import (
    to_list_array,
    bounded_slices,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
)
from penprint.llm.shingles import (
    level_range,
    max_differences,
    iter_part_keys,
    compute_shingle_sets,
)
from penprint.llm.texts import iter_text_blocks, sanitize_text, map_text_blocks
from penprint.runtime import broadcast_if_small, materialize

KEYS_PER_BUCKET = 2 << 20
KEYS_PER_PACKET = 1 << 20
SHINGLES_PER_BATCH = 1 << 19


def compute_set_sizes(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return (id, size, slack, n_levels) per distinct (id, text). ``slack`` bounds the differences from a similar set."""

    def compute_size_columns(texts: pa.Array) -> list[np.ndarray]:
        _, sizes = compute_shingle_sets(texts, width)
        min_level, max_level = level_range(sizes, threshold)
        return [sizes, max_differences(sizes, threshold), max_level - min_level + 1]

    return (
        map_text_blocks(
            docs,
            "text",
            compute_size_columns,
            "size bigint, slack bigint, n_levels int",
        )
        .drop("text")
        .distinct()
    )


def _sort_and_flag_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of the keys and, in that order, masks for run starts and for keys that occur only once."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    return order, is_run_start, is_run_start & np.roll(is_run_start, -1)


def _pack_by_bucket(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket with a list of values for each column. The 64-bit ``hashes`` must be ascending."""
    buckets, lengths = np.unique(
        ((hashes >> 32) * n_buckets >> 32).astype(np.int32), return_counts=True
    )
    return pa.record_batch(
        {"bucket": buckets}
        | {name: to_list_array(values, lengths) for name, values in columns.items()}
    )


def _flatten_packets(packets: pa.Table) -> list[np.ndarray]:
    return [
        column.combine_chunks().flatten().to_numpy() for column in packets.columns[1:]
    ]


def _build_key_packets(
    ids: np.ndarray, levels: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack distinct keys and their document ids by bucket. A key repeated in this batch is emitted once, with level 0.

    Keys are truncated to their low 32 bits within a bucket. A collision only makes a key look shared, so it cannot
    cause a false negative.
    """
    order, is_run_start, is_unique = _sort_and_flag_runs(keys.view(np.uint64))
    order = order[is_run_start]
    is_unique = is_unique[is_run_start]
    ids = ids[order] * is_unique
    levels = levels[order] * is_unique
    keys = keys[order]
    return _pack_by_bucket(
        keys.view(np.uint64),
        n_buckets,
        ids=ids,
        levels=levels,
        values=keys.astype(np.int32),
    )


def _sum_counts(ids: np.ndarray, levels: np.ndarray, counts: np.ndarray) -> pa.Table:
    groups = pa.table({"id": ids, "level": levels, "n": counts}).group_by(
        ["id", "level"], use_threads=False
    )
    return groups.aggregate([("n", "sum")])


def _count_exclusive_keys(packets: pa.Table, n_buckets: int) -> pa.Table:
    """Count a bucket's exclusive keys per document and level, and re-bucket the counts by document id.

    The counts do not depend on how the keys were packed, so they are deterministic under task retries.
    """
    ids, levels, keys = _flatten_packets(packets)
    order, _, is_unique = _sort_and_flag_runs(keys)
    exclusive_idx = order[is_unique & (levels[order] > 0)]
    counts = _sum_counts(
        ids[exclusive_idx], levels[exclusive_idx], np.ones(len(exclusive_idx), np.int8)
    )
    ids, levels, n_exclusive = (
        column.to_numpy()
        for column in counts.take(
            np.argsort(splitmix64(counts["id"].to_numpy()))
        ).columns
    )
    return pa.table(
        _pack_by_bucket(
            splitmix64(ids),
            n_buckets,
            ids=ids,
            levels=levels,
            values=n_exclusive.astype(np.int32),
        )
    )


def _min_exclusive_key_counts(packets: pa.Table) -> pa.Table:
    """Return each document's minimum exclusive key count over levels that have any, and the number of such levels."""
    by_id = _sum_counts(*_flatten_packets(packets)).group_by("id", use_threads=False)
    return by_id.aggregate([("n_sum", "min"), ([], "count_all")]).rename_columns(
        ["id", "fewest", "n_counted"]
    )


def find_candidate_ids(
    docs: DataFrame, sizes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ids of documents that may have a match: those with at most ``slack`` exclusive keys at some level."""
    spark = docs.sparkSession
    n_keys = (sizes.agg(F.sum("size")).first()[0] or 0) * 2 // 3
    n_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_keys // KEYS_PER_BUCKET
    )

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        return packets.repartitionById(n_buckets, "bucket").groupBy("bucket")

    def emit_key_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                for set_idx, levels, keys in iter_part_keys(
                    *compute_shingle_sets(batch["text"][block], width), threshold
                ):
                    pending.append(
                        (batch["id"][block].to_numpy()[set_idx], levels, keys)
                    )
                if sum(len(keys) for *_, keys in pending) >= KEYS_PER_PACKET:
                    yield _build_key_packets(
                        *map(np.concatenate, zip(*pending)), n_buckets
                    )
                    pending = []
        if pending:
            yield _build_key_packets(*map(np.concatenate, zip(*pending)), n_buckets)

    schema = "bucket int, ids array<bigint>, levels array<tinyint>, values array<int>"
    keys = docs.select("id", sanitize_text("text").alias("text")).mapInArrow(
        emit_key_packets, schema
    )
    counts = group_by_bucket(keys).applyInArrow(
        lambda packets: _count_exclusive_keys(packets, n_buckets), schema
    )
    min_counts = group_by_bucket(counts).applyInArrow(
        _min_exclusive_key_counts, "id bigint, fewest bigint, n_counted bigint"
    )
    is_unmatchable = (F.col("n_counted") == F.col("n_levels")) & (
        F.col("fewest") > F.col("slack")
    )
    return (
        sizes.filter(F.col("size") > 0)
        .join(min_counts, "id", "left")
        .filter(~is_unmatchable.eqNullSafe(True))
        .select("id")
    )


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return (id, shingles), with each set serialised as the bytes of its sorted hashes."""

    def pack_shingles(texts: pa.Array) -> list[pa.Array]:
        shingles, sizes = compute_shingle_sets(texts, width)
        buffers = [
            None,
            pa.py_buffer(8 * lengths_to_offsets(sizes)),
            pa.py_buffer(shingles),
        ]
        return [pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)]

    return map_text_blocks(docs, "text", pack_shingles, "shingles binary").drop("text")


def unpack_shingles(shingles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the sets from ``build_shingle_sets`` into concatenated hashes and set sizes."""
    sets = shingles.to_pylist()
    return np.frombuffer(b"".join(sets), np.uint64), np.array(
        [len(packed) // 8 for packed in sets], np.int64
    )


def assign_neighbourhoods(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (id, neighbourhood, typicality) for the (id, size, shingles) sets that may have a match.

    Uses prefix filtering: with keys ordered by ascending frequency, the first key that two similar sets share is among
    the first ``slack + 1`` keys of both, so both are connected to the smallest id with that key. Boilerplate keys sort
    last and add no edges. A set's typicality is the frequency of its rarest key, which is highest for the original of
    many edited copies.
    """

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bounded_slices(batch["size"].to_numpy(), SHINGLES_PER_BATCH):
                shingles, sizes = unpack_shingles(batch["shingles"][block])
                for set_idx, levels, keys in iter_part_keys(shingles, sizes, threshold):
                    columns = [
                        batch["id"][block].take(set_idx),
                        levels,
                        max_differences(sizes, threshold)[set_idx],
                        keys,
                    ]
                    yield pa.record_batch(
                        columns, names=["id", "level", "slack", "key"]
                    )

    keys = sets.mapInArrow(
        explode_keys, "id bigint, level tinyint, slack bigint, key bigint"
    )
    key_stats = keys.groupBy("key").agg(
        F.count("*").alias("n_holders"), F.min("id").alias("first_holder")
    )
    # Materialise before joining so that Spark can split the skewed partitions caused by hot keys.
    key_stats = materialize(key_stats.filter(F.col("n_holders") > 1), "shared-keys")
    frequency_rank = F.dense_rank().over(
        Window.partitionBy("id", "level").orderBy(F.asc_nulls_first("n_holders"), "key")
    )
    ranked = keys.join(broadcast_if_small(key_stats), "key", "left").withColumn(
        "rarity", frequency_rank
    )
    prefixes = (
        ranked.filter(F.col("rarity") <= F.col("slack") + 1)
        .groupBy("id")
        .agg(
            F.collect_set("first_holder").alias("ties"),
            F.min(F.coalesce("n_holders", F.lit(1))).alias("typicality"),
        )
    )
    prefixes = materialize(prefixes, "prefixes")
    components = connected_components(prefixes.select("id", F.explode("ties")))
    members = components.union(components.select("root", "root").distinct()).toDF(
        "id", "neighbourhood"
    )
    return members.join(prefixes.drop("ties"), "id")


def find_unmatchable_ids(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ids of the (id, size, shingles) sets that have too many exclusive shingles to reach the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bounded_slices(batch["size"].to_numpy(), SHINGLES_PER_BATCH):
                shingles, sizes = unpack_shingles(batch["shingles"][block])
                set_rows = batch[block].select(["id", "size"]).take(segment_ids(sizes))
                yield set_rows.append_column(
                    "shingle", pa.array(shingles.view(np.int64))
                )

    by_shingle = sets.mapInArrow(
        explode_shingles, "id bigint, size bigint, shingle bigint"
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        F.min("id").alias("id"),
        F.max("id").alias("last_id"),
        F.min("size").alias("size"),
    )
    exclusive_counts = (
        by_shingle.filter(F.col("id") == F.col("last_id")).groupBy("id", "size").count()
    )
    n_shared = F.col("size") - F.col("count")
    return exclusive_counts.filter(
        n_shared * threshold.denominator < F.col("size") * threshold.numerator
    ).select("id")
