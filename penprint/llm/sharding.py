"""Partition documents into size-balanced shards with a k-d tree over their metadata, using only Spark expressions.

Each tree node covers a range of shard ids, ``shard`` to ``shard + n_leaves - 1``. All nodes of a level are split
together, and only ids, sizes and coordinates are shuffled; the texts are shuffled once, when the shards are written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from penprint.errors import InputError
from penprint.functions.values import named
from penprint.llm.texts import temp_column_name
from penprint.operators.ranking import with_running_total
from penprint.runtime import broadcast_if_small, materialize

TARGET_BYTES = 256 << 20
# Rows with equal coordinates are colocated unless their total size exceeds this fraction of a shard.
MAX_GROUP_SHARE = 0.05


def _coordinate(docs: DataFrame, name: str) -> Column:
    """Map a column to a coordinate. Numbers and timestamps keep their order; others are hashed to group equal values."""
    if not isinstance(docs.schema[name].dataType, NumericType | TimestampType):
        return F.xxhash64(name).cast("double")
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value + 0.0)


def _extents(n_dimensions: int) -> Column:
    half_coords = [F.col("point")[axis] / 2 for axis in range(n_dimensions)]
    return F.array(
        *[F.coalesce(F.max(coord) - F.min(coord), F.lit(0.0)) for coord in half_coords]
    )


def _split_tree_level(groups: DataFrame, root_extents: Sequence[float]) -> DataFrame:
    """Split every node with multiple leaves at the weighted median of its widest dimension."""
    widths = F.zip_with(
        "extents",
        F.lit([extent or 1.0 for extent in root_extents]),
        lambda node, root: node / root,
    )
    nodes = groups.groupBy("shard").agg(
        F.sum("bytes").alias("total"), _extents(len(root_extents)).alias("extents")
    )
    nodes = nodes.select(
        "shard",
        "total",
        F.array_position(widths, F.array_max(widths)).cast("int").alias("axis"),
    )
    keyed = groups.join(broadcast_if_small(materialize(nodes, "tree-nodes")), "shard")
    keyed = keyed.withColumn("key", F.element_at("point", F.col("axis")))
    cumulative = with_running_total(
        keyed, ["shard"], ["key", "point", "piece"], F.col("bytes"), "through"
    )
    # An odd leaf count splits unevenly, so bytes are divided proportionally. Each group is assigned by its midpoint.
    n_left = F.shiftright("n_leaves", 1)
    goes_right = (F.col("through") - F.col("bytes") / 2) / F.col(
        "total"
    ) > n_left / F.col("n_leaves")
    child_columns = {
        "shard": F.col("shard") + F.when(goes_right, n_left).otherwise(0),
        "n_leaves": F.when(goes_right, F.col("n_leaves") - n_left).otherwise(n_left),
    }
    return cumulative.withColumns(child_columns).select(*groups.columns)


def _salt_oversized_points(rows: DataFrame, max_bytes: float) -> DataFrame:
    """Salt the rows of every point whose total size exceeds ``max_bytes``, so that they can be split across shards."""
    point_sizes = rows.groupBy("point").agg(F.sum("size").alias("bytes"))
    oversized = materialize(
        point_sizes.filter(F.col("bytes") > max_bytes), "heavy-points"
    )
    joined = rows.join(broadcast_if_small(oversized), "point", "left")
    return joined.withColumn(
        "piece", F.when(F.col("bytes").isNull(), 0).otherwise(F.xxhash64("row"))
    ).drop("bytes")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    size_col: str = "size",
    id_col: str = "doc_id",
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
) -> DataFrame:
    """Return each row's id, size and dimensions with its ``shard`` and ``slot``. Shards are size-balanced k-d cells.

    Nodes are split until each leaf holds about ``target_bytes``, or into ``n_shards`` leaves if specified. A node's
    widest dimension is the one in which it spans the largest fraction of the whole table's range; ties go to the
    first dimension. ``slot`` is the row's zero-based position within its shard, ordered by id.

    Null and non-finite numbers sort first, and sizes that are null or below 1 are treated as 1. Rows with equal
    coordinates share a shard unless their total size exceeds both 5% of a shard and the largest row. Duplicate rows
    and rows with null ids each get their own slot. Other columns are ignored. Some shards may be empty if there are
    too few rows.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise InputError(
            "Sharding needs a dimension, and a positive size or number of shards."
        )
    point = F.array(*[_coordinate(docs, name) for name in dimensions])
    size = F.greatest(F.col(size_col).cast("bigint"), F.lit(1))
    metadata = F.struct(*dict.fromkeys([id_col, size_col, *dimensions]))
    rows = materialize(
        docs.select(metadata.alias("row"), size.alias("size"), point.alias("point")),
        "points",
    )
    total_size, max_size, extents = rows.agg(
        F.sum("size"), F.max("size"), _extents(len(dimensions))
    ).first()
    n_shards = n_shards or -(-(total_size or 1) // target_bytes)
    rows = _salt_oversized_points(
        rows, max(max_size or 1, MAX_GROUP_SHARE * (total_size or 1) / n_shards)
    )

    groups = rows.groupBy("point", "piece").agg(F.sum("size").alias("bytes"))
    groups = materialize(
        groups.withColumns({"shard": F.lit(0), "n_leaves": F.lit(n_shards)}), "units"
    )
    for _ in range((n_shards - 1).bit_length()):
        groups = materialize(_split_tree_level(groups, extents), "units")

    assigned = rows.join(broadcast_if_small(groups), ["point", "piece"])
    # Collapse duplicate rows to a count, then explode them again so that each gets its own slot.
    row_counts = materialize(
        assigned.groupBy("shard", "row").agg(F.count("*").alias("n_rows")), "dealt"
    )
    cumulative = with_running_total(
        row_counts, ["shard"], ["row"], F.col("n_rows"), "through"
    )
    slot = F.explode(
        F.sequence(F.col("through") - F.col("n_rows"), F.col("through") - 1)
    )
    output_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in ("shard", "slot")
    ]
    return cumulative.select(
        *[F.col("row")[name].alias(name) for name in output_cols],
        "shard",
        slot.alias("slot")
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write the documents assigned by ``assign_shards`` to a new Parquet folder, partitioned by shard, sorted by slot.

    Rows are matched by a null-safe join on the columns common to both tables, and each is written exactly once. Rows
    with the same join key, such as duplicates, are written together under the first of their slots.
    """
    docs = docs.drop("shard", "slot")
    join_cols = [named(name) for name in shards.columns if name in docs.columns]
    if not join_cols:
        raise InputError(
            "The documents have none of the columns by which they were dealt into shards."
        )
    join_key = temp_column_name()
    partition_col = temp_column_name()
    assignments = shards.groupBy(F.struct(*join_cols).alias(join_key)).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    assignments = materialize(assignments.select(join_key, "place.*"), "places")
    # Range-partition by source partition id as well, so a heavily duplicated row can be spread across several tasks.
    keyed = docs.withColumns(
        {join_key: F.struct(*join_cols), partition_col: F.spark_partition_id()}
    )
    assigned = keyed.join(broadcast_if_small(assignments), join_key).drop(join_key)
    ordered = (
        assigned.repartitionByRange("shard", "slot", partition_col)
        .drop(partition_col)
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(path)
