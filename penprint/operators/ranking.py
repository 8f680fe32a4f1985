"""Per-group ranking and running aggregates that tolerate skewed group sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from penprint.runtime import broadcast_if_small, materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task contributes at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, using partial aggregation."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("winner")
    )
    return max_rows_df.select(
        *[name if name in keys else f"winner.{name}" for name in df.columns]
    )


def mark_non_nullable(join_key: Column | str) -> Column:
    """Mark a computed join key as non-nullable.

    Otherwise Spark pushes a not-null filter on the key down to the scan, which prevents reuse of intermediate shuffles.
    """
    return F.coalesce(join_key, F.lit(0))


def with_preceding_band_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add the per-band aggregates needed for a running sum or minimum without sending a whole group to one task.

    ``df`` must have a ``band`` column that splits each group into contiguous ranges of its sort order. Each row gets
    ``earlier``, the aggregate over the group's preceding bands (null in the first band), and ``overall``, the
    aggregate over the whole group. The caller completes the running value with a window within each band.
    """
    df = df.withColumn("band", mark_non_nullable("band"))
    window = Window.partitionBy(*keys).orderBy("band")
    per_band_df = df.groupBy(*keys, "band").agg(agg_func(value_col).alias(value_col))
    cumulative_df = per_band_df.select(
        *keys,
        "band",
        agg_func(value_col)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier"),
        agg_func(value_col)
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("overall"),
    )
    return df.join(cumulative_df, [*keys, "band"])


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``weight`` per group, including the current row and its ties. Keys must not be null.

    Rows are range-partitioned into bands. Each window covers a single band, and the totals of the preceding bands
    are added as an offset. The result is exact and independent of the partition boundaries.
    """
    banded_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "band", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to ensure both consumers, and any retry, see the same bands.
    banded_df = materialize(banded_df, "bands")
    totals_df = banded_df.groupBy(*keys, "band").agg(F.sum(weight).alias("band_weight"))
    preceding_total = F.sum("band_weight").over(
        Window.partitionBy(*keys).orderBy("band")
    ) - F.col("band_weight")
    offsets_df = materialize(
        totals_df.select(*keys, "band", preceding_total.alias("band_offset")),
        "band-offsets",
    )
    band_running_total = F.sum(weight).over(
        Window.partitionBy(*keys, "band").orderBy(*order_by)
    )
    joined_df = banded_df.join(broadcast_if_small(offsets_df), [*keys, "band"])
    return joined_df.withColumn(
        output_col, F.col("band_offset") + band_running_total
    ).drop("band", "band_offset")
