"""Exact box plot statistics per group.

Rows are first aggregated to counts per distinct value, and ranks are then computed within narrow value
buckets (the ``band`` column), so no task has to sort or hold an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from penprint.operators.ranking import mark_non_nullable, with_preceding_band_aggregate
from penprint.runtime import broadcast_if_small, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_MEASURES = ("n_rows", *QUARTILES, "whisker_low", "whisker_high", "n_outliers")
FENCE_FACTOR = 1.5
FENCE_TOLERANCE = 1e-9
RANK_BANDS = 64
JOIN_BANDS = 4


def stack_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str],
    name_col: str = "metric",
) -> DataFrame:
    """Unpivot the metric columns into rows holding the metric's name and its ``value`` as a double."""
    structs_sql = ", ".join(
        f"named_struct('{name_col}', '{metric}', 'value', double({metric}))"
        for metric in metrics
    )
    return df.selectExpr(*id_cols, f"inline(array({structs_sql}))")


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows (``n``) per group and ``value``. Keys and values must not be null."""
    return df.groupBy(*keys, "value").agg(F.count("*").alias("n"))


def _value_band(value_col: str, resolution: int) -> Column:
    """Return an order-preserving band index. Away from zero, a band's relative width is about ``1 / resolution``."""
    return F.floor(F.signum(value_col) * F.log1p(F.abs(value_col) * 1024) * resolution)


def _quantile(probability: float) -> Column:
    position = f"{probability}d * (overall - 1)"
    lower, upper = (
        f"min(if(reached > {round_fn}({position}), value, null))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def compute_quartiles(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's size, range, linearly interpolated quartiles and outlier fences from ``value_counts``."""
    banded_df = with_preceding_band_aggregate(
        counts_df.withColumn("band", _value_band("value", RANK_BANDS)), keys, "n", F.sum
    )
    band_running_count = F.sum("n").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    ranked_df = banded_df.withColumn(
        "reached", F.coalesce("earlier", F.lit(0)) + band_running_count
    )
    quartiles_df = ranked_df.groupBy(*keys).agg(
        F.max("overall").alias("n_rows"),
        F.min("value").alias("least"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max("value").alias("greatest"),
    )
    fence_offset = f"{FENCE_FACTOR}d * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*", f"q1 - {fence_offset} as fence_low", f"q3 + {fence_offset} as fence_high"
    )


def compute_box_plot_stats(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``BOX_MEASURES`` of each group from its ``value_counts``.

    Whiskers extend to the most extreme values within the fences, and never end inside the box.
    """
    within_fences = f"value between fence_low - {FENCE_TOLERANCE} and fence_high + {FENCE_TOLERANCE}"
    # Replicate each group's quartiles across its coarse bands, so the join does not send a whole group to one task.
    spanned_bands = F.explode(
        F.sequence(
            _value_band("least", JOIN_BANDS), _value_band("greatest", JOIN_BANDS)
        )
    )
    return (
        counts_df.withColumn(
            "band", mark_non_nullable(_value_band("value", JOIN_BANDS))
        )
        .join(
            compute_quartiles(counts_df, keys).withColumn("band", spanned_bands),
            [*keys, "band"],
        )
        .groupBy(*keys, "n_rows", *QUARTILES)
        .agg(
            F.expr(f"least(q1, min(if({within_fences}, value, null))) as whisker_low"),
            F.expr(
                f"greatest(q3, max(if({within_fences}, value, null))) as whisker_high"
            ),
            F.expr(f"sum(if({within_fences}, 0, n)) as n_outliers"),
        )
    )


def find_outliers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows strictly outside their group's fences, with ``side`` and ``fence`` columns.

    The fences are materialized and counted first, so they can be broadcast to avoid a shuffle on a few hot keys.
    """
    fences_df = materialize(compute_quartiles(value_counts(df, keys), keys), "fences")
    return (
        df.join(broadcast_if_small(fences_df), list(keys))
        .filter("value < fence_low or value > fence_high")
        .selectExpr(
            *df.columns,
            "if(value < fence_low, 'low', 'high') as side",
            "if(value < fence_low, fence_low, fence_high) as fence",
        )
    )
