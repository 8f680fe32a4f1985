"""Summary statistics for numeric features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from penprint.operators.boxes import QUARTILES, stack_metrics
from penprint.runtime import create_local_df


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def feature_moments(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each feature per group."""
    return (
        stack_metrics(df, [key], features, "feature")
        .groupBy(key, "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def approximate_quartiles(
    df: DataFrame, key: str, features: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles (rank error ``1 / accuracy``), in one pass."""
    estimates = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        stack_metrics(df, [key], features, "feature")
        .groupBy(key, "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("value").alias("min_value"),
            *[
                estimates[position].alias(name)
                for position, name in enumerate(QUARTILES)
            ],
            F.max("value").alias("max_value"),
        )
    )


def correlations(df: DataFrame, variables: Sequence[str] | None = None) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of variables (all numeric columns by default).

    The correlation is null if either variable is constant. A single pass aggregates one covariance matrix row
    per variable.
    """
    variables = variables or numeric_columns(df)
    numeric_df = df.selectExpr(*[f"double({name}) as {name}" for name in variables])
    # Aggregates ignore this all-null row; it ensures every pair is returned even when the input is empty.
    null_row_df = create_local_df(
        df.sparkSession,
        [[None] * len(variables)],
        ", ".join(f"{v} double" for v in variables),
    )
    covariances = ", ".join(f"'{name}', covar_pop(value, {name})" for name in variables)
    covariance_df = (
        stack_metrics(
            numeric_df.unionByName(null_row_df), variables, variables, "feature_a"
        )
        .groupBy("feature_a")
        .agg(
            F.expr("min(value) < max(value) as varies"),
            F.expr(f"map({covariances}) as covariances"),
        )
        .selectExpr(
            "feature_a",
            "varies",
            "explode_outer(covariances) as (feature_b, covariance)",
        )
    )
    variance_a, variance_b = (
        f"max(if(feature_a = feature_b and varies, covariance, null)) over (partition by {feature_col})"
        for feature_col in ("feature_a", "feature_b")
    )
    unclipped_df = covariance_df.selectExpr(
        "feature_a",
        "feature_b",
        f"covariance / sqrt({variance_a} * {variance_b}) as ratio",
    )
    return unclipped_df.selectExpr(
        "feature_a",
        "feature_b",
        "if(abs(ratio) > 1, sign(ratio), ratio) as correlation",
    )
