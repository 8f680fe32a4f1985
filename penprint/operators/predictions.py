"""Clean, impute and align prediction tables. Rows are matched by id, never by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.functions import probabilities as P
from penprint.functions.values import array_literal
from penprint.operators.copies import deduplicate
from penprint.runtime import collect_bounded

MAX_MODELS = 256


def collect_model_names(df: DataFrame) -> list[str]:
    return sorted(
        row.model
        for row in collect_bounded(df.select("model").distinct(), MAX_MODELS, "models")
    )


def clean_predictions(df: DataFrame, n_classes: int) -> DataFrame:
    """Deduplicate rows and replace null or NaN ``probs`` with ``1 / n_classes``; ``n_filled`` counts the replacements."""
    other_cols = [name for name in df.columns if name != "probs"]
    if n_classes <= P.MAX_UNROLLED_CLASSES:
        # Spark uses generated code to group by scalar columns, but not by arrays of doubles.
        prob_cols = [f"cell_{position}" for position in range(n_classes)]
        df, probs = df.select(
            *other_cols, *P.to_class_columns("probs", prob_cols)
        ), P.from_class_columns(prob_cols)
    else:
        probs = F.col("probs")
    filled_cols = [
        P.fill_missing_probs(probs, n_classes).alias("probs"),
        P.count_missing_probs(probs, n_classes).alias("n_filled"),
    ]
    return deduplicate(df, other_cols).select(*other_cols, *filled_cols)


def pivot_predictions(
    df: DataFrame, key: str, pivot_values: Sequence, n_classes: int
) -> DataFrame:
    """Pivot on ``key`` to one row per id. ``members`` holds the imputed ``probs`` per pivot value, or null if absent.

    A single shuffle with partial aggregation deduplicates the rows and aligns any number of members.
    """
    filled_df = df.filter(F.col(key).isin(*pivot_values)).select(
        "id",
        F.array_position(F.lit(list(pivot_values)), F.col(key)).alias("slot"),
        P.fill_missing_probs("probs", n_classes).alias("probs"),
    )
    member_exprs = []
    for member_index in range(1, len(pivot_values) + 1):
        prob_exprs = [
            f"max(if(slot = {member_index}, get(probs, {position}), null))"
            for position in range(n_classes)
        ]
        member_exprs.append(
            f"if({prob_exprs[0]} is null, null, array({', '.join(prob_exprs)}))"
        )
    return filled_df.groupBy("id").agg(
        F.expr(
            f"cast(array({', '.join(member_exprs)}) as array<array<double>>) as members"
        )
    )


def average_over_folds(df: DataFrame, n_classes: int) -> DataFrame:
    """Average ``probs`` across folds for each model and id; ``n_folds`` counts the folds that predicted the id."""
    prob_exprs = [f"probs[{position}]" for position in range(n_classes)]
    # Clamp to [min, max], since floating-point rounding can make the mean of equal values differ slightly from them.
    means = ", ".join(
        f"least(max({prob}), greatest(min({prob}), avg({prob})))" for prob in prob_exprs
    )
    return (
        clean_predictions(df, n_classes)
        .groupBy("model", "id")
        .agg(F.expr("int(count(*)) as n_folds"), F.expr(f"array({means}) as probs"))
    )


def fill_missing_predictions(
    df: DataFrame, ids_df: DataFrame, models: Sequence[str], n_classes: int
) -> DataFrame:
    """Return exactly one row per model and id in ``ids_df``, filling missing predictions with uniform ``probs``."""
    aligned_df = ids_df.select("id").join(
        pivot_predictions(df, "model", models, n_classes), "id", "left"
    )
    per_model_df = aligned_df.select(
        "id", "members", F.posexplode(array_literal(list(models), "array<string>"))
    )
    model_probs = F.get("members", "pos")
    return per_model_df.select(
        F.col("col").alias("model"),
        "id",
        F.coalesce(model_probs, P.uniform(n_classes)).alias("probs"),
        F.isnull(model_probs).alias("was_missing"),
    )


def expand_probs_to_columns(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Replace ``probs`` with one column per class, preserving column order."""
    probs_index = df.columns.index("probs")
    return df.select(
        *df.columns[:probs_index],
        *P.to_class_columns("probs", classes),
        *df.columns[probs_index + 1 :],
    )


def explode_probs_to_rows(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Explode ``probs`` into one row per class, with its ``position``, name (``candidate``) and ``probability``."""
    exploded_df = df.selectExpr(
        "*", "posexplode_outer(probs) as (position, probability)"
    )
    return exploded_df.withColumn(
        "candidate", P.label_to_class_name("position", classes)
    )
