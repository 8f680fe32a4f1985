"""Weighted blending of model predictions, on DataFrames produced by ``pivot_predictions``.

A blend's loss depends only on the probability that each model assigns to the true class. The weight search
therefore needs only that short array per row, stored in the ``truths`` column.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.functions import probabilities as P
from penprint.functions.values import array_literal


def normalise_weights(weights: Sequence[float]) -> list[float]:
    """Scale the weights to sum to 1."""
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise InputError(
            f"Blend weights must be finite, not negative and not all zero: {list(weights)}."
        )
    return [weight / math.fsum(weights) for weight in weights]


def _has_all_models(n_models: int) -> Column:
    return F.expr(" and ".join(f"members[{i}] is not null" for i in range(n_models)))


def with_blend(
    aligned_df: DataFrame, weights: Sequence[float], n_classes: int
) -> DataFrame:
    """Keep rows scored by every model, and replace ``members`` with the blended ``probs``."""
    blended_probs = P.weighted_sum(
        P.array_elements("members", len(weights)), normalise_weights(weights), n_classes
    )
    return (
        aligned_df.filter(_has_all_models(len(weights)))
        .withColumn("probs", blended_probs)
        .drop("members")
    )


def with_true_class_probs(aligned_df: DataFrame, n_models: int) -> DataFrame:
    """Keep labelled rows scored by every model, and replace ``members`` and ``label`` with ``truths``."""
    true_class_probs = F.array(
        *[F.get(member, "label") for member in P.array_elements("members", n_models)]
    )
    complete_df = aligned_df.filter(_has_all_models(n_models) & F.isnotnull("label"))
    return complete_df.withColumn("truths", true_class_probs).drop("members", "label")


@dataclass(frozen=True)
class Alignment:
    """Id coverage: the total across all inputs, the number missing a prediction or label, and the count per model."""

    n_ids: int
    n_left_out: int
    n_ids_by_model: dict[str, int]

    @classmethod
    def of(cls, aligned_df: DataFrame, models: Sequence[str]) -> "Alignment":
        is_complete = _has_all_models(len(models))
        if "label" in aligned_df.columns:
            is_complete &= F.isnotnull("label")
        count_exprs = [
            F.count(member) for member in P.array_elements("members", len(models))
        ]
        n_ids, n_complete, *n_by_model = aligned_df.select(
            F.count("*"), F.count_if(is_complete), *count_exprs
        ).first()
        return cls(n_ids, n_ids - n_complete, dict(zip(models, n_by_model)))

    @property
    def absent_models(self) -> list[str]:
        return [model for model, n_ids in self.n_ids_by_model.items() if not n_ids]


def blended_true_class_prob(n_models: int) -> Column:
    """Return the blended true-class probability, computed from the ``truths`` and ``weights`` columns."""
    return F.expr(" + ".join(f"weights[{i}] * truths[{i}]" for i in range(n_models)))


def compute_blend_loss(
    true_probs_df: DataFrame, keys: Sequence[str], n_models: int
) -> DataFrame:
    """Compute ``n_rows`` and ``log_loss`` per group, using each row's ``weights`` column."""
    loss = P.clipped_log_loss(blended_true_class_prob(n_models))
    return true_probs_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.avg(loss).alias("log_loss")
    )


def compute_loss_grid(true_probs_df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute a two-model blend's log loss for each ``percent`` weight on the first model, in one pass."""
    grid_df = true_probs_df.select(
        "truths",
        F.explode(array_literal(list(percents), "array<int>")).alias("percent"),
    )
    weighted_df = grid_df.withColumn(
        "weights", F.expr("array(percent / 100, 1 - percent / 100)")
    )
    return compute_blend_loss(weighted_df, ["percent"], 2)
