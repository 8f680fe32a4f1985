"""Post-process encoder logits and apply linear heads to encoder embeddings."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.functions import probabilities as P
from penprint.functions.values import dot, is_finite_array
from penprint.operators import metrics
from penprint.runtime import collect_bounded, create_local_df


def with_softmax(df: DataFrame, n_classes: int) -> DataFrame:
    """Add ``probs``. Both it and ``logits`` are set to null unless ``logits`` has one finite value per class."""
    validated_df = df.withColumn(
        "logits", F.when(is_finite_array("logits", n_classes), F.col("logits"))
    )
    return validated_df.withColumn(
        "probs", F.when(F.isnotnull("logits"), P.softmax("logits", n_classes))
    )


def with_class_columns(
    df: DataFrame, keep_cols: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols``, one probability column per class, and the class with the highest logit as ``predicted``."""
    predicted = P.label_to_class_name(P.argmax("logits"), classes).alias("predicted")
    return df.select(*keep_cols, *P.to_class_columns("probs", classes), predicted)


def filter_valid_logits(
    epoch_logits: DataFrame, split: str, n_classes: int
) -> DataFrame:
    """Return the distinct rows of ``split`` that have one finite logit per class, with ``probs`` added."""
    valid_df = epoch_logits.filter(
        (F.col("split") == split) & is_finite_array("logits", n_classes)
    )
    return (
        valid_df.select("id", "epoch", "logits")
        .distinct()
        .withColumn("probs", P.softmax("logits", n_classes))
    )


def compute_checkpoint_metrics(
    epoch_logits: DataFrame, passages: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Compute validation accuracy and log loss per epoch; ``is_best`` flags the checkpoint to keep."""
    scored_df = filter_valid_logits(epoch_logits, "val", len(classes)).join(
        metrics.get_true_labels(passages, classes), "id"
    )
    summary_df = metrics.summarise_metrics(
        metrics.with_prediction_and_loss(scored_df, "logits"), ["epoch"]
    )
    return metrics.with_best_flag(summary_df.drop("f1_macro"), "log_loss", "epoch")


def embedding_error_reason(width: int) -> Column:
    """Return the reason the ``embedding`` column cannot be scored, or null if it is valid."""
    return (
        F.when(F.isnull("embedding"), "missing")
        .when(F.array_size("embedding") != width, "wrong_length")
        .when(~is_finite_array("embedding", width), "not_finite")
    )


@dataclass(frozen=True)
class LinearHead:
    """A linear classifier over embeddings, with a bias and a weight vector for each class."""

    SCHEMA = "author string, bias double, weights array<double>"

    classes: Sequence[str]
    biases: Sequence[float]
    weights: Sequence[Sequence[float]]

    @classmethod
    def from_table(
        cls, head_df: DataFrame, classes: Sequence[str], width: int
    ) -> "LinearHead":
        """Load a saved head, validating that every class has a finite bias and ``width`` finite weights."""
        filtered_df = head_df.filter(F.col("author").isin(*classes))
        rows = {
            row.author: row
            for row in collect_bounded(
                filtered_df, len(classes), "rows for the head's classes"
            )
        }
        for name in classes:
            params = (
                [rows[name].bias, *(rows[name].weights or ())] if name in rows else []
            )
            if len(params) != width + 1 or not all(
                x is not None and math.isfinite(x) for x in params
            ):
                raise InputError(
                    f"The head needs a finite bias and {width} finite weights for class {name!r}."
                )
        return cls(
            classes,
            [rows[name].bias for name in classes],
            [rows[name].weights for name in classes],
        )

    @property
    def width(self) -> int:
        return len(self.weights[0])

    def table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, zip(self.classes, self.biases, self.weights), self.SCHEMA
        )

    def score(self, embeddings: DataFrame) -> DataFrame:
        """Replace ``embedding`` with ``logits`` and ``probs``, which are null for invalid embeddings."""
        logits = [
            dot("embedding", weights) + bias
            for bias, weights in zip(self.biases, self.weights)
        ]
        # A missing, extra or non-finite element makes every logit null or non-finite.
        return with_softmax(
            embeddings.withColumn("logits", F.array(*logits)).drop("embedding"),
            len(self.classes),
        )
