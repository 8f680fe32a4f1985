"""Streaming feature extraction, scoring and blending."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.functions import probabilities as P
from penprint.models.classifier import TextClassifier
from penprint.operators import blending, encoder, predictions
from penprint.operators.copies import deduplicate
from penprint.operators.featurizer import FittedFeaturizer
from penprint.operators.tfidf import explode_vector
from penprint.streaming.runner import StreamRun


def stream_features(
    passages: DataFrame, featurizer: FittedFeaturizer, run: StreamRun
) -> DataFrame:
    """Append the non-zero features of incoming passages. The featurizer is never refitted."""
    features_df = explode_vector(
        featurizer.transform(passages), ["id"], "features", "feature_index", "value"
    )
    return run.append(features_df, "features")


def stream_predictions(
    passages: DataFrame, classifier: TextClassifier, run: StreamRun
) -> DataFrame:
    """Append the per-class probabilities of each incoming passage."""
    long_df = predictions.explode_probs_to_rows(
        classifier.score(passages), classifier.classes
    )
    return run.append(long_df.select("id", "candidate", "probability"), "probabilities")


def stream_vector_scores(
    vectors_df: DataFrame, head: encoder.LinearHead, run: StreamRun
) -> DataFrame:
    """Deduplicate incoming vectors by id, score them and return the scores.

    Invalid vectors are written to the table's ``status=quarantined`` partition with a ``reason``.
    """
    validated_df = deduplicate(vectors_df, ["id"]).withColumn(
        "reason", encoder.embedding_error_reason(head.width)
    )
    annotated_df = validated_df.withColumn(
        "rejected_embedding", F.expr("if(reason is null, null, embedding)")
    )
    scored_df = encoder.with_class_columns(
        head.score(annotated_df), ["id", "reason", "rejected_embedding"], head.classes
    )
    output_df = scored_df.withColumn(
        "status", F.expr("if(reason is null, 'scored', 'quarantined')")
    )
    stored_df = run.append(output_df, "scores", ["status"])
    return stored_df.filter("status = 'scored'").drop(
        "reason", "rejected_embedding", "status"
    )


def follow_blend(
    submissions_df: DataFrame,
    weights: Mapping[str, float],
    n_classes: int,
    run: StreamRun,
) -> DataFrame:
    """Append a passage's blended ``probs`` once predictions from every model in ``weights`` have arrived.

    Pending predictions are buffered in the state of a stream-stream join, so they survive a restart.
    """
    normalised_weights = blending.normalise_weights(list(weights.values()))
    member_cols = [f"member_{index}" for index in range(len(weights))]
    filled_probs = P.fill_missing_probs("probs", n_classes)
    member_dfs = [
        deduplicate(
            submissions_df.filter(F.col("model") == model).select(
                "id", filled_probs.alias(name)
            ),
            ["id"],
        )
        for model, name in zip(weights, member_cols)
    ]
    joined_df = reduce(lambda left, right: left.join(right, "id"), member_dfs)
    return run.append(
        joined_df.select(
            "id",
            P.weighted_sum(member_cols, normalised_weights, n_classes).alias("probs"),
        ),
        "blended",
    )
