"""Accuracy, macro F1, log loss and their breakdowns. Scored rows have ``label`` and ``probs`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from penprint.functions import probabilities as P
from penprint.operators.predictions import clean_predictions

REPORT_METRICS = ("n_rows", "accuracy", "f1_macro", "log_loss")
_CLASS_F1 = "2 * n_correct / (n_true + n_predicted)"


def get_true_labels(
    passages: DataFrame, classes: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Return ``id`` and ``label`` for the passages whose author is in ``classes``."""
    labelled_df = passages.filter(F.col("author").isin(*classes))
    return labelled_df.select(
        "id", P.class_name_to_label("author", classes).alias("label"), *extra_cols
    )


def with_prediction_and_loss(
    scored_df: DataFrame, score_col: str = "probs"
) -> DataFrame:
    """Add the ``predicted`` label (the argmax of ``score_col``) and the per-row log ``loss``."""
    return scored_df.withColumns(
        {
            "predicted": P.argmax(score_col),
            "loss": P.clipped_log_loss(F.get("probs", "label")),
        }
    )


def evaluate_predictions(
    predictions_df: DataFrame, labels_df: DataFrame, n_classes: int, how: str = "inner"
) -> DataFrame:
    """Clean the predictions, join them to the output of ``get_true_labels``, and add the predicted label and loss."""
    return with_prediction_and_loss(
        clean_predictions(predictions_df, n_classes).join(labels_df, "id", how)
    )


def aggregate_class_counts(evaluated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_true``, ``n_predicted``, ``n_correct`` and total ``loss`` per group and observed ``class``.

    Loss is attributed to the true class, and unlabelled rows are counted under a null class. This is a single
    aggregation, so it also works on streams, and its plan is the same for any number of classes.
    """
    stacked_classes = F.expr(
        "stack(2, true, label, false, if(label is null, null, predicted)) as (is_truth, class)"
    )
    return (
        evaluated_df.select(
            *keys, F.expr("label = predicted as is_correct"), "loss", stacked_classes
        )
        .groupBy(*keys, "class")
        .agg(
            F.expr("count_if(is_truth) as n_true"),
            F.expr("count_if(not is_truth) as n_predicted"),
            F.expr("count_if(is_truth and is_correct) as n_correct"),
            F.expr("sum(if(is_truth, loss, null)) as loss"),
        )
    )


def metric_columns() -> list[Column]:
    """Return the aggregate expressions that compute ``REPORT_METRICS`` from the output of ``aggregate_class_counts``.

    Unlabelled rows are ignored. Macro F1 is the unweighted mean over classes that appear as a true or predicted label.
    """
    n_rows = "coalesce(sum(if(class is null, 0, n_true)), 0)"
    return [
        F.expr(f"{n_rows} as n_rows"),
        F.expr(f"try_divide(sum(n_correct), {n_rows}) as accuracy"),
        F.expr(f"avg(if(class is null, null, {_CLASS_F1})) as f1_macro"),
        F.expr(f"try_divide(sum(loss), {n_rows}) as log_loss"),
    ]


def summarise_class_counts(
    class_counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return class_counts_df.groupBy(*keys).agg(*metric_columns())


def summarise_metrics(evaluated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``REPORT_METRICS`` per group. Each task shuffles at most one row per group and class."""
    return summarise_class_counts(aggregate_class_counts(evaluated_df, keys), keys)


def confusion_matrix(
    evaluated_df: DataFrame, key: str, classes: Sequence[str]
) -> DataFrame:
    """Compute each group's confusion matrix as counts and row proportions, including zero-count cells."""
    n_classes = len(classes)
    cell_counts_df = evaluated_df.groupBy(
        key, F.expr(f"label * {n_classes} + predicted as cell")
    ).count()
    sparse_df = cell_counts_df.groupBy(key).agg(
        F.expr("map_from_entries(collect_list(struct(cell, count))) as counts")
    )
    dense_df = sparse_df.selectExpr(
        key, "counts", f"explode(sequence(0, {n_classes**2 - 1})) as cell"
    ).select(
        key,
        P.label_to_class_name(F.expr(f"int(cell div {n_classes})"), classes).alias(
            "author"
        ),
        P.label_to_class_name(F.expr(f"cell % {n_classes}"), classes).alias(
            "predicted"
        ),
        F.expr("coalesce(counts[cell], 0) as n_rows"),
    )
    row_total = F.sum("n_rows").over(Window.partitionBy(key, "author"))
    return dense_df.withColumn("row_share", F.try_divide("n_rows", row_total))


def per_class_scores(
    evaluated_df: DataFrame, key: str, classes: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and F1 per group and observed class. A score is 0 if its denominator is 0."""
    return aggregate_class_counts(evaluated_df, [key]).select(
        key,
        P.label_to_class_name("class", classes).alias("author"),
        "n_true",
        "n_predicted",
        "n_correct",
        F.expr("coalesce(try_divide(n_correct, n_predicted), 0d) as precision"),
        F.expr("coalesce(try_divide(n_correct, n_true), 0d) as recall"),
        F.expr(f"{_CLASS_F1} as f1"),
    )


def loss_by_fold(evaluated_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and ``log_loss`` per group and fold, plus a rollup row per group with a null ``fold``."""
    return evaluated_df.groupingSets([[*keys, "fold"], keys], *keys, "fold").agg(
        F.count("*").alias("n_rows"), F.avg("loss").alias("log_loss")
    )


def calibration(evaluated_df: DataFrame, key: str, n_bins: int = 10) -> DataFrame:
    """Compute accuracy and mean confidence in equal-width bins of the highest class probability."""
    confidence_bin = F.expr(
        f"int(least(floor(least(greatest(array_max(probs), 0), 1) * {n_bins}), {n_bins - 1})) as band"
    )
    return evaluated_df.groupBy(key, confidence_bin).agg(
        F.expr("count(*) as n_rows"),
        F.expr("avg(array_max(probs)) as mean_confidence"),
        F.expr("avg(double(label = predicted)) as accuracy"),
        F.expr("avg(loss) as log_loss"),
    )


def compare_model_pairs(evaluated_df: DataFrame) -> DataFrame:
    """Compare each pair of models on their shared ids.

    Reports how often only one or neither is correct, the accuracy gain, and the loss gain with its standard error.
    Gains are positive when the first model is better. Each id has one row per model, so it produces few pairs.
    """
    model_result = F.struct(
        "model", (F.col("label") == F.col("predicted")).alias("is_right"), "loss"
    )
    per_id_df = evaluated_df.groupBy("id").agg(
        F.sort_array(F.collect_list(model_result)).alias("all")
    )
    model_a_df = per_id_df.select("all", F.posexplode("all").alias("place", "a"))
    pairs_df = model_a_df.select(
        "a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("b")
    )
    return pairs_df.groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
    ).agg(
        F.expr("count(*) as n_rows"),
        F.expr("count_if(a.is_right and not b.is_right) as n_only_a"),
        F.expr("count_if(b.is_right and not a.is_right) as n_only_b"),
        F.expr("count_if(not a.is_right and not b.is_right) as n_neither"),
        F.expr("avg(int(a.is_right) - int(b.is_right)) as accuracy_gain"),
        F.expr("avg(b.loss - a.loss) as loss_gain"),
        F.expr("stddev_samp(b.loss - a.loss) / sqrt(count(*)) as loss_gain_error"),
    )


def filter_common_ids(df: DataFrame, n_models: int) -> DataFrame:
    """Keep the rows whose id is present for every model. Assumes one row per model and id."""
    counted_df = df.withColumn(
        "_contestants", F.count("*").over(Window.partitionBy("id"))
    )
    return counted_df.filter(F.col("_contestants") == n_models).drop("_contestants")


def with_best_flag(
    summary_df: DataFrame, loss_col: str, tie_break_col: str
) -> DataFrame:
    """Flag the row with the lowest loss in a summary that has one row per checkpoint.

    Losses that differ only by floating-point summation order count as tied; ties go to the lowest ``tie_break_col``.
    """
    candidates_df = summary_df.withColumn(
        "is_best", F.expr(f"{loss_col} <= min({loss_col}) over () * (1 + 1e-12)")
    )
    return candidates_df.withColumn(
        "is_best",
        F.expr(f"{tie_break_col} = min(if(is_best, {tie_break_col}, null)) over ()"),
    )
