"""Data quality checks to run before training, blending or scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.functions import probabilities as P
from penprint.functions.text import is_blank
from penprint.functions.values import total
from penprint.operators.labels import class_counts
from penprint.sources.corpus import ValidatedTable, union_splits

SUM_TOLERANCE = 1e-4


def check_text_tables(train: ValidatedTable, test: ValidatedTable) -> DataFrame:
    """Report each split's shape, null and blank texts and train/test id overlap, plus training label statistics."""
    n_shared = (
        train.rows.select("id")
        .join(test.rows.select("id"), "id", "semi")
        .select(F.count("*"))
        .scalar()
    )
    class_counts_df = class_counts(train.rows)

    def summarise_split(table: ValidatedTable, *extra_aggs) -> DataFrame:
        return table.rows.agg(
            F.count("*").alias("n_rows"),
            F.lit(table.n_columns).alias("n_columns"),
            F.count_if(F.isnull("text")).alias("n_null_text"),
            F.count_if(is_blank("text")).alias("n_blank_text"),
            n_shared.alias("n_shared_ids"),
            *extra_aggs,
        )

    label_checks = (
        F.count_if(F.isnull("author")).alias("n_unlabelled"),
        class_counts_df.select(F.count("*")).scalar().alias("n_classes"),
        class_counts_df.select(F.min("n_rows")).scalar().alias("smallest_class"),
    )
    return union_splits(summarise_split(train, *label_checks), summarise_split(test))


def check_probabilities(
    predictions: DataFrame, passages: DataFrame, n_classes: int
) -> DataFrame:
    """Per model: repeated rows, ids that fail to line up with the passages, and incomplete or invalid rows."""
    class_probs = P.array_elements("probs", n_classes)
    is_incomplete = P.count_missing_probs("probs", n_classes) > 0
    is_invalid = (
        (F.array_min("probs") < 0)
        | (F.array_max("probs") > 1)
        | (F.abs(total(class_probs) - 1) > SUM_TOLERANCE)
    )
    deduplicated_df = predictions.groupBy("model", "id", "fold").agg(
        F.count("*").alias("copies"),
        F.max(is_incomplete).alias("incomplete"),
        F.max(~is_incomplete & is_invalid).alias("invalid"),
    )
    per_id_df = (
        deduplicated_df.join(passages.selectExpr("id", "true as known"), "id", "left")
        .groupBy("model", "id", "known")
        .agg(
            F.expr("sum(copies) as n_rows"),
            F.expr("sum(copies - 1) as n_repeats"),
            F.expr("count_if(incomplete) as n_incomplete"),
            F.expr("count_if(invalid) as n_invalid"),
        )
    )
    per_model_df = per_id_df.groupBy("model").agg(
        F.expr("sum(n_rows) as n_rows"),
        F.expr("sum(n_repeats) as n_repeats"),
        F.expr("count(known) as n_known_ids"),
        F.expr("count_if(known is null) as n_unknown_ids"),
        F.expr("sum(n_incomplete) as n_incomplete"),
        F.expr("sum(n_invalid) as n_invalid"),
    )
    n_missing = passages.select(F.count("*")).scalar() - F.col("n_known_ids")
    return per_model_df.select(
        "model",
        "n_rows",
        "n_repeats",
        n_missing.alias("n_missing_ids"),
        "n_unknown_ids",
        "n_incomplete",
        "n_invalid",
    )
