"""Deterministic, size-bounded sampling of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penprint.llm.texts import sanitize_text
from penprint.runtime import broadcast_if_small, materialize, union_all


def bounded_sample(df: DataFrame, max_rows: int, key: Column, n_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of the ``n_rows`` rows in ``df``, keeping those with the smallest ``key`` hashes."""
    if n_rows <= max_rows:
        return df
    unit_hash = F.xxhash64(key, F.lit("sample")) / 2.0**64 + 0.5
    # Pre-filter so that the final merge handles roughly max_rows rows, regardless of the partition count.
    return (
        df.filter(unit_hash < (1.2 * max_rows + 100) / n_rows)
        .orderBy(unit_hash, *df.columns)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    per_class: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample (text, label) for at most ``max_documents`` documents, overall or per class, shuffling only those texts.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels resolve to 1.
    """
    labelled = labels.select(
        id_col, F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    labelled = (
        labelled.groupBy(id_col)
        .agg(F.max("label").alias("label"))
        .join(docs.select(id_col), id_col, "left_semi")
    )
    labelled = materialize(labelled, "labels")
    class_counts = dict(labelled.groupBy("label").count().collect())
    if per_class:
        strata = [
            (labelled.filter(F.col("label") == label), class_counts.get(label, 0))
            for label in (0, 1)
        ]
    else:
        strata = [(labelled, sum(class_counts.values()))]
    if any(n_rows > max_documents for _, n_rows in strata):
        samples = [
            bounded_sample(stratum, max_documents, F.col(id_col), n_rows)
            for stratum, n_rows in strata
        ]
        labelled = materialize(union_all(samples), "sampled-labels")
    texts = docs.select(id_col, text_col).join(broadcast_if_small(labelled), id_col)
    return texts.select(sanitize_text(text_col).alias("text"), "label")
