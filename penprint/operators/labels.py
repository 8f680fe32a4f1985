"""Class counts and label encoding. Class names are matched exactly and indexed from 0 in code point order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from penprint.runtime import collect_bounded, create_local_df

MAX_CLASSES = 10_000


def filter_labelled(passages: DataFrame) -> DataFrame:
    return passages.filter("author is not null")


def class_counts(passages: DataFrame) -> DataFrame:
    return filter_labelled(passages).groupBy("author").agg(F.count("*").alias("n_rows"))


def class_sizes(passages: DataFrame) -> dict[str, int]:
    """Return the row count of each class, in label order."""
    return dict(sorted(collect_bounded(class_counts(passages), MAX_CLASSES, "classes")))


def class_table(passages: DataFrame) -> DataFrame:
    """Return a lookup table that maps each ``author`` to its ``label``."""
    label_rows = [(author, label) for label, author in enumerate(class_sizes(passages))]
    return create_local_df(
        passages.sparkSession, label_rows, "author string, label int"
    )


def with_percent(counts: DataFrame) -> DataFrame:
    """Add each class's percentage of the total ``n_rows`` to a DataFrame with one row per class."""
    return counts.withColumn("percent", F.expr("100 * n_rows / sum(n_rows) over ()"))


def class_distribution(passages: DataFrame) -> DataFrame:
    """Return the row count, percentage and size rank of each class."""
    size_rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), "author"))
    counts = create_local_df(
        passages.sparkSession,
        class_sizes(passages).items(),
        "author string, n_rows bigint",
    )
    return with_percent(counts).withColumn("size_rank", size_rank)
