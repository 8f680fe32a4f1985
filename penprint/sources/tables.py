"""Batch and streaming readers for the input tables, with explicit schemas."""

from itertools import islice

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from penprint.runtime import collect_bounded
from penprint.sources import files

# The class columns of the stored probability tables, and the order of the stored logits.
AUTHORS = ("dvk", "lmr", "tzo")
EMBEDDING_WIDTH = 32

_PROBABILITY_SCHEMA = "id bigint, model string, fold int, " + ", ".join(
    f"{author} double" for author in AUTHORS
)

SCHEMAS = {
    "train_texts": "id bigint, text string, author string, work_id bigint",
    "test_texts": "id bigint, text string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "stop_words": "word string",
    "csv_files": "file_id bigint, kind string, file_name string, arrived_at timestamp, csv_text string",
    "oof_probs": _PROBABILITY_SCHEMA,
    "test_probs": _PROBABILITY_SCHEMA,
    "epoch_logits": "id bigint, split string, epoch int, logits array<float>",
    "text_vectors": "id bigint, embedding array<float>",
    "head_weights": "author string, bias double, weights array<double>",
    "scalar_events": (
        "run_id bigint, tag string, step bigint, value double, logged_at timestamp, received_at timestamp"
    ),
    "search_trials": (
        "trial_id bigint, study_id bigint, params struct<learning_rate: double, max_depth: int, "
        "row_share: double, feature_share: double, min_gain: double>"
    ),
    "search_rounds": "trial_id bigint, study_id bigint, fold int, boost_round int, val_loss double",
}

MAX_STOP_WORDS = 20_000
ROW_GROUP_BYTES = 128 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table that has too few input splits to use every core.

    Text processing costs far more per row than a shuffle. Tables with enough files or row groups are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    sizes = list(islice(files.file_sizes(df.sparkSession, path), parallelism))
    # Parquet files are splittable by row group; multiline CSV files are not splittable.
    n_splits = (
        sum(size // ROW_GROUP_BYTES + 1 for size in sizes)
        if path.endswith(".parquet")
        else len(sizes)
    )
    return df if n_splits >= parallelism else df.repartition(parallelism, df.columns[0])


def read_texts(
    spark: SparkSession, folder: str, name: str = "train_texts"
) -> DataFrame:
    """Read a table for text processing, repartitioning it if needed."""
    return repartition_if_needed(
        read_table(spark, folder, name), table_path(folder, name)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, with at most ``files_per_batch`` new files per micro-batch."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob, so a single file is passed as a glob.
    return reader.parquet(
        path if files.is_folder(spark, path) else table_path(folder, f"{{{name}}}")
    )


def stream_texts(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table for text processing, repartitioning it if needed."""
    return repartition_if_needed(
        stream_table(spark, folder, name, files_per_batch), table_path(folder, name)
    )


def read_stop_words(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Read the folder's stop words, falling back to Spark's English list if the table does not exist."""
    if not files.exists(spark, table_path(folder, "stop_words")):
        return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
    # The list is small, so deduplicate it in a single partition to avoid a shuffle.
    words_df = read_table(spark, folder, "stop_words").dropna().coalesce(1).distinct()
    return tuple(
        sorted(
            row.word for row in collect_bounded(words_df, MAX_STOP_WORDS, "stop words")
        )
    )
