"""Read and validate the labelled and unlabelled input passages, stored as Parquet or CSV with a header."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.runtime import run_concurrently
from penprint.sources import files
from penprint.sources.tables import (
    read_stop_words,
    read_texts,
    repartition_if_needed,
    table_path,
)

ID_TYPES = ("bigint", "int", "string")

# Required columns and their allowed types for each input table.
REQUIRED_COLUMNS = {
    "train_texts": {"id": ID_TYPES, "text": ("string",), "author": ("string",)},
    "test_texts": {"id": ID_TYPES, "text": ("string",)},
    "text_vectors": {"id": ID_TYPES, "embedding": ("array<float>", "array<double>")},
}
CSV_FILES = {"train_texts": "train.csv", "test_texts": "test.csv"}


@dataclass(frozen=True)
class ValidatedTable:
    """A schema-validated input table. ``rows`` has the required columns; ``n_columns`` counts all source columns."""

    rows: DataFrame
    path: str
    n_columns: int

    @property
    def id_type(self) -> str:
        return dict(self.rows.dtypes)["id"]

    @property
    def texts(self) -> DataFrame:
        """The rows, repartitioned if needed so that text processing uses all cores."""
        return repartition_if_needed(self.rows, self.path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header as string columns. Quoted fields may contain commas, line breaks and doubled quotes."""
    return spark.read.csv(
        path,
        header=True,
        multiLine=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )


def _declared_schema(
    name: str,
    actual_types: Mapping[str, str],
    required_columns: Mapping[str, Sequence[str]],
) -> str:
    for column, allowed_types in required_columns.items():
        if column not in actual_types:
            raise InputError(
                f"{name} lacks the column '{column}'; it has {list(actual_types)}."
            )
        if actual_types[column] not in allowed_types:
            raise InputError(
                f"{name}.{column} is {actual_types[column]} but must be {' or '.join(allowed_types)}."
            )
    return ", ".join(f"{column} {actual_types[column]}" for column in required_columns)


def open_table(spark: SparkSession, folder: str, name: str) -> ValidatedTable:
    """Open ``<name>.parquet``, falling back to ``train.csv`` or ``test.csv``, and validate its schema."""
    required_columns = REQUIRED_COLUMNS[name]
    path = table_path(folder, name)
    if files.exists(spark, path):
        actual_types = dict(spark.read.parquet(path).dtypes)
        df = spark.read.schema(
            _declared_schema(name, actual_types, required_columns)
        ).parquet(path)
    elif name in CSV_FILES and files.exists(spark, f"{folder}/{CSV_FILES[name]}"):
        path = f"{folder}/{CSV_FILES[name]}"
        df = read_csv(spark, path)
        actual_types = dict(df.dtypes)
        _declared_schema(name, actual_types, required_columns)
    else:
        raise InputError(f"The table {name} is not in {folder}.")
    return ValidatedTable(df.select(*required_columns), path, len(actual_types))


@dataclass(frozen=True)
class Corpus:
    train: ValidatedTable
    test: ValidatedTable
    stop_words: Sequence[str]


def open_corpus(spark: SparkSession, folder: str) -> Corpus:
    """Open and validate both text tables in a folder, and read its stop words."""
    return Corpus(
        *run_concurrently(
            spark,
            lambda: open_table(spark, folder, "train_texts"),
            lambda: open_table(spark, folder, "test_texts"),
            lambda: read_stop_words(spark, folder),
        )
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test tables by name, adding a ``split`` column. Missing columns are filled with null."""
    return train.select(F.lit("train").alias("split"), "*").unionByName(
        test.select(F.lit("test").alias("split"), "*"), allowMissingColumns=True
    )


def read_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``split``, ``id`` and ``text`` of every labelled and unlabelled passage."""
    train, test = (
        read_texts(spark, folder, name).select("id", "text")
        for name in ("train_texts", "test_texts")
    )
    return union_splits(train, test)
