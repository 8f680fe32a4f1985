"""Inputs for corpus preparation: a folder of Parquet tables and public vocabulary files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.sources.tables import repartition_if_needed, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it for text processing if needed."""
    return repartition_if_needed(
        read_table(spark, folder, "documents"), table_path(folder, "documents")
    )


def is_held_out() -> Column:
    """Return a predicate for documents in the 25% holdout split, which is excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs access to it."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)
