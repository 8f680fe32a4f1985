"""Queries for label encoding, cross-validation folds and holdout splits."""

from pyspark.sql import DataFrame, SparkSession

from penprint.operators import labels, splits
from penprint.plans.studies import write_fold_sets
from penprint.runtime import broadcast_if_small, scratch_folder
from penprint.sources.outputs import VersionedOutput
from penprint.sources.tables import read_table


def _read_author_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_texts").select("id", "author")


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the class lookup table and return each training passage with its encoded label."""
    passages = _read_author_labels(spark, folder)
    classes = VersionedOutput(
        spark, scratch_folder(spark, "labels"), "classes"
    ).write_table(labels.class_table(passages))
    return passages.join(broadcast_if_small(classes), "author", "left").select(
        "id", "author", "label"
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled passage to one of five shuffled, stratified folds."""
    passages = _read_author_labels(spark, folder)
    return splits.stratified_folds(passages).assign(passages).drop("label")


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Flag a stratified 10% of the labelled passages as the validation holdout."""
    passages = _read_author_labels(spark, folder)
    return splits.with_holdout_flag(passages, splits.stratified_holdout(passages)).drop(
        "label"
    )


def search_fold_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three train/validation splits shared by search trials and return their class distribution."""
    output = VersionedOutput(spark, scratch_folder(spark, "search"), "fold_sets")
    return write_fold_sets(read_table(spark, folder, "train_texts"), output)


LABEL_ENCODING_SQL = """
    SELECT id, author, if(author IS NULL, NULL, dense_rank() OVER (ORDER BY author NULLS LAST) - 1)::INT AS label
    FROM train_texts"""
