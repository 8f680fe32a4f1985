"""Fine-tuning data preparation: padded training, validation and test batches for an external encoder trainer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.operators.batches import build_padded_batches
from penprint.operators.splits import stratified_holdout, with_holdout_flag
from penprint.operators.subwords import SubwordTokenizer
from penprint.runtime import map_concurrently, create_local_df, staged, union_all
from penprint.sources.corpus import union_splits, open_table
from penprint.sources.results import Result

SPLITS = ("training", "validation", "test")
CLASSES = "classes"


def write_batches(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    tokenizer: SubwordTokenizer,
    batch_size: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Publish the classes table and a ``<split>_batches`` table for each of ``SPLITS``, and return all batches.

    A stratified 10% of the labelled passages is held out for validation, with all their windows. Training rows
    are shuffled by a seeded hash and the rest are sorted by id, so batches do not depend on the input's storage layout.
    """
    train, test = map_concurrently(
        spark,
        lambda name: open_table(spark, input_folder, name),
        ["train_texts", "test_texts"],
    )
    holdout = stratified_holdout(train.rows, seed=seed)
    passages = union_splits(
        with_holdout_flag(train.texts, holdout),
        test.texts.withColumn("held_out", F.lit(False)),
    )
    windows = tokenizer.windows(passages.drop("author"))
    batch_split = (
        F.when(F.col("split") == "test", "test")
        .when(F.col("held_out"), "validation")
        .otherwise("training")
    )
    random_sort_key = F.when(
        batch_split == "training",
        F.xxhash64(F.lit(f"batches {seed}"), "id", "window_index"),
    )
    with staged(
        windows.withColumns({"part": batch_split, "draw": random_sort_key}), "windows"
    ) as staged_windows:
        batches = build_padded_batches(
            staged_windows,
            "part",
            ["draw", "id", "window_index"],
            batch_size,
            tokenizer.padding_id,
        )
    metadata_cols = [
        "split",
        "id",
        "window_index",
        "label",
        "held_out",
        "batch",
        "slot",
        "n_tokens",
    ]

    def write_split(name: str) -> DataFrame:
        split_df = batches.filter(F.col("part") == name).select(
            *metadata_cols, "input_ids", "attention_mask"
        )
        return Result(spark, output_folder, f"{name}_batches").write_table(split_df)

    classes = create_local_df(
        spark, enumerate(holdout.classes), "label int, author string"
    )
    Result(spark, output_folder, CLASSES).write_table(classes.coalesce(1))
    return union_all(map_concurrently(spark, write_split, SPLITS))
