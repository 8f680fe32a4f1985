"""Publishing job: export stored probabilities as CSV files at fixed paths for downstream tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.functions.values import named
from penprint.plans import blend, exports, report
from penprint.runtime import map_concurrently, run_concurrently, union_all
from penprint.sources import handoff
from penprint.sources.corpus import open_table


def publish_results(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    models: Sequence[str] = blend.DEFAULT_MODELS,
) -> list[str]:
    """Publish each model's out-of-fold and submission files, the blended submission, and the comparison of all models.

    Returns the output file names. The input and output folders may be the same. Nothing is written if a model is missing.
    """
    test = open_table(spark, input_folder, "test_texts")
    blend.blend_submissions(spark, input_folder, input_folder, output_folder, models)
    oof, submissions = (
        handoff.read_stored_models(spark, input_folder, kind, models)
        for kind in handoff.STORED_TABLES
    )
    run_concurrently(
        spark,
        lambda: exports.export_out_of_fold(oof.rows, oof.classes, output_folder),
        lambda: exports.export_submissions(
            submissions.rows, test.rows, submissions.classes, output_folder
        ),
    )
    report.report_metrics(spark, input_folder, input_folder, output_folder)
    model_files = [
        handoff.file_name(kind, model)
        for kind in handoff.STORED_TABLES
        for model in models
    ]
    return [
        *model_files,
        handoff.file_name(handoff.SUBMISSION, blend.FINAL_BLEND),
        report.COMPARISON,
    ]


def read_published(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read published files as plain CSV and unpivot to one row per file (``path``), key (``record``) and column (``field``)."""

    def read_unpivoted(file_name: str) -> DataFrame:
        csv_df = spark.read.csv(f"{folder}/{file_name}", header=True, escape='"')
        key_col, *value_cols = map(named, csv_df.columns)
        long_df = csv_df.unpivot(key_col.alias("record"), value_cols, "field", "value")
        return long_df.select(
            F.lit(file_name).alias("path"),
            "record",
            "field",
            F.col("value").cast("double"),
        )

    return union_all(map_concurrently(spark, read_unpivoted, file_names))
