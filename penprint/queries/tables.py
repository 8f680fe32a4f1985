"""Ingestion and export queries: CSV uploads, data quality checks and hand-off files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.operators import checks
from penprint.operators.predictions import expand_probs_to_columns
from penprint.plans import exports, ingest, publishing
from penprint.queries import shared_sql as sql
from penprint.runtime import scratch_folder, union_all
from penprint.sources import handoff, uploads
from penprint.sources.corpus import open_table
from penprint.sources.outputs import VersionedOutput
from penprint.sources.tables import AUTHORS, read_table


def _load_uploads(
    spark: SparkSession, folder: str, layout: uploads.Layout
) -> DataFrame:
    output = VersionedOutput(spark, scratch_folder(spark, "uploads"), "tables")
    return ingest.load_uploads(read_table(spark, folder, "csv_files"), layout, output)


def load_text_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labelled and unlabelled uploads into passage tables, quarantining malformed records."""
    return _load_uploads(spark, folder, uploads.TEXT_LAYOUT)


def load_probability_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the out-of-fold and submission uploads into one probability table, quarantining malformed records."""
    return _load_uploads(spark, folder, uploads.probability_layout(AUTHORS))


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each uploaded file can be loaded and how many of its records would be rejected."""
    layout = uploads.TEXT_LAYOUT | uploads.probability_layout(AUTHORS)
    return uploads.audit(uploads.parse(read_table(spark, folder, "csv_files"), layout))


def text_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report the shape, missing texts and labels, overlapping ids and smallest class size of both text tables."""
    return checks.check_text_tables(
        open_table(spark, folder, "train_texts"),
        open_table(spark, folder, "test_texts"),
    )


def handoff_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each model's probabilities match the passage ids and are complete."""
    return union_all(
        checks.check_probabilities(
            handoff.read_stored_probabilities(spark, folder, f"{source}_probs"),
            read_table(spark, folder, text_table),
            len(AUTHORS),
        ).select(F.lit(source).alias("source"), "*")
        for source, text_table in (("oof", "train_texts"), ("test", "test_texts"))
    )


def oof_repair_export(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing out-of-fold probabilities and publish each model's hand-off file."""
    oof = handoff.read_stored_probabilities(spark, folder, "oof_probs")
    return expand_probs_to_columns(
        exports.export_out_of_fold(oof, AUTHORS, scratch_folder(spark, "export")),
        AUTHORS,
    )


def submission_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a complete submission for each model that has final predictions."""
    predictions = handoff.filter_final_predictions(
        handoff.read_stored_probabilities(spark, folder, "test_probs")
    )
    passages = read_table(spark, folder, "test_texts")
    submissions = exports.export_submissions(
        predictions, passages, AUTHORS, scratch_folder(spark, "export")
    )
    return expand_probs_to_columns(submissions, AUTHORS)


def fold_average_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mean of the fold models' test predictions as one submission per model."""
    fold_predictions = handoff.read_stored_probabilities(
        spark, folder, "test_probs"
    ).filter("fold >= 0")
    submissions = exports.export_fold_averages(
        fold_predictions, AUTHORS, scratch_folder(spark, "export")
    )
    return expand_probs_to_columns(submissions, AUTHORS)


def publish_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all hand-off files twice to the same folder, then read them back as plain CSV."""
    output_folder = scratch_folder(spark, "published")
    for _ in range(2):
        names = publishing.publish_results(spark, folder, output_folder)
    return publishing.read_published(spark, output_folder, names)


def _text_checks_sql(table: str) -> str:
    return f"""
        count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {table}))::INT AS n_columns,
        count(*) - count(text) AS n_null_text,
        count(*) FILTER (regexp_full_match(text, '{sql.WHITE_SPACE}*')) AS n_blank_text,
        (SELECT count(*) FROM train_texts JOIN test_texts USING (id)) AS n_shared_ids"""


def _probability_checks_sql(source: str, text_table: str) -> str:
    return f"""
        SELECT '{source}' AS source, model, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
            (SELECT count(*) FROM {text_table}) - count(DISTINCT id) FILTER (known) AS n_missing_ids,
            count(DISTINCT id) FILTER (NOT known) AS n_unknown_ids,
            count(*) FILTER (incomplete) AS n_incomplete,
            count(*) FILTER (NOT incomplete AND (least(dvk, lmr, tzo) < 0 OR greatest(dvk, lmr, tzo) > 1
                                                 OR abs(dvk + lmr + tzo - 1) > 1e-4)) AS n_invalid
        FROM (SELECT *, id IN (SELECT id FROM {text_table}) AS known,
                  coalesce(isnan(dvk) OR isnan(lmr) OR isnan(tzo), true) AS incomplete
              FROM (SELECT *, count(*) AS copies FROM {source}_probs GROUP BY ALL))
        GROUP BY model"""


TEXT_TABLE_CHECKS_SQL = f"""
    SELECT 'train' AS split, {_text_checks_sql("train_texts")},
        count(*) - count(author) AS n_unlabelled, count(DISTINCT author) AS n_classes,
        (SELECT min(n) FROM (SELECT count(*) AS n FROM train_texts WHERE author IS NOT NULL GROUP BY author))
            AS smallest_class
    FROM train_texts
    UNION ALL SELECT 'test', {_text_checks_sql("test_texts")}, NULL, NULL, NULL FROM test_texts"""

HANDOFF_CHECKS_SQL = f"""
    {_probability_checks_sql("oof", "train_texts")} UNION ALL {_probability_checks_sql("test", "test_texts")}"""

REPAIRED_OOF_SQL = f"SELECT model, id, dvk, lmr, tzo, n_filled FROM {sql.imputed_probabilities('oof_probs')}"

COMPLETE_SUBMISSIONS_SQL = f"""
    WITH submitted AS (FROM {sql.imputed_probabilities("test_probs")} WHERE fold = -1)
    SELECT model, id, coalesce(dvk, 1 / 3) AS dvk, coalesce(lmr, 1 / 3) AS lmr, coalesce(tzo, 1 / 3) AS tzo,
        fold IS NULL AS was_missing
    FROM (SELECT id, unnest((SELECT list(DISTINCT model) FROM submitted)) AS model FROM test_texts)
        LEFT JOIN submitted USING (model, id)"""

FOLD_AVERAGE_SQL = f"""
    SELECT model, id, count(*)::INT AS n_folds, avg(dvk) AS dvk, avg(lmr) AS lmr, avg(tzo) AS tzo
    FROM {sql.imputed_probabilities("test_probs")} WHERE fold >= 0 GROUP BY ALL"""
