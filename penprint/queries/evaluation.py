"""Queries that evaluate the stored out-of-fold probabilities, overall and by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.functions import text
from penprint.functions.probabilities import label_to_class_name
from penprint.operators import metrics
from penprint.plans import report
from penprint.queries import shared_sql as sql
from penprint.runtime import scratch_folder
from penprint.sources import handoff, scalar_log
from penprint.sources.tables import AUTHORS, read_table, read_texts


def _read_scored_predictions(
    spark: SparkSession, folder: str, labels: DataFrame | None = None
) -> DataFrame:
    if labels is None:
        labels = metrics.get_true_labels(
            read_table(spark, folder, "train_texts"), AUTHORS
        )
    return metrics.evaluate_predictions(
        handoff.read_stored_probabilities(spark, folder, "oof_probs"),
        labels,
        len(AUTHORS),
    )


def metrics_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the comparison file with each model's accuracy, macro F1 and log loss."""
    return report.report_metrics(spark, folder, folder, scratch_folder(spark, "report"))


def predicted_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's prediction and loss for every labelled passage, for error analysis."""
    return _read_scored_predictions(spark, folder).select(
        "model",
        "id",
        label_to_class_name("label", AUTHORS).alias("author"),
        label_to_class_name("predicted", AUTHORS).alias("predicted"),
        F.array_max("probs").alias("confidence"),
        F.expr("label = predicted as is_correct"),
        "loss",
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix of true versus predicted authors."""
    return metrics.confusion_matrix(
        _read_scored_predictions(spark, folder), "model", AUTHORS
    )


def per_author_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 per model and author."""
    return metrics.per_class_scores(
        _read_scored_predictions(spark, folder), "model", AUTHORS
    )


def fold_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Append each model's per-fold and overall log loss to a scalar log, and return the logged rows."""
    entries = scalar_log.fold_loss_entries(
        metrics.loss_by_fold(_read_scored_predictions(spark, folder), ["model"])
    )
    return scalar_log.ScalarLog(spark, scratch_folder(spark, "report")).append(entries)


def metrics_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy and log loss by passage length, in 10-word buckets with a final 100+ bucket."""
    min_words = F.least(
        F.floor(text.word_count(text.fill_missing_text("text")) / 10) * 10, F.lit(100)
    )
    labels = metrics.get_true_labels(
        read_texts(spark, folder), AUTHORS, min_words.cast("int").alias("min_words")
    )
    return metrics.summarise_metrics(
        _read_scored_predictions(spark, folder, labels), ["model", "min_words"]
    ).drop("f1_macro")


def metrics_by_work(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, macro F1 and log loss per source book, to find books where a model performs poorly."""
    passages = read_table(spark, folder, "train_texts").filter("work_id is not null")
    labels = metrics.get_true_labels(passages, AUTHORS, "work_id")
    return metrics.summarise_metrics(
        _read_scored_predictions(spark, folder, labels), ["model", "work_id"]
    )


def calibration_by_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each model's calibration as mean confidence, accuracy and log loss per confidence bin."""
    return metrics.calibration(_read_scored_predictions(spark, folder), "model")


def model_pair_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models pairwise by accuracy gain, loss gain with its standard error, and overlap in misclassifications."""
    return metrics.compare_model_pairs(_read_scored_predictions(spark, folder))


def holdout_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the cross-validated models and the encoder checkpoints on the passages common to all of them."""
    return report.compare_on_same_passages(
        handoff.read_stored_probabilities(spark, folder, "oof_probs"),
        read_table(spark, folder, "epoch_logits"),
        read_table(spark, folder, "train_texts"),
        AUTHORS,
    )


MODEL_METRICS_SQL = sql.report_metrics(sql.OOF_SCORED_PREDICTIONS, "model")

PREDICTED_AUTHORS_SQL = f"""
    SELECT model, id, author, predicted, greatest(dvk, lmr, tzo) AS confidence, author = predicted AS is_correct, loss
    FROM {sql.OOF_SCORED_PREDICTIONS}"""

CONFUSION_MATRIX_SQL = f"""
    WITH scored AS {sql.OOF_SCORED_PREDICTIONS},
    cells AS (
        SELECT *, unnest({list(AUTHORS)}) AS predicted
        FROM (SELECT model, unnest({list(AUTHORS)}) AS author FROM (SELECT DISTINCT model FROM scored)))
    SELECT model, author, predicted, count(id) AS n_rows,
        n_rows / nullif(sum(n_rows) OVER (PARTITION BY model, author), 0) AS row_share
    FROM cells LEFT JOIN scored USING (model, author, predicted) GROUP BY model, author, predicted"""

PER_AUTHOR_F1_SQL = f"""
    SELECT model, class AS author, n_true, n_predicted, n_correct,
        if(n_predicted = 0, 0, n_correct / n_predicted) AS "precision",
        if(n_true = 0, 0, n_correct / n_true) AS recall, 2 * n_correct / (n_true + n_predicted) AS f1
    FROM (SELECT model, class, count(*) FILTER (author = class) AS n_true,
              count(*) FILTER (predicted = class) AS n_predicted, count(*) FILTER (author = predicted) AS n_correct
          FROM (SELECT *, unnest(list_distinct([author, predicted])) AS class FROM {sql.OOF_SCORED_PREDICTIONS}) GROUP BY ALL)"""

FOLD_LOG_LOSS_SQL = f"""
    WITH scored AS {sql.OOF_SCORED_PREDICTIONS}
    SELECT model, 'Fold/LogLoss' AS tag, fold::BIGINT AS step, count(*) AS n_rows, avg(loss) AS value
    FROM scored GROUP BY model, fold
    UNION ALL SELECT model, 'Metric/Final_OOF_LogLoss', 0, count(*), avg(loss) FROM scored GROUP BY model"""

METRICS_BY_LENGTH_SQL = f"""
    SELECT model, least(len({sql.WORDS}) // 10 * 10, 100)::INT AS min_words, count(*) AS n_rows,
        avg((author = predicted)::INT) AS accuracy, avg(loss) AS log_loss
    FROM {sql.OOF_SCORED_PREDICTIONS} GROUP BY ALL"""

METRICS_BY_WORK_SQL = sql.report_metrics(
    f"(FROM {sql.OOF_SCORED_PREDICTIONS} WHERE work_id IS NOT NULL)", "model, work_id"
)

CALIBRATION_BY_CONFIDENCE_SQL = f"""
    SELECT model, greatest(0, least(floor(confidence * 10), 9))::INT AS band, count(*) AS n_rows,
        avg(confidence) AS mean_confidence, avg((author = predicted)::INT) AS accuracy, avg(loss) AS log_loss
    FROM ({PREDICTED_AUTHORS_SQL}) GROUP BY ALL"""

MODEL_PAIR_COMPARISON_SQL = f"""
    WITH scored AS ({PREDICTED_AUTHORS_SQL})
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_rows,
        count(*) FILTER (a.is_correct > b.is_correct) AS n_only_a,
        count(*) FILTER (a.is_correct < b.is_correct) AS n_only_b,
        count(*) FILTER (NOT (a.is_correct OR b.is_correct)) AS n_neither,
        (n_only_a - n_only_b) / n_rows AS accuracy_gain, avg(b.loss - a.loss) AS loss_gain,
        stddev_samp(b.loss - a.loss) / sqrt(n_rows) AS loss_gain_error
    FROM scored a JOIN scored b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model"""

_CANDIDATE_PREDICTIONS = f"""(
    SELECT * FROM (
        SELECT 'oof' AS source, model, id, dvk, lmr, tzo FROM {sql.imputed_probabilities("oof_probs")}
        UNION ALL
        SELECT 'encoder', 'epoch_' || epoch, id, dvk, lmr, tzo FROM {sql.LOGIT_PROBABILITIES} WHERE split = 'val')
    QUALIFY count(dvk) OVER (PARTITION BY id) = count(DISTINCT (source, model)) OVER ())"""

HOLDOUT_COMPARISON_SQL = sql.report_metrics(
    sql.scored_predictions(_CANDIDATE_PREDICTIONS), "source, model"
)
