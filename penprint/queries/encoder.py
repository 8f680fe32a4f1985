"""Queries for a text encoder's inputs (subword ids) and stored outputs (logits and passage embeddings)."""

import os

from pyspark.sql import DataFrame, SparkSession

from penprint.errors import InputError
from penprint.functions.probabilities import class_name_to_label
from penprint.operators import encoder
from penprint.operators.labels import class_sizes
from penprint.operators.predictions import expand_probs_to_columns
from penprint.operators.subwords import SubwordTokenizer
from penprint.plans import exports, finetuning
from penprint.queries import shared_sql as sql
from penprint.runtime import scratch_folder
from penprint.sources.corpus import union_splits
from penprint.sources.tables import AUTHORS, EMBEDDING_WIDTH, read_table, read_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def load_saved_head(spark: SparkSession, folder: str) -> encoder.LinearHead:
    return encoder.LinearHead.from_table(
        read_table(spark, folder, "head_weights"), AUTHORS, EMBEDDING_WIDTH
    )


def _load_tokenizer(path: str | None) -> SubwordTokenizer:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_TOKENIZER}."
        )
    return SubwordTokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def subword_tokens(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each passage into windows of at most 128 subword ids, with the class index for labelled passages."""
    train = read_texts(spark, folder)
    test = read_texts(spark, folder, "test_texts")
    label = class_name_to_label("author", list(class_sizes(train))).alias("label")
    return _load_tokenizer(tokenizer_path).windows(
        union_splits(train, test).select("split", "id", label, "text")
    )


def finetune_batches_job(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Publish padded training, validation and test batches with labels, for an external encoder trainer."""
    return finetuning.write_batches(
        spark, folder, scratch_folder(spark, "batches"), _load_tokenizer(tokenizer_path)
    )


def logits_to_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the encoder's logits to class probabilities and a predicted author."""
    probs_df = encoder.with_softmax(
        read_table(spark, folder, "epoch_logits").distinct(), len(AUTHORS)
    )
    return encoder.with_class_columns(probs_df, ["id", "split", "epoch"], AUTHORS)


def checkpoint_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation accuracy and log loss per epoch, and flag the best checkpoint."""
    return encoder.compute_checkpoint_metrics(
        read_table(spark, folder, "epoch_logits"),
        read_table(spark, folder, "train_texts"),
        AUTHORS,
    )


def best_checkpoint_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the test probabilities of the encoder's best epoch as its submission."""
    tables = [
        read_table(spark, folder, name)
        for name in ("epoch_logits", "train_texts", "test_texts")
    ]
    submission_df = exports.export_best_checkpoint(
        *tables, AUTHORS, scratch_folder(spark, "export")
    )
    return expand_probs_to_columns(submission_df, AUTHORS)


def batch_score_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored embedding with the saved head. Deduplication runs after scoring, when rows are narrow."""
    scored_df = load_saved_head(spark, folder).score(
        read_table(spark, folder, "text_vectors")
    )
    return encoder.with_class_columns(scored_df, ["id"], AUTHORS).distinct()


LOGITS_TO_PROBABILITIES_SQL = (
    f"SELECT *, {sql.PREDICTED} AS predicted FROM {sql.LOGIT_PROBABILITIES}"
)

CHECKPOINT_METRICS_SQL = f"""
    SELECT epoch, count(*) AS n_rows, avg((author = predicted)::INT) AS accuracy, avg(loss) AS log_loss,
        row_number() OVER (ORDER BY avg(loss), epoch) = 1 AS is_best
    FROM {sql.scored_predictions(sql.LOGIT_PROBABILITIES)} WHERE split = 'val' AND dvk IS NOT NULL GROUP BY epoch"""

BEST_CHECKPOINT_SUBMISSION_SQL = f"""
    SELECT id, epoch, coalesce(dvk, 1 / 3) AS dvk, coalesce(lmr, 1 / 3) AS lmr, coalesce(tzo, 1 / 3) AS tzo
    FROM (SELECT id, 'test' AS split, (SELECT epoch FROM ({CHECKPOINT_METRICS_SQL}) WHERE is_best) AS epoch
          FROM test_texts)
        LEFT JOIN {sql.LOGIT_PROBABILITIES} USING (id, split, epoch)
    WHERE epoch IS NOT NULL"""

_HEAD_LOGITS = """(
    SELECT id, if(len(embedding) = 32 AND list_count(embedding) = 32, list_transform(head, lambda class:
        class.bias + list_sum(list_transform(range(1, 33), lambda i: class.weights[i] * embedding[i]))), NULL) AS logits
    FROM (SELECT DISTINCT *, (SELECT list(head_weights ORDER BY author) FROM head_weights) AS head
          FROM text_vectors))"""

VECTOR_SCORES_SQL = (
    f"SELECT *, {sql.PREDICTED} AS predicted FROM {sql.softmax(_HEAD_LOGITS)}"
)
