"""Prepare training tokens from raw documents: drop toxic, duplicate and contaminated documents, redact, and encode.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, regardless
of their names. Null and empty texts pass every filter and produce no tokens, and an empty input gives an empty output.
Duplicate rows are processed identically until the near-duplicate stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.llm.bpe import WORD_TOKENIZER, BytePairCodec, encode_documents
from penprint.llm.decontamination import drop_contaminated
from penprint.llm.jaccard_join import drop_near_duplicates
from penprint.llm.secret_scan import redact_secrets
from penprint.llm.tables import (
    read_documents,
    read_table,
    tokenizer_path,
    training_labels,
)
from penprint.llm.texts import temp_column_name
from penprint.llm.toxicity import fit_toxicity_model
from penprint.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for rows whose text changed."""
    original_text_col = temp_column_name()
    redacted = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = F.col("text") != F.col(original_text_col)
        redacted = redacted.withColumn(
            "n_chars", F.when(changed, length).otherwise(F.col("n_chars"))
        )
    return redacted.drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the BPE token ids and token count for each document."""
    encoded = encode_documents(docs, BytePairCodec(tokenizer_path(WORD_TOKENIZER)))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
