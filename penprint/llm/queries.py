"""Predefined queries over a folder with ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables.

Long values are reported as SHA-256 digests so that two runs or two systems can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.llm.bpe import WORD_TOKENIZER, BytePairCodec, encode_documents
from penprint.llm.chat import parse_messages, extract_loss_text
from penprint.llm.decontamination import find_contamination
from penprint.llm.jaccard_join import JoinSettings, cluster_near_duplicates
from penprint.llm.language import PIECE_VOCABULARY, fit_language_model, read_pieces
from penprint.llm.quality import fit_quality_model
from penprint.llm.sharding import assign_shards
from penprint.llm.tables import (
    is_held_out,
    read_documents,
    read_table,
    tokenizer_path,
    training_labels,
)
from penprint.llm.top_k import top_k_search
from penprint.llm.toxicity import TOXIC_SCORE, fit_toxicity_model
from penprint.runtime import broadcast_if_small, materialize

GOOD_QUALITY_SCORE = 0.7


def _digest(strings: Column, separator: str = "") -> Column:
    return F.sha2(F.array_join(strings, separator), 256)


def _classify_scores(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _reassemble_conversations(segments: DataFrame) -> DataFrame:
    """Merge parsed segments into one row per conversation. Only multi-segment conversations are shuffled."""
    split_ids = (
        segments.filter(F.col("segment") != 0)
        .select(F.col("conv_id").alias("divided_id"))
        .distinct()
    )
    split_ids = materialize(split_ids, "divided-conversations")
    if split_ids.isEmpty():
        return segments.drop("segment")

    def concat_segments(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("segment", name)))[name], ""
        ).alias(name)

    split_ids = broadcast_if_small(split_ids)
    join_condition = F.col("conv_id").eqNullSafe(F.col("divided_id"))
    totals = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    merged = segments.join(split_ids, join_condition, "left_semi").groupBy("conv_id")
    merged = merged.agg(concat_segments("spelled"), concat_segments("trained"), *totals)
    return (
        segments.join(split_ids, join_condition, "left_anti")
        .drop("segment")
        .unionByName(merged)
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Return digests of each conversation's messages and loss text, parsed from the output of ``format_chats``."""
    turn_texts = F.transform(
        "messages",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    segments = chats.withColumn("messages", parse_messages(F.col("formatted"))).select(
        "conv_id",
        "segment",
        F.size("messages").cast("bigint").alias("n_turns"),
        F.array_join(turn_texts, "").alias("spelled"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    return _reassemble_conversations(segments).select(
        "conv_id",
        "n_turns",
        F.sha2("spelled", 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by integer inner product, excluding the vector itself."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model fitted on the training split."""
    docs = read_documents(spark, folder)
    return _classify_scores(
        fit_quality_model(docs, training_labels(spark, folder)).transform(docs),
        GOOD_QUALITY_SCORE,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, using a model fitted on the training split."""
    docs = read_documents(spark, folder)
    return _classify_scores(
        fit_toxicity_model(docs, training_labels(spark, folder)).transform(docs),
        TOXIC_SCORE,
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_documents(spark, folder), JoinSettings(width=4, threshold=0.85)
    )


def predicted_languages(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Predict each document's language, using a model fitted on the training split."""
    docs = read_documents(spark, folder)
    pieces = read_pieces(tokenizer_path(PIECE_VOCABULARY, tokenizer_folder))
    predictions = fit_language_model(docs.filter(~is_held_out()), pieces).transform(
        docs
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report which benchmark items matched."""
    hits = find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 size-balanced shards. Identical texts have the same coordinates, so they are colocated."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = {
        "size": F.octet_length(text_bytes).cast("bigint") + 1,
        "text_crc32": F.crc32(text_bytes),
    }
    shards = assign_shards(
        read_table(spark, folder, "documents").withColumns(metadata),
        list(metadata),
        n_shards=16,
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    codec = BytePairCodec(tokenizer_path(WORD_TOKENIZER, tokenizer_folder))
    return encode_documents(
        read_documents(spark, folder), codec, with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM (SELECT own.vec_id AS query_id, other.vec_id, list_dot_product(own.vector, other.vector)::BIGINT AS score
          FROM vectors own JOIN vectors other ON own.vec_id <> other.vec_id WHERE own.vec_id % 50 = 0)
    QUALIFY rank <= 5"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words, len(words) AS n_words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark WHERE width > 0),
    phrases AS (
        SELECT item_id, unnest(list_transform(range(len(words) - width + 1),
            lambda i: array_to_string(words[i + 1:i + width], ' '))) AS phrase FROM items),
    runs AS (
        SELECT doc_id, width, unnest(range(n_words - width + 1)) AS place,
            unnest(list_transform(range(n_words - width + 1),
                lambda i: array_to_string(words[i + 1:i + width], ' '))) AS phrase
        FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
        FROM runs JOIN phrases USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
