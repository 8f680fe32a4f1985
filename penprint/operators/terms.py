"""Per-passage and corpus-wide term counts, either exact or approximate with stated error bounds."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from penprint.functions import text

CHUNK_TERMS = 4_000_000
MIN_COALESCED_PARTITIONS = 1000
# Target text bytes per aggregation task, counted once per n-gram length: about two million terms.
TASK_TEXT_BYTES = 12_000_000
# Up to this many partitions' worth of terms fit in a single task, regardless of how the passages are partitioned.
MAX_UNCHUNKED_PARTITIONS = 2


def with_terms(
    passages: DataFrame, max_words: int, text_col: str = "text", output: str = "terms"
) -> DataFrame:
    """Add an array of all n-grams of 1 to ``max_words`` tokens in the text, including duplicates."""
    tokenized_df = passages.withColumn(output, text.tokenize(text_col))
    return tokenized_df.withColumn(output, text.terms(F.col(output), max_words))


def terms_by_length(
    passages: DataFrame, keep: Sequence[str], max_words: int
) -> DataFrame:
    """Return one row per passage and n-gram length (``n_words``), with the n-grams in ``terms``."""
    tokenized_df = passages.select(*keep, text.tokenize("text").alias("tokens"))
    ngram_arrays = F.array(
        *[text.ngrams(F.col("tokens"), length) for length in range(1, max_words + 1)]
    )
    return tokenized_df.select(*keep, F.posexplode(ngram_arrays)).selectExpr(
        *keep, "pos + 1 as n_words", "col as terms"
    )


def explode_terms(
    passages: DataFrame, keep: Sequence[str], max_words: int
) -> DataFrame:
    """Return one row per occurrence of a ``term``, with its ``n_words``."""
    terms_df = terms_by_length(passages, keep, max_words)
    return terms_df.selectExpr(*keep, "n_words", "explode_outer(terms) as term").filter(
        "term is not null"
    )


def passage_term_counts(passages: DataFrame, max_words: int) -> DataFrame:
    """Count the occurrences of each term in each passage.

    Counts are the run lengths of the passage's sorted terms, which avoids shuffling every term by ``id``.
    """
    sorted_df = terms_by_length(passages, ["id"], max_words).withColumn(
        "terms", F.sort_array("terms")
    )
    run_ends = "array_remove(transform(terms, (term, i) -> if(term <=> get(terms, i + 1), -1, i)), -1)"
    runs = "transform(ends, (last, i) -> struct(terms[last], bigint(last - coalesce(get(ends, i - 1), -1))))"
    return (
        sorted_df.withColumn("ends", F.expr(run_ends))
        .selectExpr("id", "n_words", f"inline({runs}) as (term, occurrences)")
        .select("id", "term", "n_words", "occurrences")
    )


def _explode_sorted_terms(terms_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode ``terms`` into one row per element, paired with the next element in sorted order.

    Exactly one occurrence of each term in a passage differs from its ``next_term``, so counting those gives the
    document frequency without grouping by passage first.
    """
    sorted_df = terms_df.select(*keys, F.sort_array("terms").alias("terms"))
    return sorted_df.selectExpr(
        *keys,
        "inline(arrays_zip(terms, slice(terms, 2, size(terms)))) as (term, next_term)",
    )


def _aggregate_term_counts(
    occurrences_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    return occurrences_df.groupBy(*keys, "term").agg(
        F.count("*").alias("occurrences"),
        F.expr("count_if(not term <=> next_term) as doc_freq"),
    )


def estimate_term_partitions(passages: DataFrame, max_words: int) -> int:
    """Estimate how many partitions are needed to keep the number of terms per task bounded."""
    n_bytes = passages.select(F.sum(F.octet_length("text"))).first()[0] or 1
    return math.ceil(n_bytes * max_words / TASK_TEXT_BYTES)


def repartition_by_key(rows: DataFrame, key: str, min_partitions: int) -> DataFrame:
    """Hash-partition by ``key``, rounding ``min_partitions`` up to a multiple of the default parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism * math.ceil(min_partitions / parallelism), key)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive integer codes starting at 0."""
    return (
        pc.dictionary_encode(values, null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _count_chunk_terms(
    chunk: pa.RecordBatch, lengths: range, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Count the terms in a chunk's ``tokens`` using integer codes, building strings only for the distinct terms."""
    tokens = chunk["tokens"].flatten()
    row_indices = pc.list_parent_indices(chunk["tokens"]).to_numpy()
    token_codes = _factorize(tokens)
    group_codes = np.zeros(len(chunk), np.int64)
    for key in keys:
        group_codes = _factorize(group_codes << 32 | _factorize(chunk[key]))
    starts = np.arange(len(tokens))
    term_codes = group_codes[row_indices]
    is_last_token = np.diff(row_indices, append=-1) != 0
    for length in range(1, lengths.stop):
        term_codes = _factorize(term_codes << 32 | token_codes[starts + length - 1])
        if length in lengths and len(starts):
            occurrences = np.bincount(term_codes)
            term_row_pairs = np.sort(term_codes << 32 | row_indices[starts])
            doc_freq = np.bincount(
                term_row_pairs[np.diff(term_row_pairs, prepend=-1) != 0] >> 32
            )
            start_by_code = np.empty(len(occurrences), np.int64)
            start_by_code[term_codes] = starts
            term_tokens = [
                tokens.take(start_by_code + offset) for offset in range(length)
            ]
            term_strings = pc.binary_join_element_wise(
                *term_tokens, pa.scalar(" ", tokens.type)
            )
            key_columns = {
                key: chunk[key].take(row_indices[start_by_code]) for key in keys
            }
            yield pa.record_batch(
                key_columns
                | {
                    "term": term_strings,
                    "occurrences": occurrences,
                    "doc_freq": doc_freq,
                }
            )
        has_next_token = ~is_last_token[starts + length - 1]
        starts = starts[has_next_token]
        term_codes = term_codes[has_next_token]


def _count_terms_by_chunk(
    passages: DataFrame, lengths: range, keys: Sequence[str] = ()
) -> DataFrame:
    """Count terms of the given lengths per chunk of whole passages. Each task holds one chunk in memory at a time."""
    tokens_per_chunk = CHUNK_TERMS // max(lengths[-1], 2)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch)
            size += len(batch) + len(batch["tokens"].flatten())
            if size >= tokens_per_chunk:
                yield from _count_chunk_terms(pa.concat_batches(chunk), lengths, keys)
                chunk, size = [], 0
        if chunk:
            yield from _count_chunk_terms(pa.concat_batches(chunk), lengths, keys)

    schema = _aggregate_term_counts(
        _explode_sorted_terms(with_terms(passages, 1), keys), keys
    ).schema
    return passages.select(*keys, text.tokenize("text").alias("tokens")).mapInArrow(
        count_partition, schema
    )


def _merge_chunk_counts(
    chunk_counts_df: DataFrame, n_partitions: int, keys: Sequence[str] = ()
) -> DataFrame:
    sums = [
        F.sum(count_col).alias(count_col) for count_col in ("occurrences", "doc_freq")
    ]
    return (
        repartition_by_key(chunk_counts_df, "term", n_partitions)
        .groupBy(*keys, "term")
        .agg(*sums)
    )


def corpus_term_counts(
    passages: DataFrame, max_words: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``occurrences`` and ``doc_freq`` for every term in a single shuffle with partial aggregation.

    A large corpus is counted in chunks, and the partial counts are merged with a partition count scaled to its size.
    """
    n_partitions = estimate_term_partitions(passages, max_words)
    if n_partitions <= MAX_UNCHUNKED_PARTITIONS:
        return _aggregate_term_counts(
            _explode_sorted_terms(with_terms(passages, max_words), keys), keys
        )
    return _merge_chunk_counts(
        _count_terms_by_chunk(passages, range(1, max_words + 1), keys),
        n_partitions,
        keys,
    )


def select_top_terms(counts_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent terms, breaking ties in code point order.

    Coalescing caps the number of partitions that emit a local top ``n``, so the final merge does not grow with the data.
    """
    parallelism = counts_df.sparkSession.sparkContext.defaultParallelism
    return (
        counts_df.coalesce(max(parallelism, MIN_COALESCED_PARTITIONS))
        .orderBy(F.desc("occurrences"), "term")
        .limit(n)
    )


def count_prefix_extensions(
    passages: DataFrame, prefixes_df: DataFrame, length: int
) -> DataFrame:
    """Compute ``corpus_term_counts`` for the ``length``-grams that extend a ``term`` in ``prefixes_df`` by one token."""

    def filter_by_prefix(ngrams_df: DataFrame) -> DataFrame:
        matches_prefix = F.substring_index("term", " ", length - 1) == F.col("stem")
        return ngrams_df.join(
            prefixes_df.selectExpr("term as stem"), matches_prefix, "semi"
        )

    n_partitions = estimate_term_partitions(passages, length)
    if n_partitions <= MAX_UNCHUNKED_PARTITIONS:
        terms_df = passages.select(
            text.ngrams(text.tokenize("text"), length).alias("terms")
        )
        return _aggregate_term_counts(filter_by_prefix(_explode_sorted_terms(terms_df)))
    return _merge_chunk_counts(
        filter_by_prefix(_count_terms_by_chunk(passages, range(length, length + 1))),
        n_partitions,
    )


def smoothed_idf(n_passages: Column, doc_freq: Column) -> Column:
    return F.ln((1 + n_passages) / (1 + doc_freq)) + 1


def with_idf(counts_df: DataFrame, passages: DataFrame) -> DataFrame:
    """Add each term's smoothed inverse document frequency over all passages."""
    return counts_df.withColumn(
        "idf", smoothed_idf(passages.select(F.count("*")).scalar(), F.col("doc_freq"))
    )


def estimate_distinct_terms(passages: DataFrame, key: str, max_words: int) -> DataFrame:
    """Count occurrences and estimate distinct terms (HyperLogLog, 0.8% standard error) per group and n-gram length."""
    return (
        explode_terms(passages, [key], max_words)
        .groupBy(key, "n_words")
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("term"), 14)).alias(
                "distinct_terms"
            ),
        )
    )


def _lossy_count_chunks(
    batches: Iterator[pa.RecordBatch], precision: int, min_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's frequent terms (at least its top ``min_terms``) and its total count under the empty term."""

    def count_frequent_terms(
        chunk: list[pa.Array], size: int
    ) -> Iterator[pa.RecordBatch]:
        value_counts = pc.value_counts(pa.chunked_array(chunk, pa.string()))
        counts = value_counts.field("counts").to_numpy()
        top_terms = value_counts.take(
            np.argsort(-counts, kind="stable")[
                : max(min_terms, (counts > size // precision).sum())
            ]
        )
        yield pa.record_batch(top_terms.flatten(), names=["term", "estimate"])
        yield pa.record_batch({"term": [""], "estimate": [size]})

    chunk, size = [], 0
    for batch in batches:
        chunk.append(batch["terms"].flatten())
        size += len(chunk[-1])
        if size >= CHUNK_TERMS:
            yield from count_frequent_terms(chunk, size)
            chunk, size = [], 0
    yield from count_frequent_terms(chunk, size)


def estimate_top_terms(
    passages: DataFrame, max_words: int, n: int, precision: int = 1_000_000
) -> DataFrame:
    """Estimate the ``n`` most frequent terms with lossy counting, which keeps the long tail out of the shuffle.

    A task only drops terms that make up at most ``1 / precision`` of a chunk, so ``estimate`` undercounts
    by at most ``total_terms / precision``.
    """
    partial_counts_df = (
        with_terms(passages, max_words)
        .select("terms")
        .mapInArrow(
            lambda batches: _lossy_count_chunks(batches, precision, n),
            "term string, estimate bigint",
        )
    )
    # The empty term is a sentinel holding the exact total, so it sorts first and gets rank 0.
    top_terms_df = select_top_terms(
        partial_counts_df.groupBy("term").agg(F.sum("estimate").alias("occurrences")),
        n + 1,
    )
    rank_window = Window.orderBy(F.desc("occurrences"), "term")
    return top_terms_df.select(
        (F.row_number().over(rank_window) - 1).alias("term_rank"),
        "term",
        F.col("occurrences").alias("estimate"),
        F.first("occurrences").over(rank_window).alias("total_terms"),
    ).filter("term_rank > 0")
