"""Detect benchmark contamination in training documents.

Each task builds an FM-index over one shard of its documents at a time and searches it for the benchmark's phrases,
so the corpus is never shuffled. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. A phrase is an n-gram of ``window`` words from a benchmark item, or the whole item if it is shorter.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.llm.fm_index import FMIndex
from penprint.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from penprint.llm.spans import merge_spans, replace_spans
from penprint.llm.texts import (
    Words,
    ascii_except,
    sanitize_text,
    temp_column_name,
    map_text_blocks,
)
from penprint.operators.ranking import with_running_total
from penprint.runtime import materialize

SEPARATORS = ascii_except(string.ascii_letters + string.digits)
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 4 << 20
_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_MATCH_SCHEMA_TEMPLATE = "n_words bigint, spans array<struct<start: int, end: int, first_word: int, end_word: int>>, item_ids array<{}>"


@dataclass(frozen=True)
class Phrases:
    """The phrases in a block of benchmark items. Phrase ``p`` is ``words[ends[p] - lengths[p] : ends[p]]``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "Phrases":
        tokenized = Words(benchmark["text"].combine_chunks(), SEPARATORS)
        words, vocabulary = tokenized.encoded()
        lengths = np.minimum(tokenized.counts, window)
        n_phrases = np.where(tokenized.counts > 0, tokenized.counts - lengths + 1, 0)
        ends = concat_ranges(tokenized.offsets[:-1] + lengths, n_phrases)
        items = segment_ids(n_phrases)
        return cls(
            benchmark["item_id"].combine_chunks(),
            vocabulary,
            words,
            ends,
            lengths[items],
            items,
        )

    def find_in(self, texts: pa.Array) -> list[np.ndarray | pa.Array]:
        """Return the word count, merged match spans and matching item ids for each text."""
        shard = Words(texts, SEPARATORS)
        words, vocabulary = shard.encoded()
        # Terminate each text with a unique sentinel, so that matches cannot cross text boundaries.
        first_word_symbol = len(texts) + 1
        index = FMIndex(
            np.insert(
                words + first_word_symbol,
                shard.offsets[1:],
                np.arange(1, first_word_symbol),
            )
        )
        symbols = (
            pc.add(pc.index_in(self.vocabulary, vocabulary), first_word_symbol)
            .fill_null(-1)
            .to_numpy()
        )
        first_rows, n_rows = index.search(symbols[self.words], self.ends, self.lengths)

        # Identical phrases share an FM-index row range, so deduplicate them and locate each range only once.
        matched = np.flatnonzero(n_rows)
        matched = matched[np.lexsort((self.lengths[matched], first_rows[matched]))]
        run_starts = np.flatnonzero(
            run_start_mask(first_rows[matched]) | run_start_mask(self.lengths[matched])
        )
        distinct = matched[run_starts]
        positions = index.locate(concat_ranges(first_rows[distinct], n_rows[distinct]))
        phrase_idx = segment_ids(n_rows[distinct])
        doc_idx = (
            np.searchsorted(lengths_to_offsets(shard.counts + 1), positions, "right")
            - 1
        )
        spans = _merge_match_spans(
            shard, positions - doc_idx, self.lengths[distinct][phrase_idx]
        )

        doc_idx, phrase_idx = np.unique(np.stack([doc_idx, phrase_idx]), axis=1)
        run_lengths = np.diff(run_starts, append=len(matched))[phrase_idx]
        items = self.items[matched[concat_ranges(run_starts[phrase_idx], run_lengths)]]
        doc_idx, items = np.unique(
            np.stack([np.repeat(doc_idx, run_lengths), items]), axis=1
        )
        return [
            shard.counts,
            spans,
            to_list_array(
                self.item_ids.take(items), np.bincount(doc_idx, minlength=len(texts))
            ),
        ]


def _merge_match_spans(
    shard: Words, first_words: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping matches and return the spans for each text, with both code point and word offsets."""
    order = np.argsort(first_words)
    first_words, end_words = first_words[order], np.maximum.accumulate(
        (first_words + lengths)[order]
    )
    is_span_start = first_words >= np.append(0, end_words)[:-1]
    first_words = first_words[is_span_start]
    end_words = end_words[np.roll(is_span_start, -1)]
    doc_idx = np.searchsorted(shard.offsets, first_words, "right") - 1
    continuation_bytes = np.flatnonzero(np.frombuffer(shard.data, np.uint8) >> 6 == 2)
    byte_offsets = np.stack(
        [
            shard.text_starts[doc_idx],
            shard.starts[first_words],
            shard.ends[end_words - 1],
        ]
    )
    doc_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    fields = [
        starts - doc_starts,
        ends - doc_starts,
        first_words - shard.offsets[doc_idx],
        end_words - shard.offsets[doc_idx],
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS),
        np.bincount(doc_idx, minlength=len(shard.counts)),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark as one or more Arrow tables, each exceeding ``block_bytes`` by at most one item."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).withColumn(
        "size", F.octet_length("text") + 1
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    with_offsets = with_running_total(
        items.distinct(), [], ["item_id", "text"], F.col("size"), "through"
    )
    for start in range(0, total_bytes, block_bytes):
        yield with_offsets.filter(
            F.col("through").between(start + 1, start + block_bytes)
        ).toArrow()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    text_col: str = "text",
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (item_id, text).

    Adds the following columns, overwriting any with the same names:

    - ``n_words``: the document's word count.
    - ``spans``: merged phrase matches, as code point offsets (start, end) and word offsets (first_word, end_word).
    - ``item_ids``: the sorted, distinct ids of the matching benchmark items.
    - ``n_hit``: the number of words inside the spans.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``.

    All rows are preserved, including duplicates. Null and empty texts have no words in either input. An item with a
    null id counts towards ``n_hit`` but is omitted from ``item_ids``.

    The benchmark's size is checked before it is sent to the executors. If it exceeds ``benchmark_block_bytes``, it is
    split into blocks, with one pass over the documents per block.
    """
    if window < 1:
        raise InputError("A phrase needs at least one word.")
    schema = _MATCH_SCHEMA_TEMPLATE.format(
        benchmark.schema["item_id"].dataType.simpleString()
    )
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark, benchmark_block_bytes)
    ):
        find_matches = Phrases.of(block, window).find_in
        if block_idx == 0:
            hits = map_text_blocks(docs, text_col, find_matches, schema, SHARD_BYTES)
            continue
        previous_col = temp_column_name()
        hits = materialize(
            hits.withColumn(previous_col, F.struct("spans", "item_ids")),
            "contamination",
        )
        merged_cols = {
            "spans": merge_spans(
                F.concat(F.col(previous_col)["spans"], "spans"), ("end", "end_word")
            ),
            "item_ids": F.concat(F.col(previous_col)["item_ids"], "item_ids"),
        }
        hits = (
            map_text_blocks(hits, text_col, find_matches, schema, SHARD_BYTES)
            .withColumns(merged_cols)
            .drop(previous_col)
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    hits = hits.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": n_hit,
        }
    )
    return hits.withColumn(
        "contaminated",
        (hits.n_hit > 0) & (100 * hits.n_hit >= min_percent * hits.n_words),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    nested = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        find_contamination(nested, benchmark)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def remove_contaminated_spans(hits: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove the spans found by ``find_contamination`` from each text, as an alternative to dropping documents."""
    return hits.withColumn(text_col, replace_spans(F.col(text_col), F.col("spans"), ""))
