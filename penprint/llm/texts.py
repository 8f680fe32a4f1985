"""Utilities for applying vectorised functions to a text column in bounded-size blocks and for tokenising text."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from penprint.llm.ragged import (
    bounded_slices,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

BLOCK_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000
WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and repairing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``block_bytes`` each, to keep working memory independent of batch size."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + 1, block_bytes)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless explicitly configured, as a task holds several copies of a batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def map_text_blocks(
    docs: DataFrame,
    text_col: str,
    block_fn: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``block_fn`` to each block of texts. Does not shuffle."""
    limit_arrow_batch_size(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts, block_bytes):
                yield pa.StructArray.from_arrays(
                    block_fn(texts[block]), output_schema.names
                ).cast(arrow_type)

    result_col = temp_column_name()
    # Exploding a single-element array blocks predicate pushdown, which would evaluate the UDF a second time.
    result_df = docs.withColumn(
        result_col, F.explode(F.array(process_blocks(sanitize_text(text_col))))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def to_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the byte length of each string."""
    binary = strings.cast(pa.large_binary())
    if not len(binary):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings and the code point count of each string."""
    utf32_bytes = to_flat_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32).astype(np.int64), pc.utf8_length(
        strings
    ).to_numpy().astype(np.int64)


def from_flat_bytes(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a string array from concatenated bytes and lengths. Inverse of ``to_flat_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(lengths), pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)
    )


def ascii_except(excluded_chars: str) -> bytes:
    return bytes(byte for byte in range(128) if chr(byte) not in excluded_chars)


class Words:
    """A tokenised block of texts. Words are maximal runs of non-separator bytes, with A-Z lowercased.

    ``data`` holds the concatenated texts, each prefixed with a space and with every separator replaced by a space.
    ``text_starts``, ``starts`` and ``ends`` index into ``data``; ``offsets`` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        translation_table = bytes(
            SPACE if byte in separators else byte for byte in range(256)
        ).lower()
        # Trailing padding lets ``hashes`` read eight bytes from any position in a word.
        self.data = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
        ).translate(translation_table)
        self.text_starts = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        )
        boundaries = np.flatnonzero(
            run_start_mask(np.frombuffer(self.data, np.uint8) == SPACE)
        )
        self.starts = boundaries[1::2]
        self.ends = boundaries[2::2]
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        return from_flat_bytes(self.data.translate(None, b" "), self.lengths)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the word ids and the vocabulary."""
        return dictionary_encode(self.strings())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across processes."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        hashes = splitmix64(windows[self.starts] & masks[np.minimum(self.lengths, 8)])
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            windows[self.starts[word_idx] + byte_offsets]
            & masks[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_word_idx] += segment_sums(
            splitmix64(chunks ^ splitmix64(byte_offsets)),
            lengths_to_offsets(n_extra_chunks),
            np.uint64,
        )
        return hashes + self.lengths.astype(np.uint64)


def dictionary_encode(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = pc.dictionary_encode(strings)
    return encoded.indices.to_numpy(), encoded.dictionary
