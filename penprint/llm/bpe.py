"""Byte-pair encoding and decoding of documents with a byte-level ``tokenizer.json`` file.

A task cuts a block of texts into words, merges each distinct word once, and copies its tokens to its occurrences.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.llm.merge_table import MergeTable
from penprint.llm.ragged import (
    to_list_array,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from penprint.llm.texts import (
    dictionary_encode,
    to_flat_bytes,
    iter_text_blocks,
    map_text_blocks,
)
from penprint.llm.word_splitter import WordSplitter, byte_alphabet

WORD_TOKENIZER = "word_bpe_49k.json"
BLOCK_BYTES = 4 << 20
SYMBOLS_PER_BATCH = 1 << 18


class BytePairCodec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Ignores truncation, padding and templates."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as config_file:
            config = json.load(config_file)
        model = config["model"]
        added = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(unsupported)
        ):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._split = WordSplitter(config)

        vocab = model["vocab"]
        alphabet = byte_alphabet()
        word_suffix = model["end_of_word_suffix"] or ""
        byte_chars = sorted(alphabet, key=alphabet.get)
        self._byte_ids = np.array([vocab[char] for char in byte_chars])
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in byte_chars]
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        self._merges = MergeTable(merges, reach=max(map(len, vocab)))

        specials = {
            token["content"]: token["id"]
            for token in sorted(added, key=lambda token: -len(token["content"]))
        }
        self._special = re.compile(f"({'|'.join(map(re.escape, specials)) or '(?!)'})")
        self._special_ids = specials

        # Without a decoder, decoding joins the raw vocabulary tokens with spaces.
        self._joiner = b"" if decoder else b" "
        pieces = [b""] * (max((vocab | specials).values()) + 1)
        for token, token_id in (vocab | specials).items():
            pieces[token_id] = (
                bytes(map(alphabet.get, token))
                if decoder and token not in specials
                else token.encode()
            )
        self._pieces = pa.array(pieces, pa.large_binary())

    def _words(self, texts: pa.Array) -> tuple[pa.Array, list[int], list[int]]:
        """Return the flattened words (null for special tokens), the word count per text, and the special token ids."""
        word_arrays, special_ids = [], []
        for text in texts.to_pylist():
            plain_text, *rest = self._special.split(text)
            words = self._split(plain_text)
            for special_token, plain_text in zip(rest[::2], rest[1::2]):
                special_ids.append(self._special_ids[special_token])
                words += [None, *self._split(plain_text)]
            word_arrays.append(pa.array(words, pa.large_string()))
        return (
            pa.concat_arrays(word_arrays),
            [len(words) for words in word_arrays],
            special_ids,
        )

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, lengths = to_flat_bytes(words)
        symbols = self._byte_ids[data]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        return self._merges.apply(symbols, lengths)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, n_words, special_ids = self._words(texts)
        word_ids, unique_words = dictionary_encode(words.drop_null())
        parts = [
            self._merge(unique_words[batch])
            for batch in iter_text_blocks(unique_words, SYMBOLS_PER_BATCH)
        ]
        parts.append(
            (np.array(special_ids, np.int32), np.ones(len(special_ids), np.int64))
        )
        tokens, lengths = map(np.concatenate, zip(*parts))

        is_word = words.is_valid().to_numpy(zero_copy_only=False)
        indices = np.empty(len(words), np.int64)
        indices[is_word], indices[~is_word] = word_ids, len(unique_words) + np.arange(
            len(special_ids)
        )
        flat_ids = tokens[
            concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
        ]
        return to_list_array(
            flat_ids, segment_sums(lengths[indices], lengths_to_offsets(n_words))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._pieces))
        pieces = to_list_array(
            self._pieces.take(flat_ids[in_vocab]),
            segment_sums(in_vocab, lengths_to_offsets(lengths)),
        )
        joined = pc.binary_join(pieces, pa.scalar(self._joiner, pa.large_binary()))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``with_decoded`` is set, a ``decoded`` column in the same pass.

    Special tokens that appear in the text are encoded as such, but none are inserted. Null and empty texts produce no
    tokens. All rows are preserved, including duplicates, and existing columns with the same names are overwritten.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if with_decoded else [ids]

    schema = "token_ids array<int>" + (", decoded string" if with_decoded else "")
    return map_text_blocks(docs, text_col, encode, schema, BLOCK_BYTES)


def decode_documents(
    docs: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for block in bounded_slices(
                ids.value_lengths().fill_null(0).to_numpy() + 1, SYMBOLS_PER_BATCH
            ):
                yield codec.decode(ids[block])

    return docs.withColumn("decoded", decode(ids_col))
