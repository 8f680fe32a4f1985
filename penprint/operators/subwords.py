"""Tokenize passages into windows of subword ids for an encoder. Requires the optional ``tokenizers`` package."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.functions.text import fill_missing_text
from penprint.functions.values import array_literal

WINDOW_LENGTH = 128
MAX_DEFINITION_BYTES = 64 << 20


def _build_tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Treat special-token strings in a passage as ordinary text to prevent special-token injection.
    tokenizer.encode_special_tokens = True
    return tokenizer


@dataclass(frozen=True)
class SubwordTokenizer:
    """A pretrained tokenizer's JSON definition and the special token ids it prepends and appends to each input."""

    definition: str
    opening: Sequence[int]
    closing: Sequence[int]

    @classmethod
    def from_file(cls, path: str) -> "SubwordTokenizer":
        """Read a local ``tokenizer.json``. Executors receive it by broadcast and need no copy of the file."""
        file_path = Path(path)
        if not file_path.is_file() or file_path.stat().st_size > MAX_DEFINITION_BYTES:
            raise InputError(
                f"{path} must be a tokenizer file of at most {MAX_DEFINITION_BYTES >> 20} MiB."
            )
        definition = file_path.read_text(encoding="utf-8")
        sample = _build_tokenizer(definition).encode("a")
        content_indices = [
            index
            for index, is_special in enumerate(sample.special_tokens_mask)
            if not is_special
        ]
        return cls(
            definition,
            sample.ids[: content_indices[0]],
            sample.ids[content_indices[-1] + 1 :],
        )

    @property
    def padding_id(self) -> int:
        """The configured padding token id, falling back to the highest special token id, or 0 if there is none."""
        config = json.loads(self.definition)
        if config["padding"]:
            return config["padding"]["pad_id"]
        return max(
            (token["id"] for token in config["added_tokens"] if token["special"]),
            default=0,
        )

    def with_subwords(self, passages: DataFrame) -> DataFrame:
        """Replace ``text`` with ``subwords``: the token ids of the full text, without special tokens."""
        broadcast_definition = passages.sparkSession.sparkContext.broadcast(
            self.definition
        )

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _build_tokenizer(broadcast_definition.value)
            for texts in batches:
                encodings = tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
                yield pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                )

        return passages.withColumn("subwords", encode(fill_missing_text("text"))).drop(
            "text"
        )

    def windows(
        self, passages: DataFrame, max_length: int = WINDOW_LENGTH
    ) -> DataFrame:
        """Split each passage into encoder inputs (``token_ids``) of at most ``max_length`` ids, including special tokens.

        ``window_index`` 0 matches the truncated encoding; later windows hold the overflow, so no text is lost.
        """
        content_length = max_length - len(self.opening) - len(self.closing)
        if content_length < 1:
            raise InputError(
                f"A window of {max_length} ids leaves no room beside the special ids."
            )
        last_index = f"int(greatest(size(subwords) - 1, 0) div {content_length})"
        windows_expr = f"transform(sequence(0, {last_index}), i -> slice(subwords, i * {content_length} + 1, {content_length}))"
        input_ids = F.concat(
            array_literal(self.opening, "array<int>"),
            "token_ids",
            array_literal(self.closing, "array<int>"),
        )
        return (
            self.with_subwords(passages)
            .selectExpr(
                "* except (subwords)",
                f"posexplode({windows_expr}) as (window_index, token_ids)",
            )
            .withColumn("token_ids", input_ids)
            .withColumn("n_tokens", F.size("token_ids"))
        )
