"""The normalisation and word splitting that a byte-level ``tokenizer.json`` file describes."""

import json
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

from penprint.errors import InputError

# Default split pattern of a byte-level tokenizer, used unless its config specifies one.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte. Printable Latin-1 characters map to themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


def _is_unicode_version_sensitive(character: str) -> bool:
    """Return whether a character's normalisation or category may differ between Unicode versions."""
    return (
        unicodedata.ucd_3_2_0.category(character) == "Cn"
        and unicodedata.category(character)[0] not in "SP"
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Skip single spaces, which account for nearly all matches and need no replacement.
            return partial(regex.compile(r"[^\S ]\s*| \s+").sub, " ")
        case {"type": "Lowercase"}:
            # The tokenizer lowercases each character independently, so sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
    raise InputError(f"Unsupported normalizer: {step}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise InputError(f"Unsupported pre-tokenizer: {steps}")


class WordSplitter:
    """Normalises a text and splits it into the words (pre-tokens) within which BPE merges are applied."""

    def __init__(self, config: dict):
        self._alphabet = byte_alphabet()
        self._normalizers = [
            _build_normalizer(step)
            for step in _steps(config["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _get_word_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        config_without_merges = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._native = Tokenizer.from_str(json.dumps(config_without_merges))

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not any(map(_is_unicode_version_sensitive, set(text))):
            for normalize in self._normalizers:
                text = normalize(text)
            return self._word.findall(text)
        # Fall back to the tokenizers library: newer characters only split identically with its own Unicode tables.
        if self._native.normalizer is not None:
            text = self._native.normalizer.normalize_str(text)
        pre_tokens = self._native.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(self._alphabet.get, word)).decode() for word, _ in pre_tokens]
