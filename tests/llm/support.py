"""Pure-Python reference implementations of shared logic, and small edge-case DataFrames."""

import hashlib
import zlib

from pyspark.sql import DataFrame

from penprint.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34",
    "ÄÖ ß 漢字 🙂",
    "same words",
    "same words",
    "x" * 200_000,
    "on and " * 100_000,
]


def make_documents(spark, texts) -> DataFrame:
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def make_edge_case_documents(spark, conflicting_col: str) -> DataFrame:
    """Build documents with edge-case texts, a duplicate row, a null id, and conflicting and dotted column names."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (5, EDGE_CASE_TEXTS[5]), (None, "no id")]
    schema = f"doc_id bigint, text string, {conflicting_col} string, `a.b` int"
    return create_local_df(spark, [(*row, "old", 7) for row in rows], schema).coalesce(
        2
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2
