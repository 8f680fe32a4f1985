"""Parse records from CSV uploads, where each input row holds the full contents of one file.

Spark's CSV source reads paths rather than column values and does not report why it drops a record, so uploads are
parsed with built-in regex functions. Records end at LF or CRLF and empty lines are skipped. A field that starts with a
double quote may contain commas, line breaks and doubled quotes; any other quote or backslash is literal text.
Columns are resolved by header name, in any order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penprint.functions.values import named

# All quantifiers are possessive, so matching takes linear time and constant stack space on fields of any length.
_IN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_IN_QUOTES}"?+)?+{_UNQUOTED}'
_RECORD = rf"(?:\A\x{{FEFF}})?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_UNCLOSED_QUOTE = rf'\A"{_IN_QUOTES}\z'
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_EMPTY_OR_NAN = r"\A(?:[nN][aA][nN])?\z"

_FILE_COLUMNS = ("file_id", "kind", "arrived_at")
QUARANTINE_SCHEMA = (
    "file_id bigint, kind string, position int, record string, reason string"
)


@dataclass(frozen=True)
class Layout:
    """The required columns for each kind of file. Columns in ``numeric`` are doubles; the rest are strings."""

    needed: Mapping[str, Sequence[str]]
    numeric: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys(name for names in self.needed.values() for name in names)
        )

    def is_needed(self, column: str) -> Column:
        return F.col("kind").isin(
            *[kind for kind, names in self.needed.items() if column in names]
        )

    def __or__(self, other: "Layout") -> "Layout":
        return Layout({**self.needed, **other.needed}, (*self.numeric, *other.numeric))


LABELLED_LAYOUT = Layout({"train": ("id", "text", "author")})
TEXT_LAYOUT = LABELLED_LAYOUT | Layout({"test": ("id", "text")})


def probability_layout(classes: Sequence[str]) -> Layout:
    return Layout(dict.fromkeys(("oof", "submission"), ("id", *classes)), classes)


def _split_fields(record: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def _has_unclosed_quote(fields: Column | str) -> Column:
    return F.rlike(F.try_element_at(fields, F.lit(-1)), F.lit(_UNCLOSED_QUOTE))


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled ones. Text after the closing quote is kept as is."""
    quoted_text = F.replace(
        F.regexp_extract(field, rf'\A"({_IN_QUOTES})', 1), F.lit('""'), F.lit('"')
    )
    trailing_text = F.regexp_replace(field, rf'\A"{_IN_QUOTES}"?', "")
    return F.when(
        F.startswith(field, F.lit('"')), F.concat(quoted_text, trailing_text)
    ).otherwise(field)


def _split_into_records(uploads_df: DataFrame, layout: Layout) -> DataFrame:
    """Explode each distinct file into raw records, along with the file's ``status`` and header metadata.

    Duplicate files are deduplicated at the record level, so the same shuffle also spreads a large file across all tasks.
    """
    files_df = uploads_df.filter(F.col("kind").isin(*layout.needed)).select(
        *_FILE_COLUMNS, "csv_text"
    )
    column_positions = [
        F.when(layout.is_needed(name), F.array_position("names", name).cast("int"))
        for name in layout.columns
    ]
    status = (
        F.when(F.isnull("header"), "empty")
        .when(
            _has_unclosed_quote("header") | F.array_contains("places", 0), "bad_header"
        )
        .otherwise("ok")
    )
    return (
        files_df.withColumn(
            "lines",
            F.array_remove(F.regexp_extract_all("csv_text", F.lit(_RECORD), 1), ""),
        )
        .withColumn("header", _split_fields(F.get("lines", 0)))
        .withColumn("names", F.transform("header", _unquote_field))
        .withColumn("places", F.array(*column_positions))
        .withColumns({"status": status, "width": F.array_size("header")})
        .selectExpr(
            *_FILE_COLUMNS,
            "status",
            "places",
            "width",
            "posexplode_outer(if(status = 'ok', slice(lines, 2, size(lines)), null)) as (position, record)",
        )
        .distinct()
    )


def parse(uploads_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse uploads into one row per record, plus a row with a null ``position`` for each file that yields none.

    ``reason`` holds the rejection reason for a file or record, and is null otherwise. Rejected records keep their raw
    ``record``. Empty values and probabilities given as 'nan' become null.
    """
    raw_cols = {
        name: F.expr(f"get(fields, places[{index}] - 1)")
        for index, name in enumerate(layout.columns)
    }
    fields_df = (
        _split_into_records(uploads_df, layout)
        .withColumn("fields", _split_fields("record"))
        .withColumns(raw_cols)
        .withColumns({name: _unquote_field(named(name)) for name in layout.columns})
    )
    reason = (
        F.when(F.expr("status != 'ok'"), F.col("status"))
        .when(_has_unclosed_quote("fields"), "unclosed_quote")
        .when(F.expr("array_size(fields) != width"), "wrong_field_count")
        .when(F.expr("id = ''"), "empty_id")
    )
    for name in layout.numeric:
        reason = reason.when(
            ~F.rlike(named(name), F.lit(f"{_DECIMAL}|{_EMPTY_OR_NAN}")), "bad_number"
        )
    typed_cols = [_cast_field(name, layout).alias(name) for name in layout.columns]
    validated_df = fields_df.select(
        *_FILE_COLUMNS,
        "status",
        "position",
        "record",
        reason.alias("reason"),
        *typed_cols,
    )
    return validated_df.withColumn("record", F.expr("if(reason is null, null, record)"))


def _cast_field(name: str, layout: Layout) -> Column:
    value = named(name)
    if name in layout.numeric:
        return F.when(F.rlike(value, F.lit(_DECIMAL)), value.try_cast("double"))
    return F.nullif(value, F.lit(""))


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("position is not null and reason is null")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and records, with the columns of ``QUARANTINE_SCHEMA``."""
    return parsed_df.filter("reason is not null").select(
        "file_id", "kind", "position", "record", "reason"
    )


def audit(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status and its accepted and rejected record counts."""
    return parsed_df.groupBy("file_id", "kind", "status").agg(
        F.expr("count_if(position is not null and reason is null) as n_accepted"),
        F.expr("count_if(position is not null and reason is not null) as n_rejected"),
    )
