"""Tests for CSV upload ingestion. The malformed CSV files in this module are synthetic."""

import csv
import io
import random
import re

import pytest

from penprint.plans.ingest import load_uploads
from penprint.queries import streams, tables
from penprint.sources import uploads
from penprint.sources.outputs import VersionedOutput
from penprint.sources.tables import AUTHORS, read_table
from tests.awkward import at
from tests.support import assert_same_rows, append_parquet_file, read_stored_rows

REQUIRED_COLUMNS = {
    "train": ("id", "text", "author"),
    "test": ("id", "text"),
    "oof": ("id", *AUTHORS),
    "submission": ("id", *AUTHORS),
}
NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
EOF_MARKER = "end of file"

CSV_EDGE_CASES = [
    ("train", None),
    ("train", ""),
    ("train", "\ufeff\r\n\n"),
    ("train", "id,text,author"),
    ("train", "id,Text,author\n1,a,b\n"),
    ("train", 'id,text,"author'),
    (
        "train",
        '\ufeff"author",row,"text",id\r\n\r\nx,0," a,""b""\r\n\n c\\",1\r\n"",1,,2\r\nNA,2,null,3\r\nx,3,y,""\r\n',
    ),
    (
        "train",
        '\nid,text,author\n1,say "hi",x\n1,lone\rreturn,x\n \n2,too,many,fields\n3,few\n4,"cut,x\n5,lost,x\n',
    ),
    ("test", 'id,text,author\n1,"quoted" tail,ignored\n1,"quoted" tail,ignored\n2,"",'),
    (
        "oof",
        "id,dvk,lmr,tzo\n1,.5,5.,-1e-3\n2,,NaN,nan\n3, 1,0,0\n4,inf,0,0\n5,1d,0,0\n6,0x1p3,0,0\n7,1.2.3,0,0\n8,+7,0,0",
    ),
    ("submission", 'tzo,lmr,dvk,id,note\n"0.1",0.2,0.7,a,error\n0.1,0.2,"0.7\n",b,\n'),
    ("other", "id,text\n1,a\n"),
]


def parse_with_csv_module(
    kind: str, content: str | None
) -> tuple[str, list[tuple], int]:
    """Parse a file with Python's csv module and return its status, valid records and rejected record count."""
    escaped_content = re.sub(r"\r(?!\n)", "\a", (content or "").removeprefix("\ufeff"))
    records = [
        [field.replace("\a", "\r") for field in row]
        for row in csv.reader(
            io.StringIO(f"{escaped_content}\n{EOF_MARKER}", newline="")
        )
        if row
    ]
    n_unclosed = int(records.pop() != [EOF_MARKER])
    if not records:
        return "bad_header" if n_unclosed else "empty", [], 0
    header, *records = records
    if not set(REQUIRED_COLUMNS[kind]) <= set(header):
        return "bad_header", [], 0
    projected_records = [
        [row[header.index(name)] for name in REQUIRED_COLUMNS[kind]]
        for row in records
        if len(row) == len(header)
    ]
    valid_records = []
    for id_, *values in projected_records:
        if id_ and kind in ("train", "test"):
            valid_records.append((id_, *[value or None for value in [*values, ""][:2]]))
        elif id_ and all(
            value.lower() in ("", "nan") or NUMBER_PATTERN.fullmatch(value)
            for value in values
        ):
            valid_records.append(
                (
                    id_,
                    *[
                        float(value) if NUMBER_PATTERN.fullmatch(value) else None
                        for value in values
                    ],
                )
            )
    return "ok", valid_records, len(records) - len(valid_records) + n_unclosed


def get_distinct_files(folder, kinds=REQUIRED_COLUMNS) -> list[dict]:
    return list(
        {
            row["file_id"]: row
            for row in read_stored_rows(folder, "csv_files")
            if row["kind"] in kinds
        }.values()
    )


@pytest.fixture(scope="module")
def broken(spark, tmp_path_factory) -> str:
    rng = random.Random(5)
    fuzzed_bodies = [
        "".join(rng.choices('ab,,""\n\n\r\\ ', k=rng.randrange(40))) for _ in range(400)
    ]
    contents = [
        *CSV_EDGE_CASES,
        *[("test", f"id,text\n{body}") for body in fuzzed_bodies],
        *[("train", f"id,text,author\n{body}") for body in fuzzed_bodies],
    ]
    rows = [
        (file_id, kind, f"{file_id}.csv", at(file_id % 3), content)
        for file_id, (kind, content) in enumerate(contents)
    ]
    folder = tmp_path_factory.mktemp("uploads")
    append_parquet_file(folder, "csv_files", rows + rows[:20])
    return str(folder)


@pytest.fixture(params=["small", "broken"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_audit_matches_csv_module(spark, folder):
    parse_results = [
        (
            row["file_id"],
            row["kind"],
            *parse_with_csv_module(row["kind"], row["csv_text"]),
        )
        for row in get_distinct_files(folder)
    ]
    expected = [
        (file_id, kind, status, len(valid_records), n_rejected)
        for file_id, kind, status, valid_records, n_rejected in parse_results
    ]
    assert_same_rows(tables.csv_file_audit(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (tables.load_text_csv, ("train", "test")),
        (tables.load_probability_csv, ("oof", "submission")),
    ],
)
def test_loaded_records_match_csv_module(spark, folder, query, kinds):
    expected = [
        (row["file_id"], row["kind"], *record)
        for row in get_distinct_files(folder, kinds)
        for record in parse_with_csv_module(row["kind"], row["csv_text"])[1]
    ]
    assert_same_rows(query(spark, folder), expected)


def test_streaming_upsert_keeps_latest_record_per_id(spark, folder):
    latest_by_id = {}
    for row in sorted(
        get_distinct_files(folder, ["train"]),
        key=lambda row: (row["arrived_at"], row["file_id"]),
    ):
        for record in parse_with_csv_module("train", row["csv_text"])[1]:
            latest_by_id[record[0]] = (*record, row["file_id"], row["arrived_at"])
    assert_same_rows(
        streams.stream_csv_upsert(spark, folder), list(latest_by_id.values())
    )


def test_routes_valid_records_to_tables_and_rejects_to_quarantine(
    spark, broken, tmp_path
):
    output = VersionedOutput(spark, str(tmp_path), "tables")
    load_uploads(
        read_table(spark, broken, "csv_files").filter(
            f"file_id < {len(CSV_EDGE_CASES)}"
        ),
        uploads.TEXT_LAYOUT,
        output,
    )
    labelled_df, unlabelled_df, quarantine_df = (
        spark.read.parquet(f"{output.current()}/table={name}")
        for name in ("labelled", "unlabelled", "quarantine")
    )
    assert_same_rows(
        labelled_df.filter("file_id = 6").select("id", "text", "author"),
        [("1", ' a,"b"\r\n\n c\\', "x"), ("2", None, None), ("3", "null", "NA")],
    )
    assert unlabelled_df.count() == 3
    assert_same_rows(
        quarantine_df.select("file_id", "reason", "record"),
        [
            *[(file_id, "empty", None) for file_id in (0, 1, 2)],
            *[(file_id, "bad_header", None) for file_id in (4, 5)],
            (6, "empty_id", 'x,3,y,""'),
            *[
                (7, "wrong_field_count", record)
                for record in (" ", "2,too,many,fields", "3,few")
            ],
            (7, "unclosed_quote", '4,"cut,x\n5,lost,x\n'),
        ],
    )


def test_large_field_and_long_file_are_not_truncated(spark, tmp_path):
    short_records = "".join(f"{id_},short\n" for id_ in range(100_000))
    append_parquet_file(
        tmp_path,
        "csv_files",
        [
            (
                1,
                "test",
                "big.csv",
                at(0),
                'id,text\nbig,"' + 'a""b,\n' * 200_000 + f'"\n{short_records}',
            )
        ],
    )
    actual = (
        tables.load_text_csv(spark, str(tmp_path))
        .selectExpr("count(*)", "max(length(text))")
        .first()
    )
    assert actual == (100_001, 5 * 200_000)
