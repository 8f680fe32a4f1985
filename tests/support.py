"""Test helpers for comparing results and building small tables."""

import csv
import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from penprint.sources.tables import SCHEMAS, table_path


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(statement))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def read_stored_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_authors_by_id(data_dir) -> dict:
    """Return the author of each labelled passage, keyed by id."""
    return {
        row["id"]: row["author"]
        for row in read_stored_rows(data_dir, "train_texts")
        if row["author"] is not None
    }


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        rows if isinstance(rows, list) else to_tuples(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(result_df: DataFrame, data_dir, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def append_parquet_file(
    data_dir, table_name: str, rows: list[tuple] | pa.Table
) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a single new Parquet file."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it atomically so a running streaming query never reads a partial file.
    pq.write_table(rows, table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def read_csv_folder(path: str) -> tuple[list[str], list[list[str]]]:
    """Read a directory of CSV part files without Spark and return the header and records."""
    parts = []
    for part in to_local_path(path).glob("*.csv"):
        with part.open(newline="") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    assert len({tuple(part[0]) for part in parts}) == 1
    return parts[0][0], [record for part in parts for record in part[1:]]
