"""Tables at fixed, predictable paths that external tools can load with a standard reader.

A result is a flat folder of part files. It is first written in full to a hidden staging folder alongside it, so a
failed job leaves the previous result intact. A rerun then overwrites each existing part file atomically and replaces
any surplus ones with empty files. No stale rows remain, even though only the staging folder is ever deleted, and
files that the library did not write are never modified.
"""

from collections.abc import Callable, Mapping
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from penprint.errors import InputError
from penprint.runtime import session_settings
from penprint.sources import files

MARKER = "_RESULT.json"


def _write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header, escaping quotes by doubling and preserving whitespace and column name case."""
    writer = rows.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    has_case_collision = len({name.lower() for name in rows.columns}) < len(
        rows.columns
    )
    with session_settings(
        rows.sparkSession,
        {"spark.sql.caseSensitive": "true"} if has_case_collision else {},
    ):
        writer.csv(path)


class Result:
    """The table at ``<folder>/<name>``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder
        self.path = f"{folder}/{name}"

    def exists(self) -> bool:
        """Return whether this library has published a result at this path."""
        return files.exists(self.spark, f"{self.path}/{MARKER}")

    def notes(self) -> dict[str, Any]:
        """Return the result's metadata. Raises ``InputError`` if the result was only partially overwritten."""
        marker = files.read_json(self.spark, f"{self.path}/{MARKER}")
        if not marker["complete"]:
            raise InputError(
                f"A job was stopped while it replaced {self.path}; run it again."
            )
        return marker["notes"]

    def write_csv(
        self, rows: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        self._publish(rows, _write_csv, metadata or {})

    def write_table(
        self, rows: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Publish rows as Parquet and return a DataFrame over the files, valid until the result is overwritten."""
        self._publish(rows, lambda df, path: df.write.parquet(path), metadata or {})
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def _earlier_parts(self) -> list[str]:
        if self.exists():
            tracked_parts = files.read_json(self.spark, f"{self.path}/{MARKER}")[
                "parts"
            ]
            return sorted(
                set(tracked_parts).intersection(
                    files.list_part_files(self.spark, self.path)
                )
            )
        if files.exists(self.spark, self.path):
            raise InputError(
                f"{self.path} was not written by this library and is left alone; use another folder."
            )
        return []

    def _publish(
        self,
        rows: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        metadata: Mapping[str, Any],
    ) -> None:
        spark = self.spark
        existing_parts = self._earlier_parts()
        with files.OwnedFolder(spark, self.folder, ".draft") as staging_dir:
            write_fn(rows, staged_path := f"{staging_dir}/rows")
            new_parts = files.list_part_files(spark, staged_path)
            marker = {
                "notes": dict(metadata),
                "parts": existing_parts + new_parts[len(existing_parts) :],
                "complete": True,
            }
            if not self.exists():
                files.write_json(spark, f"{staged_path}/{MARKER}", marker)
                files.move(spark, staged_path, self.path)
                return
            if len(existing_parts) > len(new_parts):
                write_fn(rows.limit(0), f"{staging_dir}/empty")
                (empty_part,) = files.glob(spark, f"{staging_dir}/empty/part-*")
            files.write_json(
                spark, f"{self.path}/{MARKER}", marker | {"complete": False}
            )
            for target, part in zip_longest(marker["parts"], new_parts):
                if part is None:
                    files.copy(spark, empty_part, f"{staged_path}/{target}")
                files.move(
                    spark, f"{staged_path}/{part or target}", f"{self.path}/{target}"
                )
            files.write_json(spark, f"{self.path}/{MARKER}", marker)
