"""Versioned outputs: saved models, checkpoints, logs and streaming state snapshots.

Every write creates a new numbered version, which is committed by writing its marker file. Readers use the latest
committed version, so they never see a partial write, and a failed run leaves the previous version intact.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from penprint.errors import InputError
from penprint.runtime import write_and_read
from penprint.sources import files

MARKER = "_COMPLETE.json"
_VERSION_GLOB = "v" + "[0-9]" * 8
# Versions published by this process, keyed by output path. Only these are ever deleted.
_published_versions: defaultdict[str, list[files.OwnedFolder]] = defaultdict(list)


class VersionedOutput:
    """A folder holding the numbered versions of one output."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{folder}/{name}"

    def versions(self, tag: str | None = None) -> list[str]:
        """Return the committed versions, oldest first, optionally filtered by tag."""
        pattern = f"{_VERSION_GLOB}*" if tag is None else f"{_VERSION_GLOB}.{tag}.-*"
        return [
            marker.rsplit("/", 1)[0]
            for marker in files.glob(self.spark, f"{self.path}/{pattern}/{MARKER}")
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def current(self) -> str:
        versions = self.versions()
        if not versions:
            raise InputError(f"Nothing has been published in {self.path}.")
        return versions[-1]

    def notes(self, version: str | None = None) -> dict[str, Any]:
        """Return the metadata of a version, by default the current one."""
        return files.read_json(self.spark, f"{version or self.current()}/{MARKER}")

    @contextmanager
    def publish(
        self, metadata: Mapping[str, Any] | None = None, tag: str | None = None
    ) -> Iterator[str]:
        """Yield the path of a new version, then commit it with its metadata if the block succeeds."""
        latest_name = files.find_last_matching_name(
            self.spark, f"{self.path}/{_VERSION_GLOB}*"
        )
        version_number = int(latest_name[1:9]) + 1 if latest_name else 1
        folder = files.OwnedFolder(
            self.spark,
            self.path,
            f"v{version_number:08d}" + ("" if tag is None else f".{tag}."),
        )
        yield folder.path
        files.write_json(self.spark, f"{folder.path}/{MARKER}", dict(metadata or {}))
        _published_versions[self.path].append(folder)

    def write_notes(self, metadata: Mapping[str, Any]) -> None:
        """Publish a metadata-only version."""
        with self.publish(metadata):
            pass

    def write_table(
        self, df: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the written files."""
        with self.publish(metadata) as version:
            return write_and_read(df, version)

    def read_table(self, schema: str | StructType) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing has been published."""
        return self.read_versions(self.versions()[-1:], schema)

    def append_once(self, df: DataFrame, tag: str) -> None:
        """Append ``df`` to the history idempotently, skipping the write if a version with this tag exists."""
        if not self.versions(tag):
            with self.publish(tag=tag) as version:
                df.write.parquet(version)

    def read_history(self, schema: str | StructType) -> DataFrame:
        """Read the union of all versions, for outputs used as append-only logs."""
        return self.read_versions(self.versions(), schema)

    def read_versions(
        self, versions: Sequence[str], schema: str | StructType
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*versions)

    def retire(self, keep: int, spared: Collection[str] = ()) -> None:
        """Delete the versions this process published here, except the latest ``keep`` and those in ``spared``."""
        owned_folders = _published_versions[self.path]
        protected_names = {version.rsplit("/", 1)[1] for version in spared}
        for folder in owned_folders[: max(0, len(owned_folders) - keep)]:
            if folder.path.rsplit("/", 1)[1] not in protected_names:
                owned_folders.remove(folder)
                folder.remove()
