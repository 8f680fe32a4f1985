"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last path that matches a glob pattern, without fetching the others from the JVM."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the part files that Spark wrote to a folder."""
    return [path.rsplit("/", 1)[1] for path in glob(spark, f"{folder}/part-*")]


def _iter_data_files(spark: SparkSession, path: str) -> Iterator:
    """Lazily yield the ``FileStatus`` of each file at or below a path, skipping marker and checksum files."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from _iter_data_files(spark, status.getPath().toString())
        else:
            yield status


def file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    return (status.getLen() for status in _iter_data_files(spark, path))


def fingerprint(spark: SparkSession, paths: Iterable[str], settings: Any) -> str:
    """Return a short hash of the settings and the path, size and modification time of each data file in ``paths``."""
    statuses = (status for path in paths for status in _iter_data_files(spark, path))
    metadata = sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in statuses
    )
    return hashlib.sha256(
        json.dumps([settings, metadata], sort_keys=True).encode()
    ).hexdigest()[:16]


def move(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Atomically rename ``source_path`` to ``target_path``, overwriting any existing file."""
    (fs, source), (_, target) = _resolve_path(spark, source_path), _resolve_path(
        spark, target_path
    )
    if fs.exists(target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source, target, options
        )
    elif not fs.rename(source, target):
        raise OSError(f"Could not create {target_path}")


def copy(spark: SparkSession, source_path: str, target_path: str) -> None:
    (fs, source), (_, target) = _resolve_path(spark, source_path), _resolve_path(
        spark, target_path
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, source, fs, target, False, fs.getConf()
    )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a JSON file atomically, so readers never see a partial file."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class OwnedFolder:
    """A uniquely named folder owned by this process. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *_) -> None:
        self.remove()
