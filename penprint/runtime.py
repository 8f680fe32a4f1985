"""Session helpers: shared scratch space, caching, bounded collection and concurrent Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from functools import reduce
from threading import RLock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from penprint.errors import InputError
from penprint.sources.files import OwnedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 16
MAX_BROADCAST_ROWS = 100_000
_SETTINGS_LOCK = RLock()
_intermediate_folders: list[OwnedFolder] = []


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="penprint-")
    if sc.getCheckpointDir() is None:
        # Boosting writes reliable checkpoints here to truncate its growing lineage.
        sc.setCheckpointDir(folder)
    return folder


def _new_scratch_folder(spark: SparkSession, name: str) -> OwnedFolder:
    return OwnedFolder(spark, f"{get_scratch_root(spark).rstrip('/')}/penprint", name)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique folder path in the cluster's shared scratch space."""
    return _new_scratch_folder(spark, name).path


def intermediate_folder(spark: SparkSession, name: str) -> str:
    """Like ``scratch_folder``, but for intermediate data that a returned DataFrame still depends on."""
    folder = _new_scratch_folder(spark, name)
    _intermediate_folders.append(folder)
    return folder.path


def release_intermediates() -> None:
    """Delete the intermediate folders created by this process. Previously returned DataFrames may become unreadable."""
    while _intermediate_folders:
        _intermediate_folders.pop().remove()


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back, truncating the lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` in shared scratch space, so the data survives executor loss and outlives this call."""
    return write_and_read(rows, intermediate_folder(rows.sparkSession, name))


@contextmanager
def staged(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits."""
    with _new_scratch_folder(rows.sparkSession, name) as path:
        yield write_and_read(rows, path)


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Like ``staged``, but bucket and sort the table by ``key`` so that joins on it do not shuffle this side again."""
    spark = rows.sparkSession
    table_name = f"penprint_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _new_scratch_folder(spark, "buckets") as path:
        repartition_fixed(rows, key).write.bucketBy(n_buckets, key).sortBy(
            key
        ).saveAsTable(table_name, "parquet", path=path)
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"drop table {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    # Cached data is read many times, so let AQE coalesce small shuffle partitions first.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK if settings else nullcontext():
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``InputError`` instead of truncating it beyond ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise InputError(
            f"Found more than {max_rows:,} {description}; at most that many are supported."
        )
    return collected


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has few rows; otherwise allow a shuffle join."""
    return (
        F.broadcast(stored_df) if stored_df.count() <= MAX_BROADCAST_ROWS else stored_df
    )


def repartition_fixed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of known size through Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_THREADS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, preserving order. Threads inherit Spark job groups and tags."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
