import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from penprint.llm import queries
from penprint.llm.sharding import assign_shards, write_shards
from penprint.runtime import create_local_df, session_settings
from tests.support import read_stored_rows

SCHEMA = "doc_id bigint, size bigint, x double, y double"


def reference_partition_tree(
    rows: list[tuple], first_shard: int, n_leaves: int, ranges: dict[int, float]
) -> dict[int, int]:
    if n_leaves == 1:
        return {row[0]: first_shard for row in rows}
    axis = max(
        ranges, key=lambda axis: np.ptp([row[axis] for row in rows]) / ranges[axis]
    )
    n_left = n_leaves // 2
    total_size = sum(row[1] for row in rows)
    children = ([], [])
    cumulative_size = 0
    for row in sorted(rows, key=lambda row: row[axis]):
        children[
            (cumulative_size + row[1] / 2) / total_size > n_left / n_leaves
        ].append(row)
        cumulative_size += row[1]
    return reference_partition_tree(
        children[0], first_shard, n_left, ranges
    ) | reference_partition_tree(
        children[1], first_shard + n_left, n_leaves - n_left, ranges
    )


def shard_bytes(rows) -> Counter:
    slots_by_shard = defaultdict(list)
    totals = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        totals[row.shard] += row.size or 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return totals


def test_partition_tree_matches_reference_and_stops_at_target_size(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (id_, rng.randrange(1, 99), rng.random(), rng.expovariate(1))
        for id_ in range(400)
    ]
    ranges = {
        axis: max(row[axis] for row in rows) - min(row[axis] for row in rows)
        for axis in (2, 3)
    }
    docs_df = create_local_df(spark, rows, SCHEMA)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards_df = assign_shards(
            docs_df, ["x", "y"], target_bytes=sum(row[1] for row in rows) // 5 + 1
        )
    write_shards(docs_df, shards_df, f"{tmp_path}/shards")
    written_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert {row.doc_id: row.shard for row in written_rows} == reference_partition_tree(
        rows, 0, 5, ranges
    )
    assert len(shard_bytes(written_rows)) == 5


def test_splits_skewed_key_and_assigns_slots_to_edge_case_rows(spark):
    rows = [(id_, 10, 0.0, 0.0) for id_ in range(300)]
    rows += [
        rows[0],
        (None, None, None, None),
        (None, None, None, None),
        (400, 10, float("nan"), float("inf")),
    ]
    docs_df = create_local_df(spark, rows, SCHEMA).withColumns(
        {"shard": F.lit("old"), "point": F.lit(1)}
    )
    assignments = assign_shards(docs_df, ["x", "y", "shard"], n_shards=2).collect()
    totals = shard_bytes(assignments)
    assert len(assignments) == len(rows) and abs(totals[0] - totals[1]) <= 20
    assert assign_shards(docs_df.limit(0), ["x"], n_shards=2).isEmpty()


def test_write_preserves_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [(1, 5, 0.0, 0.0)] * 3 + [
        (1, 5, 9.0, 1.0),
        (None, 5, None, 2.0),
        (None, 15, 8.0, 3.0),
    ]
    docs_df = create_local_df(spark, rows, SCHEMA)
    write_shards(
        docs_df, assign_shards(docs_df, ["x"], n_shards=2), f"{tmp_path}/shards"
    )
    written_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter(row[:4] for row in written_rows) == Counter(rows)
    assert {row.y: row.shard for row in written_rows} == {
        0.0: 0,
        1.0: 1,
        2.0: 0,
        3.0: 1,
    }


def test_document_shards_are_balanced_and_colocate_duplicates(spark, small):
    text_by_id = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_stored_rows(small, "documents")
    }
    rows = queries.document_shards(spark, small).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (id_, len(text) + 1, zlib.crc32(text)) for id_, text in text_by_id.items()
    )
    totals = shard_bytes(rows)
    max_size = max(row.size for row in rows)
    text_counts = Counter(text_by_id.values())
    assert sorted(totals) == list(range(16))
    assert all(
        abs(total - totals.total() / 16) <= max_size for total in totals.values()
    )
    unskewed_rows = [
        row
        for row in rows
        if text_counts[text_by_id[row.doc_id]] * row.size <= max_size
    ]
    assert len({(text_by_id[row.doc_id], row.shard) for row in unskewed_rows}) == len(
        {text_by_id[row.doc_id] for row in unskewed_rows}
    )
