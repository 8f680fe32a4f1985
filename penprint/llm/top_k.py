"""Exact top-k search by integer inner product, with one ball tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches one
shard for one block. Every query first searches a single home shard. Its k-th result there serves as a lower bound for
all other shards, so their trees can prune from the root and return only better matches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.llm.ball_tree import NO_ID, NO_SCORE, BallNode, TopKResults, search
from penprint.llm.ragged import segment_ids, concat_ranges
from penprint.runtime import materialize

SHARD_COMPONENTS = 2 << 20
QUERIES_PER_TRAVERSAL = 2048
# Below this squared norm, the inner product of two vectors cannot overflow 64 bits.
MAX_SQUARED_NORM = 9.2e18
_MATCH_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize_vectors(
    df: DataFrame, scale: int, id_col: str, vector_col: str
) -> DataFrame:
    """Return the valid rows as (id, vector), deduplicated by id, with components quantized to ``floor(scale * x)``."""
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    has_valid_norm = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < MAX_SQUARED_NORM
    )
    by_id = df.filter(has_valid_norm & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).cast("bigint").alias("id")
    )
    return by_id.agg(F.min(F.transform(scaled, lambda x: F.floor(x))).alias("vector"))


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = vectors.flatten()
    return matrix


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, width: int, skip_own: bool
) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(shard) and len(block):
        root = BallNode(shard["id"].to_numpy(), _to_matrix(shard, width))
        for start in range(0, len(block), QUERIES_PER_TRAVERSAL):
            batch = block.slice(start, QUERIES_PER_TRAVERSAL)
            query_ids, floor_scores, floor_ids = (
                batch[name].to_numpy()
                for name in ("query_id", "floor_score", "floor_id")
            )
            top_k = TopKResults(floor_scores, floor_ids, k)
            search(
                root, _to_matrix(batch, width), top_k, query_ids if skip_own else None
            )
            is_match = (top_k.scores != floor_scores[:, None]) | (
                top_k.ids != floor_ids[:, None]
            )
            matches.append(
                np.stack(
                    [
                        query_ids[np.nonzero(is_match)[0]],
                        top_k.ids[is_match],
                        top_k.scores[is_match],
                    ]
                )
            )
    return pa.table(list(np.hstack(matches)), names=["query_id", "id", "score"])


def _hash_partition_id(column: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def top_k_search(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    skip_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if there are fewer, as (query_id, rank, id, score).

    Components are quantized to ``floor(scale * x)``, so scores are exact. Ties go to the smaller id. ``skip_own``
    excludes the candidate with the query's own id. Shards and blocks hold about ``shard_components`` components.

    A row is dropped if its id, its vector or any component is null, or if its norm is not finite or would overflow a
    64-bit score. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    smallest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise InputError("A search must return at least one result.")
    candidates = materialize(
        quantize_vectors(candidates, scale, id_col, vector_col), "candidates"
    )
    queries = materialize(
        quantize_vectors(queries, scale, id_col, vector_col).withColumnRenamed(
            "id", "query_id"
        ),
        "queries",
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (candidates, queries)
    ]
    width = max(max_size or 1 for _, max_size in shapes)
    n_shards, n_blocks = (
        n_rows * width // shard_components + 1 for n_rows, _ in shapes
    )
    n_shards = max(n_shards, candidates.sparkSession.sparkContext.defaultParallelism)
    shards = candidates.withColumn("shard", _hash_partition_id("id", n_shards))
    search_shard = partial(_search_shard, k=k, width=width, skip_own=skip_own)

    def find_matches(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
        return cogrouped.applyInArrow(
            lambda shard, block: search_shard(shard, block), _MATCH_SCHEMA
        )

    # Replicate the home shards only if the queries assigned to one shard exceed a block.
    n_replicas = -(-n_blocks // n_shards)
    home_shard = _hash_partition_id("query_id", n_shards)
    replica_id = F.pmod(F.hash("query_id"), F.lit(n_replicas))
    default_bounds = {"floor_score": NO_SCORE, "floor_id": NO_ID}
    home_queries = queries.withColumns(
        {"shard": home_shard, "block": replica_id}
        | {n: F.lit(v) for n, v in default_bounds.items()}
    )
    home_matches = materialize(
        find_matches(
            shards.withColumn("block", _explode_partition_ids(n_replicas)),
            home_queries,
            "shard",
            "block",
        ),
        "matches",
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    lower_bounds = home_matches.withColumn("rank", rank).filter(F.col("rank") == k)
    lower_bounds = lower_bounds.select(
        "query_id", F.col("score").alias("floor_score"), F.col("id").alias("floor_id")
    )
    fanout_queries = queries.join(lower_bounds, "query_id", "left")
    fanout_queries = fanout_queries.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in default_bounds.items()}
    )
    fanout_queries = fanout_queries.withColumn(
        "block", _hash_partition_id("query_id", n_blocks)
    ).withColumn("shard", _explode_partition_ids(n_shards))
    fanout_matches = find_matches(
        shards.withColumn("block", _explode_partition_ids(n_blocks)),
        fanout_queries.filter(F.col("shard") != home_shard),
        "shard",
        "block",
    )
    top_matches = (
        home_matches.unionByName(fanout_matches)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )
    return top_matches.select("query_id", "rank", F.col("id").alias(id_col), "score")
