"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Documents with identical shingle sets are deduplicated to one representative, and the representatives are blocked into
neighbourhoods. A signature tree finds the similar pairs within each neighbourhood. Large neighbourhoods are split into
tiles of bounded size, so a near-duplicate cluster may cover any fraction of the corpus. Shingles are compared by their
64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.functions.values import named
from penprint.llm.components import connected_components
from penprint.llm.neighbourhoods import (
    assign_neighbourhoods,
    find_candidate_ids,
    compute_set_sizes,
    build_shingle_sets,
    find_unmatchable_ids,
    unpack_shingles,
)
from penprint.llm.signature_tree import SignatureTree
from penprint.runtime import broadcast_if_small, materialize, repartition_fixed, staged

SHINGLES_PER_TILE = 1 << 20
N_RANDOM_PIVOTS = 3


@dataclass(frozen=True)
class JoinSettings:
    """Shingle ``width`` in words, minimum similarity ``threshold``, and approximate sets per tile (``tile_sets``)."""

    width: int = 5
    threshold: float = 0.8
    tile_sets: int = 256

    def __post_init__(self):
        if self.width < 1 or self.tile_sets < 1 or not 0 < self.threshold <= 1:
            raise InputError(
                "The join needs a positive width and tile size, and a threshold above 0 and up to 1."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


@dataclass(frozen=True)
class _JoinInputs:
    """All set ``sizes``, exact duplicates (``copies``), representatives' ``sets``, and neighbourhood ``members``."""

    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame
    members: DataFrame


def _prepare_join_inputs(
    docs: DataFrame, settings: JoinSettings, id_col: str, text_col: str
) -> _JoinInputs:
    docs = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
    ).dropna(subset="id")
    sizes = materialize(
        compute_set_sizes(docs, settings.width, settings.ratio), "set-sizes"
    )
    with staged(
        find_candidate_ids(docs, sizes, settings.width, settings.ratio), "candidates"
    ) as ids:
        candidates = build_shingle_sets(
            docs.join(broadcast_if_small(ids), "id", "left_semi"), settings.width
        )
        candidates = materialize(
            candidates.withColumn("digest", F.unhex(F.sha2("shingles", 256))), "sets"
        )
    representatives = materialize(
        candidates.groupBy("digest").agg(F.min("id").alias("representative")),
        "representatives",
    )
    representatives = broadcast_if_small(representatives)
    duplicates = candidates.join(representatives, "digest").filter(
        F.col("id") != F.col("representative")
    )
    # Duplicate input rows produce duplicate sets here. Later steps tolerate them, which avoids shuffling the sets.
    sets = candidates.join(
        representatives.select(F.col("representative").alias("id")), "id", "left_semi"
    )
    sets = sets.select(
        "id", (F.octet_length("shingles") / 8).cast("bigint").alias("size"), "shingles"
    )
    members = materialize(
        assign_neighbourhoods(sets, settings.ratio).join(
            sizes.select("id", "size"), "id"
        ),
        "members",
    )
    return _JoinInputs(
        sizes,
        duplicates.select("id", "representative").distinct(),
        sets,
        _prune_large_neighbourhoods(members, sets, settings),
    )


def _prune_large_neighbourhoods(
    members: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Use per-shingle counts to drop sets that are in a large neighbourhood only because of a shared passage."""
    oversized = (
        members.groupBy("neighbourhood")
        .count()
        .filter(F.col("count") > settings.tile_sets)
    )
    oversized = materialize(oversized, "crowded")
    if oversized.isEmpty():
        return members
    member_ids = materialize(
        members.join(broadcast_if_small(oversized), "neighbourhood").select("id"),
        "crowd",
    )
    unmatchable_ids = find_unmatchable_ids(
        sets.join(broadcast_if_small(member_ids), "id", "left_semi"), settings.ratio
    )
    return materialize(members.join(unmatchable_ids, "id", "left_anti"), "members")


def _find_pairs_in_tiles(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Run a signature tree on each tile of (id, neighbourhood, tile, class) rows and return (id, other, similarity)."""

    def join_tile(tile: pa.Table) -> pa.Table:
        ids, first_indices = np.unique(tile["id"].to_numpy(), return_index=True)
        shingles, sizes = unpack_shingles(tile["shingles"].take(first_indices))
        tree = SignatureTree(
            shingles, sizes, tile["class"].to_numpy()[first_indices], threshold
        )
        left, right, overlaps = (
            np.array(list(tree.links(spanning)), np.int64).reshape(-1, 3).T
        )
        similarity = overlaps / (sizes[left] + sizes[right] - overlaps)
        pair_ids = np.sort([ids[left], ids[right]], axis=0)
        return pa.table([*pair_ids, similarity], names=["id", "other", "similarity"])

    assignments = broadcast_if_small(materialize(assignments, "tiles"))
    tiles = repartition_fixed(
        sets.select("id", "shingles").join(assignments, "id"), "neighbourhood", "tile"
    )
    return tiles.groupBy("neighbourhood", "tile").applyInArrow(
        join_tile, "id bigint, other bigint, similarity double"
    )


def _n_tiles(settings: JoinSettings, condition: Column) -> Column:
    tile_fraction = F.least(
        F.greatest(F.col("size") / SHINGLES_PER_TILE, F.lit(1 / settings.tile_sets)),
        F.lit(1.0),
    )
    # Integer sums are order-independent, so a retried task assigns the sets to the same tiles as the original attempt.
    return F.ceil(
        F.sum(F.when(condition, F.floor(tile_fraction * 2**20)).otherwise(0)) / 2**20
    )


def _tile_pairs(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign (id, neighbourhood, size, class, settled) rows so each unsettled set shares a tile with every other set.

    Unsettled sets are hashed into the first base tiles and settled sets into the rest. Each output tile is a pair of
    base tiles.
    """
    unsettled = ~F.col("settled")
    tile_counts = members.groupBy("neighbourhood").agg(
        _n_tiles(settings, unsettled).alias("n_open"),
        _n_tiles(settings, ~unsettled).alias("n_settled"),
    )
    tile_counts = broadcast_if_small(
        materialize(tile_counts.filter(F.col("n_open") > 0), "tile-counts")
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    id_hash = F.xxhash64("id")
    base_tile = F.when(unsettled, F.pmod(id_hash, n_open)).otherwise(
        n_open + F.pmod(id_hash, n_settled)
    )
    partner_tiles = F.sequence(
        F.lit(0), F.when(unsettled, n_open + n_settled).otherwise(n_open) - 1
    )
    paired = members.join(tile_counts, "neighbourhood").withColumn(
        "partner", F.explode(partner_tiles)
    )
    tile = F.least(base_tile, "partner") * (n_open + n_settled) + F.greatest(
        base_tile, "partner"
    )
    return paired.select("id", "neighbourhood", tile.alias("tile"), "class")


def _find_component_roots(inputs: _JoinInputs, settings: JoinSettings) -> DataFrame:
    """Return (id, root) for matched representatives, without comparing sets already known to be connected.

    The first pass joins each tile with itself and with a few pivots replicated to every tile of its neighbourhood: the
    set with the highest typicality and some random ones. This connects a large near-duplicate cluster in linear time.
    The second pass only compares the sets outside the largest component against the other tiles.
    """
    pivot_keys = [
        F.struct("typicality", "size", "id"),
        *(F.xxhash64("id", F.lit(seed)) for seed in range(N_RANDOM_PIVOTS)),
    ]
    pivots = F.array_distinct(F.array(*[F.max_by("id", key) for key in pivot_keys]))
    n_tiles = _n_tiles(settings, F.lit(True))
    large = inputs.members.groupBy("neighbourhood").agg(
        n_tiles.alias("n"), pivots.alias("ids")
    )
    large = materialize(large.filter(F.col("n") > 1), "large-neighbourhoods")
    members = inputs.members.join(
        broadcast_if_small(large.drop("ids")), "neighbourhood", "left"
    )
    base_tiles = members.select(
        "id",
        "neighbourhood",
        F.coalesce(F.pmod(F.xxhash64("id"), "n"), F.lit(0)).alias("tile"),
    )
    pivot_tiles = large.withColumn("id", F.explode("ids")).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), large.n - 1))
    )
    assignments = base_tiles.union(pivot_tiles.select(base_tiles.columns)).withColumn(
        "class", F.col("id")
    )
    components = connected_components(
        _find_pairs_in_tiles(assignments, inputs.sets, settings.ratio, True).select(
            "id", "other"
        )
    )
    if large.isEmpty():
        return components

    members = members.filter(F.col("n").isNotNull()).join(components, "id", "left")
    members = materialize(
        members.withColumn("class", F.coalesce("root", "id")), "classes"
    )
    component_sizes = (
        members.groupBy("neighbourhood", "class").count().groupBy("neighbourhood")
    )
    disconnected = component_sizes.agg(
        F.max(F.struct("count", "class"))["class"].alias("largest"),
        F.count("*").alias("n_classes"),
    )
    disconnected = materialize(
        disconnected.filter(F.col("n_classes") > 1), "divided-neighbourhoods"
    )
    if disconnected.isEmpty():
        return components
    members = members.join(broadcast_if_small(disconnected), "neighbourhood")
    assignments = _tile_pairs(
        members.withColumn("settled", F.col("class") == F.col("largest")), settings
    )
    extra_pairs = _find_pairs_in_tiles(assignments, inputs.sets, settings.ratio, True)
    return connected_components(components.union(extra_pairs.select("id", "other")))


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, n_shingles, component_id) per document, labelling each connected component with its smallest id.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold. A text shorter than
    the shingle width forms a single shingle. A null or blank text has no shingles and matches nothing. Ids must be
    integers that each identify one text. Duplicate rows count once, and rows with a null id are dropped. Other columns
    are ignored, and an empty input returns an empty result.
    """
    inputs = _prepare_join_inputs(docs, settings, id_col, text_col)
    components = _find_component_roots(inputs, settings)
    duplicates = inputs.copies.join(
        broadcast_if_small(components).toDF("representative", "root"),
        "representative",
        "left",
    )
    roots = components.union(
        duplicates.select("id", F.coalesce("root", "representative"))
    )
    clusters = inputs.sizes.join(roots, "id", "left").select(
        "id", "size", F.coalesce("root", "id")
    )
    return clusters.toDF(id_col, "n_shingles", "component_id")


def find_similar_pairs(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct sets as (id, other, similarity), and exact duplicates as (id, representative).

    Each set is identified by its smallest document id, and ``id < other``. Input is handled as in
    ``cluster_near_duplicates``. Prefer that function for large clusters, as the pair count is quadratic in their size.
    """
    inputs = _prepare_join_inputs(docs, settings, id_col, text_col)
    assignments = _tile_pairs(
        inputs.members.withColumns({"class": F.col("id"), "settled": F.lit(False)}),
        settings,
    )
    return (
        _find_pairs_in_tiles(
            assignments, inputs.sets, settings.ratio, False
        ).distinct(),
        inputs.copies,
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id are deduplicated. Rows with a null id and documents with no words are all kept.
    """
    clusters = cluster_near_duplicates(docs, settings, id_col, text_col)
    ids_to_drop = materialize(
        clusters.filter(F.col(id_col) != F.col("component_id")).select(id_col),
        "duplicates",
    )
    result = docs.join(broadcast_if_small(ids_to_drop), id_col, "left_anti")
    repeated_ids = materialize(
        docs.groupBy(id_col).count().filter(F.col("count") > 1).select(id_col),
        "repeated",
    )
    if not repeated_ids.isEmpty():
        # Deduplicate only the rows with repeated ids to avoid shuffling the rest.
        repeated_ids = broadcast_if_small(repeated_ids)
        deduplicated = result.join(repeated_ids, id_col, "left_semi").dropDuplicates(
            [id_col]
        )
        result = result.join(repeated_ids, id_col, "left_anti").union(deduplicated)
    return result.select(*map(named, docs.columns))
