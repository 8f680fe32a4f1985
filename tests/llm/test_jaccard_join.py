import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from penprint.llm import jaccard_join, queries
from penprint.llm.components import connected_components
from penprint.llm.jaccard_join import (
    JoinSettings,
    find_similar_pairs,
    cluster_near_duplicates,
)
from penprint.llm.shingles import iter_part_keys, compute_shingle_sets
from penprint.llm.signature_tree import Node, SignatureTree
from penprint.runtime import create_local_df, session_settings
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, make_documents
from tests.support import assert_same_rows, read_stored_rows


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(
    shingle_sets: list[frozenset], threshold: Fraction
) -> dict[tuple[int, int], int]:
    overlap_by_pair = {}
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if (
            left_set
            and min(len(left_set), len(right_set)) * threshold.denominator
            >= max(len(left_set), len(right_set)) * threshold.numerator
        ):
            overlap = len(left_set & right_set)
            if overlap and Fraction(overlap, len(left_set | right_set)) >= threshold:
                overlap_by_pair[left, right] = overlap
    return overlap_by_pair


def reference_components(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        roots = [low if root == high else root for root in roots]
    return roots


def reference_clusters(texts: list, width: int, threshold: Fraction) -> list[tuple]:
    sets = [reference_shingles(text, width) for text in texts]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            reference_components(len(sets), reference_similar_pairs(sets, threshold)),
        )
    )


def make_near_duplicate_texts(seed: int, n_texts: int) -> list[str]:
    """Generate synthetic texts by chaining small edits, some with a shared footer, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        if texts and rng.random() < 0.9:
            words = rng.choice(texts).split()
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = [
                f"w{rng.randrange(999)}"
            ] * rng.randrange(2)
        else:
            words = [
                f"w{rng.randrange(999)}" for _ in range(rng.choice([1, 6, 12, 40, 90]))
            ]
            words += [f"footer{i}" for i in range(rng.choice([0, 50]))]
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold",
    [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)],
    ids=str,
)
@pytest.mark.parametrize("width", [1, 4])
def test_signature_tree_matches_brute_force_and_similar_sets_share_a_key(
    threshold, width
):
    texts = [text for text in make_near_duplicate_texts(width, 150) if text]
    expected = reference_similar_pairs(
        [reference_shingles(text, width) for text in texts], threshold
    )
    shingles, sizes = compute_shingle_sets(pa.array(texts), width)
    actual = SignatureTree(shingles, sizes, np.arange(len(texts)), threshold).links(
        spanning=False
    )
    assert {(min(pair), max(pair)): overlap for *pair, overlap in actual} == expected

    spanning_edges = SignatureTree(
        shingles, sizes, np.arange(len(texts)), threshold
    ).links(spanning=True)
    forest = [edge[:2] for edge in spanning_edges]
    roots = reference_components(len(texts), expected)
    assert reference_components(len(texts), forest) == roots and len(forest) == len(
        texts
    ) - len(set(roots))

    keys_by_set = [set() for _ in texts]
    for set_indices, _, part_keys in iter_part_keys(shingles, sizes, threshold):
        for set_index, key in zip(set_indices, part_keys):
            keys_by_set[set_index].add(key)
    assert expected and all(
        keys_by_set[left] & keys_by_set[right] for left, right in expected
    )


def test_signature_tree_prunes_comparisons_for_near_duplicate_groups(monkeypatch):
    texts = [
        " ".join(f"g{n % 4}w{i}" for i in range(60)) + f" own{n}" for n in range(1000)
    ]
    call_counts = Counter()
    original_max_overlap = Node.max_overlap
    monkeypatch.setattr(
        Node,
        "max_overlap",
        lambda *nodes: call_counts.update(["pairs"]) or original_max_overlap(*nodes),
    )
    tree = SignatureTree(
        *compute_shingle_sets(pa.array(texts), 5), np.arange(1000), Fraction(4, 5)
    )
    assert len(list(tree.links(spanning=True))) == 996 and call_counts["pairs"] < 10_000


def test_connected_components_with_long_paths_across_partitions(spark):
    nodes = random.Random(0).sample(range(120), 120)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((node, nodes[-1]) for node in nodes[60:]),
        (nodes[1], nodes[0]),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint").repartition(8)
        )
    assert_same_rows(
        components_df,
        [
            (node, root)
            for node, root in enumerate(reference_components(120, edges))
            if node != root
        ],
    )


def test_clusters_match_brute_force_with_small_tiles_edge_cases_and_exact_threshold(
    spark,
):
    texts = [
        *make_near_duplicate_texts(7, 250),
        *EDGE_CASE_TEXTS,
        "SAME\twords",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    docs_df = make_documents(spark, texts)
    docs_df = docs_df.union(docs_df.filter("doc_id % 9 = 0")).union(
        docs_df.limit(1).withColumn("doc_id", F.lit(None))
    )
    clusters_df = cluster_near_duplicates(
        docs_df.withColumns({"id": F.lit("old"), "size": F.lit(0)}),
        JoinSettings(tile_sets=8),
    )
    expected = reference_clusters(texts, 5, Fraction(4, 5))
    assert expected[-1][2] == expected[-2][2]
    assert_same_rows(clusters_df, expected)


def test_star_shaped_cluster_skips_pairwise_tile_comparison(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    texts = [
        " ".join([*words[: 5 + n % 50], f"own{n}", *words[6 + n % 50 :]])
        for n in range(300)
    ]
    monkeypatch.delattr(jaccard_join, "_tile_pairs")
    clusters_df = cluster_near_duplicates(
        make_documents(spark, [*texts, " ".join(words)]), JoinSettings(tile_sets=8)
    )
    assert_same_rows(clusters_df, [(id_, 56, 0) for id_ in range(301)])


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = make_near_duplicate_texts(8, 120)
    sets = [reference_shingles(text, 5) for text in texts]
    canonical_ids = [sets.index(shingles) for shingles in sets]
    pairs_df, duplicates_df = find_similar_pairs(
        make_documents(spark, texts), JoinSettings(tile_sets=8)
    )
    assert_same_rows(
        duplicates_df,
        [
            (id_, canonical_id)
            for id_, canonical_id in enumerate(canonical_ids)
            if id_ != canonical_id and sets[id_]
        ],
    )
    expected = [
        pair
        for pair in reference_similar_pairs(sets, Fraction(4, 5))
        if set(pair) <= set(canonical_ids)
    ]
    assert_same_rows(
        pairs_df,
        [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in expected],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_near_duplicate_query_matches_brute_force(spark, small):
    ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_stored_rows(small, "documents")
        )
    )
    expected = [
        (ids[index], size, ids[root])
        for index, size, root in reference_clusters(texts, 4, Fraction(17, 20))
    ]
    assert_same_rows(queries.near_duplicate_classes(spark, small), expected)
