import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import create_documents_df, edge_case_documents, random_text
from tests.support import assert_same_rows, frame, read_table_rows
from tradeloom.llm import anchors, queries, simhash
from tradeloom.llm.components import connected_components


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in fingerprints}
    roots = reference_components(
        distinct_fingerprints, brute_force_close_pairs(distinct_fingerprints, 4)
    )
    min_doc_ids = {
        roots[fp]: doc_id
        for doc_id, fp in sorted(
            (p for p in fingerprints if p[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, f"{fp:016x}", min_doc_ids.get(roots[fp]))
        for doc_id, fp in fingerprints
    ]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    ("distance", "parts"), [(4, 2), (4, 3), (0, 2), (1, 2), (7, 4)]
)
def test_anchor_components_match_brute_force_with_dense_cluster(
    spark, cluster_like, distance, parts
):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint, count):
        return to_signed_int64(
            fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), count))
        )

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        flip_random_bits(centre, count)
        for centre in centres
        for count in (0, distance, distance + 1)
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(2, 6)) for _ in range(300)
    }
    fingerprints_df = frame(
        spark, {"fingerprint": "bigint"}, [(fp,) for fp in fingerprints]
    )
    edges = anchors.find_near_duplicate_edges(
        fingerprints_df,
        distance,
        anchors.build_covering_codes(distance, parts),
        tile_side=16,
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )


def test_covering_uses_more_anchors_for_larger_inputs():
    assert [code.width for code in anchors.select_cheapest_covering(4, 10**5)] == [
        21,
        21,
        22,
    ]
    assert [code.width for code in anchors.select_cheapest_covering(4, 10**10)] == [
        32,
        32,
    ]
    with pytest.raises(ValueError):
        anchors.select_cheapest_covering(-1, 10)


def test_connected_components_handles_long_chains_and_large_star(spark, cluster_like):
    shuffled_nodes = random.Random(2).sample(range(1000, 1200), 200)
    star_edges = [(9000, leaf) for leaf in range(2000, 2300)]
    edges = [
        *zip(range(1, 200), range(199)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *star_edges,
    ]
    edges_df = frame(
        spark,
        {"node": "bigint", "parent": "bigint"},
        [(max(edge), min(edge)) for edge in edges],
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(edges_df, links_at_once=50).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplicates_edge_case_documents_and_near_duplicates(spark, cluster_like):
    original = random_text("original", 3000)
    rows = [
        *edge_case_documents(),
        (20, original),
        (21, original.upper() + " end"),
        (22, "start " + original),
        (23, "a b"),
    ]
    docs_df = create_documents_df(spark, rows)
    expected = reference_groups(rows)
    assert [group for doc_id, _, group in expected if doc_id in (20, 21, 22)] == [
        20,
        20,
        20,
    ]

    groups = simhash.near_duplicate_groups(docs_df).collect()
    assert_same_rows(
        [(doc_id, f"{fp % 2**64:016x}", group) for doc_id, fp, group in groups],
        expected,
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "key").collect(),
        [(n, "mine") for n in (1, 4, 5, 6, 6, None, 20, 23)],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_data_matches_brute_force_reference(spark, sample_dir):
    expected = reference_groups(
        [row[:2] for row in read_table_rows(sample_dir, "documents")]
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir).collect(), expected)
