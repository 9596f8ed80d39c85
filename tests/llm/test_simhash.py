import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    write_table_dir,
    create_docs_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from visitlore.llm import jobs
from visitlore.llm.components import connected_components
from visitlore.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)


def simhash_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_near_duplicate_groups_match_brute_force(
    spark, tiny_dir, tmp_path, no_broadcasts
):
    texts = [row["text"] for row in table(tiny_dir, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        "TWO\tWORDS",
        generate_prose(0, 45_000),
        *["a hot copy"] * 150,
    ]
    texts += [
        f"{generate_prose(1, 300)} {generate_prose(seed, 2)}" for seed in range(80)
    ]
    fingerprints = list(map(simhash_by_hand, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = reference_component_roots(ids, edges)
    rows = jobs.near_duplicates(
        spark, write_table_dir(create_docs_df(spark, texts), tmp_path)
    ).collect()
    assert sorted(rows) == [(i, f"{fingerprints[i]:016x}", roots[i]) for i in ids]


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (3, 4), (4, 16)]
)
def test_finds_each_pair_within_hamming_distance_once(
    spark, max_distance, segment_bits
):
    rng = random.Random(0)
    fingerprints = [0, 2**63, 2**64 - 1, 0x5555AAAA0F0F3333]
    for _ in range(300):
        bits = rng.sample(
            [0, 1, 2, 3, 17, 30, 31, 32, 60, 61, 62, 63], rng.randint(1, 3)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    signed = sorted(
        {(fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints}
    )
    pairs = find_near_duplicate_pairs(
        spark.createDataFrame(signed, "long"), max_distance, segment_bits
    ).collect()
    assert sorted(pairs) == [
        p for p in combinations(signed, 2) if distance(*p) <= max_distance
    ]


def test_connected_components_handles_chains_cycles_and_stars(spark):
    nodes = random.Random(0).sample(range(-100, 100), 120)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], leaf) for leaf in nodes[51:100]),
    ]
    edges += [*combinations(nodes[100:105], 2), *edges[:5], (nodes[110], nodes[110])]
    roots = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    ).collect()
    expected = reference_component_roots(nodes, edges)
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (generate_prose(seed, 100) for seed in range(3))
    rows = [
        (4, a),
        (4, a),
        (9, a.upper().replace("É", "é").replace("Ü", "ü")),
        (None, a),
    ]
    rows += [(9, b), (None, c), (None, c), (7, None), (8, "")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "doc", "copy", "Document"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and deduplicated_df.count() == 4
    assert {row[:2] for row in deduplicated_df.collect()} == {
        (4, a),
        (9, b),
        (None, c),
        (7, None),
    }
    component_ids = [
        row.component_id or 0 for row in near_duplicate_groups(docs).collect()
    ]
    assert sorted(component_ids) == [0, 0, 4, 4, 4, 4, 7, 7, 9]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).isEmpty()
