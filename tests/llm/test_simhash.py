"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ladderlog.llm import queries
from ladderlog.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_near_duplicate(left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= 4


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c", "A b c d e", "É b c d", prose(1, 70_000)]
    signed = evaluate(spark, fingerprint, texts)
    assert [bits % 2**64 for bits in signed] == [
        reference_fingerprint(text) for text in texts
    ]


def test_masks_cover_every_four_bit_difference():
    def covers_all_differences(masks: list[int], matching_bits: int) -> bool:
        free_bits = [1 << bit for bit in range(64) if not matching_bits >> bit & 1]
        differences = np.fromiter(map(sum, combinations(free_bits, 4)), np.uint64)
        return np.any(
            [differences & np.uint64(mask) == 0 for mask in masks], axis=0
        ).all()

    masks = build_covering_masks(4)
    assert len(masks) == 31 and covers_all_differences(masks, 0)
    for mask in masks:
        refined = build_covering_masks(4, mask)
        assert (
            covers_all_differences(refined, mask)
            and min(m.bit_count() for m in refined) >= 48
        )


@pytest.mark.parametrize("crowded", [False, True])
def test_connected_components_match_brute_force(spark, request, crowded):
    if crowded:
        request.getfixturevalue("tiny_tasks")
    rng, fingerprints = random.Random(1), set()
    for size, max_flips in [(300, 3), (100, 6), *[(3, 4)] * 100]:
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flipped = rng.sample(range(64), rng.randint(1, max_flips))
            cluster.append(rng.choice(cluster[:20]) ^ sum(1 << bit for bit in flipped))
        fingerprints.update(bits - 2**63 for bits in cluster)
    edges = collect_sorted_rows(
        find_near_duplicate_edges(
            make_df(spark, "fingerprint bigint", zip(fingerprints)), 4
        )
    )
    pairs = (pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )


def test_deduplication_handles_edge_case_rows(spark):
    long_text = prose(1, 3_000)
    other_text = prose(2, 50)
    null_id_text = prose(3, 50)
    rows = [
        (9, long_text, "a"),
        (4, long_text + " more", "b"),
        (4, long_text + " more", "a"),
        (None, long_text, "a"),
    ]
    rows += [
        (4, other_text, "a"),
        (4, other_text, "a"),
        (None, null_id_text, None),
        (7, None, "a"),
        (8, " ", "a"),
    ]
    schema = "doc_id bigint, text string, source string"
    docs = with_conflicting_columns(make_df(spark, schema, rows))
    assert collect_sorted_rows(
        near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [*[(4, 4)] * 4, (7, 7), (8, 7), (9, 4), (None, 4), (None, None)]
    expected_df = make_df(spark, schema, [rows[2], rows[4], rows[6], rows[7]])
    assert_same_rows(drop_near_duplicates(docs), with_conflicting_columns(expected_df))
    assert near_duplicate_groups(docs.limit(0)).isEmpty()


def test_near_duplicates_query_groups_every_document(spark, season_dir):
    rows = stored(season_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    )
    component_ids = reference_components(fingerprints, pairs)
    expected = sorted(
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, season_dir)) == expected
