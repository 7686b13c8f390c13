import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from docfill.llm.hamming_join import find_hamming_edges
from docfill.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash_groups,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    random_text,
    stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_as_dict, make_df, get_executed_plan


def reference_fingerprint(text, shingle_words=4):
    words = split_words(text)
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def expected_rows(rows, shingle_words=4, max_distance=4):
    fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_words)) for doc_id, text in rows
    ]
    groups = brute_force_groups({fp for _, fp in fingerprints}, max_distance)
    for doc_id, fp in fingerprints:
        member_ids = [
            n
            for n, other_fp in fingerprints
            if other_fp in groups[fp] and n is not None
        ]
        yield doc_id, f"{fp:016x}", min(member_ids, default=None)


def test_simhash_groups_match_brute_force(spark, corpus):
    rows = stored_rows(corpus, "documents", "doc_id", "text")
    assert to_multiset(simhash_groups(spark, corpus)) == to_multiset(
        expected_rows(rows)
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_connected_components_match_brute_force_with_oversized_buckets(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        fp = rng.getrandbits(64)
        for num_flips in (0, distance, distance, distance + 1):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), num_flips))
            fingerprints.add(fp - 2**63)
    fingerprints |= {rng.getrandbits(20) << 40 | rng.getrandbits(2) for _ in range(200)}
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    edges = find_hamming_edges(fingerprints_df, distance, block_size=16).collect()
    assert reference_components(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )


def test_edge_count_is_linear_in_dense_group_size(spark):
    fingerprints = [(1 << i | 1 << j,) for i, j in combinations(range(63), 2)]
    edges_df = find_hamming_edges(make_df(spark, "fingerprint bigint", fingerprints), 4)
    assert len(fingerprints) - 1 <= edges_df.count() < 20 * len(fingerprints)


def test_groups_exact_and_near_duplicates_with_custom_parameters(spark, as_if_huge):
    rng = random.Random(9)
    original = random_text(rng, 400)
    texts = [original] * 100 + [f"{original} {random_text(rng, 3)}" for _ in range(60)]
    rows = list(
        enumerate(rng.sample(texts + [random_text(rng, 40) for _ in range(40)], 200))
    )
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None) for row in rows])
    groups_df = near_duplicate_groups(
        with_conflicting_columns(docs), shingle_words=3, max_distance=5
    )
    expected = {
        doc_id: component_id for doc_id, _, component_id in expected_rows(rows, 3, 5)
    }
    assert collect_as_dict(groups_df, "doc_id", "component_id") == expected
    assert 40 < len(set(expected.values())) < 50


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark, as_if_huge):
    long_text = random_text(random.Random(2), 2_000)
    unique_rows = [
        (1, long_text, "a"),
        (4, None, None),
        (6, "twice", "a"),
        (6, "same id", "a"),
    ]
    unique_rows.append((None, "only without an id", "a"))
    duplicates = [
        (2, long_text + " more", "b"),
        (None, long_text, "a"),
        (5, " ", "a"),
        (6, "twice", "a"),
    ]
    duplicates += [(7, "TWICE\n", "a"), (None, "only without an id", "a")]
    docs, expected = (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        for rows in (duplicates + unique_rows, unique_rows)
    )
    deduped_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert get_executed_plan(deduped_df).count("Exchange hashpartitioning(key") == 2
    assert "Exchange hashpartitioning(cast" not in get_executed_plan(deduped_df)
    assert to_multiset(deduped_df) == to_multiset(with_conflicting_columns(expected))
