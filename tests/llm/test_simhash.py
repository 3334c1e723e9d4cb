"""Test SimHash fingerprints, the trie join and near-duplicate grouping against brute-force references."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from accesswatch.llm.hamming import Tries, hamming_edges
from accesswatch.llm.plans import simhash_groups
from accesswatch.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    split_words,
    stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def close_pairs(keys, max_distance):
    keys = np.array(keys, np.uint64)
    return {
        (int(a), int(b))
        for a, b in np.argwhere(np.bitwise_count(keys[:, None] ^ keys) <= max_distance)
        if a < b
    }


def reference_component_roots(num_nodes, edges):
    components = {node: {node} for node in range(num_nodes)}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return [min(components[node]) for node in range(num_nodes)]


def make_clustered_keys(seed, count):
    """Generate clustered keys by flipping bits in earlier keys. Includes the minimum and maximum uint64 values."""
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, 2**63]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
            )
        )
    return sorted(set(keys))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_finds_each_close_pair_once_without_crossing_tries(distance):
    keys = make_clustered_keys(distance, 600)
    tries = Tries(np.array(keys, np.uint64), np.array([0, 1, 250]))
    pairs = [
        tuple(sorted(pair))
        for left, right in tries.close_pairs(distance)
        for pair in zip(left, right)
    ]
    assert sorted(pairs) == sorted(
        (a, b) for a, b in close_pairs(keys, distance) if a and (a < 250) == (b < 250)
    )


@pytest.mark.parametrize("max_leaves", [12, 10_000])
def test_splitting_oversized_tries_preserves_connected_components(spark, max_leaves):
    keys = sorted({*make_clustered_keys(7, 400), *range(0, 256, 3)})
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    edges_df = hamming_edges(
        make_df(spark, [(key,) for key in signed_keys], "fingerprint long"),
        3,
        max_leaves,
    )
    edges = [
        (signed_keys.index(src), signed_keys.index(dst))
        for src, dst in collect_sorted_rows(edges_df)
    ]
    assert reference_component_roots(len(keys), edges) == reference_component_roots(
        len(keys), close_pairs(keys, 3)
    )


def test_groups_match_brute_force_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    words = make_prose("chain", 700).split()
    overlapping_docs = [
        (10**6 + start, " ".join(words[start : start + 600])) for start in range(100)
    ]
    rows = [
        *stored_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *overlapping_docs,
        (-8, "One"),
        (-9, "oNE\ttwo"),
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    keys = [fingerprint(text) for _, text in rows]
    roots = reference_component_roots(len(rows), close_pairs(keys, 3))
    expected = [
        (row[0], f"{key:016x}", rows[root][0])
        for row, key, root in zip(rows, keys, roots)
    ]
    assert_rows_equal(
        simhash_groups(spark, write_corpus(tmp_path, documents=rows)), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [
        (doc_id, make_prose("copied").upper() if doc_id == 3 else make_prose("copied"))
        for doc_id in (None, 7, 3, 3, 9)
    ]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *duplicates], clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "mine") for doc_id in (-3, -4, None, -5, -5, -(2**63), 3)],
    )
