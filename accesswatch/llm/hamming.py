"""Hamming distance self-join of 64-bit fingerprints using binary tries.

If two fingerprints differ in at most k bits, they agree on at least one of any k + 1 disjoint sets of bits. The join
can therefore be partitioned into independent tries, one per bit set and value. An oversized trie is split recursively
on its remaining bits, which preserves every matching pair and terminates because the leaves are distinct.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from accesswatch.llm.rows import broadcast_if_small
from accesswatch.operators.joins import union_all
from accesswatch.storage.scratch import materialize

_BITS = 64
_PAIRS_PER_BATCH = 2**17
_TRIE_KEY = ["fixed", "value"]


def hamming_edges(
    fingerprints: DataFrame, distance: int, max_leaves: int = 2**15
) -> DataFrame:
    """Return edges ``(node, other)`` that form the same connected components as all pairs within ``distance`` bits.

    The ``fingerprint`` column of ``fingerprints`` must contain distinct longs. Each trie emits at most one edge per
    leaf, regardless of how many pairs match, and has at most ``max(max_leaves, 2 ** distance)`` leaves.
    """
    if not 0 <= distance < _BITS // 2:
        raise ValueError(f"the distance must be from 0 to {_BITS // 2 - 1} bits")
    leaf_dfs, masks = [], [0]
    leaves_to_split = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("fixed")
    )
    while masks:
        leaves = _split_tries(leaves_to_split, masks, distance)
        trie_sizes = leaves.groupBy(*_TRIE_KEY).count()
        oversized = materialize(
            trie_sizes.filter(col("count") > max(max_leaves, 2**distance)).drop(
                "count"
            ),
            "tries",
        )
        masks = [row.fixed for row in oversized.select("fixed").distinct().collect()]
        if masks:
            oversized = broadcast_if_small(oversized)
            leaves_to_split = materialize(
                leaves.join(oversized, _TRIE_KEY, "semi"), "leaves"
            )
            leaves = leaves.join(oversized, _TRIE_KEY, "anti")
        leaf_dfs.append(leaves)
    tries = (
        union_all(leaf_dfs)
        .repartition(*_TRIE_KEY)
        .sortWithinPartitions(*_TRIE_KEY, "fingerprint")
    )
    return tries.mapInArrow(partial(_link_tries, distance), "node long, other long")


def _split_tries(leaves: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Assign each leaf to ``distance + 1`` smaller tries, each of which fixes a disjoint subset of its free bits."""

    def extend_mask(mask: int) -> list[int]:
        free_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
        submasks = (
            sum(1 << bit for bit in free_bits[offset :: distance + 1])
            for offset in range(distance + 1)
        )
        return [mask | int(np.uint64(submask).view(np.int64)) for submask in submasks]

    child_masks = lit(None).cast("array<long>")
    for mask in masks:
        child_masks = when(
            col("fixed") == mask, lit(extend_mask(mask)).cast("array<long>")
        ).otherwise(child_masks)
    exploded = leaves.select("fingerprint", explode(child_masks).alias("fixed"))
    return exploded.withColumn("value", col("fingerprint").bitwiseAND(col("fixed")))


def _link_tries(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for leaves, starts in _rebatch_by_trie(batches):
        roots = np.arange(len(leaves))
        for left, right in Tries(leaves.view(np.uint64), starts).close_pairs(distance):
            roots = _union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
        yield pa.record_batch(
            {"node": leaves[non_roots], "other": leaves[roots[non_roots]]}
        )


def _rebatch_by_trie(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted leaves and trie start offsets. A batch's last trie is buffered, as it may continue in the next."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffer, [batch[name].to_numpy() for name in (*_TRIE_KEY, "fingerprint")]]
        )
        starts = np.flatnonzero(
            np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        )
        if len(starts) > 1:
            yield rows[2, : starts[-1]], starts[:-1]
        buffer = rows[:, starts[-1] :]
    if buffer.size:
        yield buffer[2], np.array([0])


class Tries:
    """Path-compressed binary tries over runs of sorted, distinct keys, stored as arrays indexed by node.

    Node i is the leaf for key i, and node ``len(keys) + i`` is where the paths of keys i and i + 1 diverge. ``height``
    is the number of low bits not fixed by a node's prefix, and ``path`` is any key in its subtree.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray):
        n_keys = len(keys)
        diff_bits = np.append(keys[:-1] ^ keys[1:], np.uint64(0))
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> np.uint64(shift)
        self.path = np.tile(keys, 2)
        self.height = np.concatenate(
            [np.zeros(n_keys, np.uint8), np.bitwise_count(diff_bits)]
        )
        self.children = np.zeros((2, 2 * n_keys), np.int64)
        ranked_forks = self.height[n_keys:].astype(np.int64) * n_keys + np.arange(
            n_keys
        )

        def find_subtree_roots(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            highest_forks = (
                np.maximum.reduceat(ranked_forks, np.column_stack([low, high]).ravel())[
                    ::2
                ]
                % n_keys
            )
            return np.where(low == high, low, n_keys + highest_forks)

        low, high = starts, np.append(starts[1:], n_keys) - 1
        self.forks = n_keys + np.delete(np.arange(n_keys), high)
        nodes = find_subtree_roots(low, high)
        while (is_internal := low < high).any():
            parents = nodes[is_internal]
            splits = nodes[is_internal] - n_keys
            low = np.column_stack([low[is_internal], splits + 1]).ravel()
            high = np.column_stack([splits, high[is_internal]]).ravel()
            nodes = find_subtree_roots(low, high)
            self.children[:, parents] = nodes.reshape(-1, 2).T

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pairs of leaves in the same trie that are within ``max_distance`` bits, in bounded batches.

        Starts from the two children of every internal node and traverses both subtrees together, expanding the taller
        node. A pair and its descendants are pruned once more than ``max_distance`` bits fixed by both nodes differ.
        """
        stack = [self.children[:, self.forks]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_BATCH:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            heights = self.height[pairs]
            max_heights = heights.max(axis=0)
            prefix_distances = np.bitwise_count(
                (self.path[pairs[0]] ^ self.path[pairs[1]]) >> max_heights
            )
            within_distance = prefix_distances <= max_distance
            if (is_match := within_distance & (max_heights == 0)).any():
                yield pairs[0, is_match], pairs[1, is_match]
            if (should_expand := within_distance & (max_heights > 0)).any():
                taller, other = np.where(heights[0] >= heights[1], pairs, pairs[::-1])[
                    :, should_expand
                ]
                stack.append(
                    np.stack([self.children[:, taller].ravel(), np.tile(other, 2)])
                )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each pair and return every element's root, the smallest index in its component."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
