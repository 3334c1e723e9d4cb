"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from accesswatch.llm.hamming import hamming_edges
from accesswatch.llm.rows import filter_by_keys, row_key
from accesswatch.llm.texts import TextBlock, map_text_blocks
from accesswatch.operators.graphs import connected_components
from accesswatch.operators.joins import null_safe_join
from accesswatch.storage.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: Column, shingle: int = 3) -> Column:
    """Compute a text's fingerprint as a long, with the bits that are set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle`` words forms a
    single shingle. The fingerprint is zero if the text is null or has no words.
    """
    return map_text_blocks("fingerprint long", partial(_fingerprints, shingle), text)[
        "fingerprint"
    ]


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints with a Hamming distance of at most ``distance``.

    Returns one row per input row, including duplicates: ``doc_id``, row ``key``, ``fingerprint``, ``group`` (the
    group's minimum fingerprint) and ``component_id`` (its minimum id; null if all are null). Texts without words share
    a fingerprint and so a group. Texts may be any length, other columns are ignored, and empty input returns no rows.
    """
    doc_hashes = docs.select(
        row_key().alias("key"), simhash(col("text"), shingle).alias("fingerprint")
    )
    doc_hashes = materialize(doc_hashes, "fingerprints")
    nodes = materialize(
        doc_hashes.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id")),
        "fingerprints",
    )
    roots = connected_components(hamming_edges(nodes, distance)).withColumnRenamed(
        "node", "fingerprint"
    )
    grouped = nodes.join(roots, "fingerprint", "left").withColumn(
        "group", coalesce("root", "fingerprint")
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = null_safe_join(
        grouped.select("fingerprint", "group"), component_ids, ["group"]
    )
    members = null_safe_join(doc_hashes, labelled, ["fingerprint"])
    return members.select("key.doc_id", "key", "fingerprint", "group", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the lowest id, nulls last. Ties are broken by row hash, so the result is deterministic.
    """
    key_counts = (
        near_duplicate_groups(docs, shingle, distance).groupBy("group", "key").count()
    )
    key_counts = materialize(key_counts, "groups")
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical = key_counts.groupBy("group").agg(
        min_by("key", sort_key).alias("staying")
    )
    flagged = null_safe_join(key_counts, canonical, ["group"]).withColumn(
        "stays", col("key") == col("staying")
    )
    duplicate_keys = materialize(
        flagged.filter("NOT stays OR count > 1").select("key", "stays"), "duplicates"
    )
    tied_rows = filter_by_keys(docs, duplicate_keys.filter("stays"), "semi")
    tied_rows = tied_rows.select(row_key().alias("key"), struct("*").alias("row"))
    deduplicated = tied_rows.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return filter_by_keys(docs, duplicate_keys, "anti").union(
        deduplicated.select("row.*")
    )


def _fingerprints(shingle: int, texts: TextBlock) -> dict[str, np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), np.bool_)
    for index, text in enumerate(texts.each):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle, len(words))))),
        )
        hashes = (
            np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bit_counts += (
                np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH])
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        majority_bits[index] = 2 * bit_counts > len(hashes)
    return {"fingerprint": np.packbits(majority_bits).view(np.int64)}
