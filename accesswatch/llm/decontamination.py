"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its minimum k-gram hash, so a document and a benchmark item that share a
window are guaranteed to share a fingerprint. Document fingerprints are prefiltered with a fixed-size bitmap of the
benchmark fingerprints. Only the hits are expanded to full windows and joined with the benchmark, using both the
fingerprint and the words as the join key. The result is exact, and a common phrase can't cause a Cartesian product of
documents and items. Windows are deduplicated within each document before the join.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    struct,
)

from accesswatch.llm.bitmaps import Bitmap
from accesswatch.llm.rows import filter_by_keys, row_key
from accesswatch.llm.texts import (
    ALPHANUMERIC,
    TextBlock,
    TokenizedBlock,
    map_text_blocks,
    sliding_argmin,
)
from accesswatch.operators.joins import null_safe_join
from accesswatch.storage.scratch import materialize

_WINDOWS_SCHEMA = "n_words long, windows array<struct<fingerprint: long, words: binary, size: int, starts: array<long>>>"
_WINDOW_KEY = ["fingerprint", "words", "size"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    filter_bits: int = 26,
) -> DataFrame:
    """Find every occurrence in a document of ``window`` consecutive words from a benchmark item ``(item_id, text)``.

    A shorter item is treated as a single window. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased; a null text has no words. Returns one row per input row, including duplicates and null ids,
    with ``doc_id``, the row ``key``, ``n_words``, ``hits`` (each occurrence's ``start`` and ``size`` in words),
    ``n_hit`` (the number of words covered by any hit) and ``item_ids`` (sorted and distinct; an item with a null id
    matches but isn't listed). Texts may have any length, other columns are ignored, and an empty benchmark produces
    no hits.

    ``gram`` and the bitmap size (2 ** ``filter_bits`` bits) only affect how much data reaches the join.
    """
    scanned, benchmark_windows = _fingerprint(
        docs, benchmark, window, gram, filter_bits
    )
    doc_windows = scanned.select("key", inline("windows"))
    occurrences = doc_windows.join(benchmark_windows, _WINDOW_KEY, "semi").withColumn(
        "start", explode("starts")
    )
    hits = occurrences.select("key", struct("start", "size").alias("hit"))
    matched_items = (
        doc_windows.drop("starts")
        .join(benchmark_windows, _WINDOW_KEY)
        .select("key", "item_id")
    )
    matches = hits.unionByName(matched_items, allowMissingColumns=True)
    matches_by_doc = matches.groupBy("key").agg(
        array_sort(collect_set("hit")).alias("hits"),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )
    report = null_safe_join(scanned.drop("windows"), matches_by_doc, ["key"], "left")
    report = report.withColumns(
        {name: coalesce(name, array()) for name in ("hits", "item_ids")}
    )
    return report.select(
        "key.doc_id",
        "key",
        "n_words",
        "hits",
        _count_covered_words(col("hits")).alias("n_hit"),
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    filter_bits: int = 26,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, with all columns unchanged.

    Item ids aren't needed here, so a window shared by many items costs no more than any other.
    """
    scanned, benchmark_windows = _fingerprint(
        docs, benchmark, window, gram, filter_bits
    )
    matches = scanned.select("key", inline("windows")).join(
        benchmark_windows, _WINDOW_KEY, "semi"
    )
    return filter_by_keys(
        docs, materialize(matches.select("key").distinct(), "contaminated"), "anti"
    )


def _fingerprint(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, filter_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document with the ``windows`` that pass the bitmap prefilter, and the benchmark's windows."""
    windows = map_text_blocks(
        _WINDOWS_SCHEMA, partial(_item_windows, window, gram), col("text")
    )["windows"]
    benchmark_windows = materialize(
        benchmark.select("item_id", inline(windows)).drop("starts").distinct(),
        "benchmark",
    )
    sizes = sorted(benchmark_windows.agg(collect_set("size")).first()[0])
    probe = partial(
        _document_windows,
        sizes,
        gram,
        Bitmap(benchmark_windows, col("fingerprint"), filter_bits),
    )
    scanned = docs.select(
        row_key().alias("key"),
        map_text_blocks(_WINDOWS_SCHEMA, probe, col("text")).alias("of"),
    )
    return materialize(scanned.select("key", "of.*"), "windows"), benchmark_windows


def _count_covered_words(hits: Column) -> Column:
    """Count the words covered by at least one hit. ``hits`` must be sorted."""

    def merge_hit(acc: Column, hit: Column) -> Column:
        end = greatest(acc["end"], hit["start"] + hit["size"])
        n_covered = acc["words"] + end - greatest(acc["end"], hit["start"])
        return struct(n_covered.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(hits, struct(zero.alias("words"), zero.alias("end")), merge_hit)[
        "words"
    ]


def _winnow(
    tokens: TokenizedBlock, size: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and fingerprint of each window of ``size`` words."""
    gram = min(gram, size)
    starts = tokens.gram_starts(size)
    hashes = tokens.gram_hashes(gram)
    return starts, hashes[sliding_argmin(hashes, size - gram + 1)[starts]].view(
        np.int64
    )


def _append_windows(
    tokens: TokenizedBlock,
    size: int,
    starts: np.ndarray,
    fingerprints: np.ndarray,
    windows: list[list],
) -> None:
    """Append the distinct windows at ``starts``, with their words and positions, to each text's list in ``windows``."""
    window_texts = map(
        b" ".join,
        tokens.vocabulary[tokens.codes[starts[:, None] + np.arange(size)]].tolist(),
    )
    text_indices = tokens.owner[starts]
    positions = (starts - tokens.offsets[text_indices]).tolist()
    occurrences = defaultdict(list)
    for window, position in zip(
        zip(text_indices.tolist(), fingerprints.tolist(), window_texts), positions
    ):
        occurrences[window].append(position)
    for (text_index, fingerprint, window_text), window_positions in occurrences.items():
        windows[text_index].append((fingerprint, window_text, size, window_positions))


def _item_windows(window: int, gram: int, texts: TextBlock) -> dict:
    tokens = TokenizedBlock(texts, ALPHANUMERIC, fold_case=True)
    windows: list[list] = [[] for _ in texts.each]
    sizes = np.minimum(tokens.counts, window)
    for size in np.unique(sizes[sizes > 0]).tolist():
        starts, fingerprints = _winnow(tokens, size, gram)
        matches_size = sizes[tokens.owner[starts]] == size
        _append_windows(
            tokens, size, starts[matches_size], fingerprints[matches_size], windows
        )
    return {"n_words": tokens.counts, "windows": windows}


def _document_windows(
    sizes: Sequence[int], gram: int, bitmap: Bitmap, texts: TextBlock
) -> dict:
    tokens = TokenizedBlock(texts, ALPHANUMERIC, fold_case=True)
    windows: list[list] = [[] for _ in texts.each]
    for size in sizes:
        starts, fingerprints = _winnow(tokens, size, gram)
        hit_indices = np.flatnonzero(bitmap.may_hold(fingerprints))
        _append_windows(
            tokens, size, starts[hit_indices], fingerprints[hit_indices], windows
        )
    return {"n_words": tokens.counts, "windows": windows}
