"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from accesswatch.llm.decontamination import drop_contaminated, find_contamination
from accesswatch.llm.plans import benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    make_prose,
    stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df

NUMBERED_WORDS = [f"w{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (2, " ".join(NUMBERED_WORDS)),
    (10, " ".join(NUMBERED_WORDS[5:17])),
    (3, "Short, É item"),
    (4, "lonely"),
    (5, "?!"),
]
BENCHMARK_ITEMS += [
    (6, None),
    (None, "nameless item"),
    (7, "la " * 12),
    (7, "la " * 12),
    (8, "a b c d e f g h i"),
]
TEXTS = [
    " ".join(NUMBERED_WORDS[start : start + size])
    for start in range(12)
    for size in (9, 10)
]
TEXTS += [
    "_-\n".join(NUMBERED_WORDS).upper(),
    "short É ITEM!",
    "short é item",
    "lonelyish (lonely)",
    "a nameless item",
]
TEXTS += [
    "la " * 9,
    "la " * 500,
    "x a b c d e f g h i x a b c d e f g h",
    "w0 w1 w2 w3 w4",
    "w5 w6 w7 w8 w9",
]
ROWS = [
    *enumerate(TEXTS, 10**6),
    *EDGE_CASE_ROWS,
    (None, "lonely"),
    (-5, "lonely"),
    (-5, "lonely"),
]


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows, items):
    """Yield (document ID, word count, contaminated word count, matched benchmark item IDs) for each row."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(1, len(words := tokenize(text)) - 9)):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index)) - {0}
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for start, size in (
            (start, size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ):
            if item_ids := ngram_index.get(words[start : start + size]):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


def test_benchmark_overlap_matches_reference_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text") + ROWS
    items = stored_rows(sample_dir, "benchmark", "item_id", "text") + BENCHMARK_ITEMS
    expected = [
        (
            *stats,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            stats[-1] > 0,
        )
        for *stats, item_ids in reference_contamination(rows, items)
    ]
    assert_rows_equal(
        benchmark_overlap(
            spark, write_corpus(tmp_path, documents=rows, benchmark=items)
        ),
        expected,
    )


@pytest.mark.parametrize(("gram", "filter_bits"), [(1, 20), (10, 6)])
def test_result_is_independent_of_gram_size_and_bitmap_saturation(
    spark, gram, filter_bits
):
    rows = list(enumerate(TEXTS))
    result = find_contamination(
        documents(spark, rows),
        make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"]),
        10,
        gram,
        filter_bits,
    )
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        reference_contamination(rows, BENCHMARK_ITEMS),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000])
def test_drops_only_contaminated_rows_when_ids_are_duplicated(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr("accesswatch.llm.rows.MAX_BROADCAST_BYTES", max_broadcast_bytes)
    clean_rows = [(1, make_prose(1)), (1, make_prose(1)), (None, None)]
    docs = documents(
        spark, [*clean_rows, (1, "lonely"), (None, "lonely")], clashing=True
    )
    decontaminated = drop_contaminated(
        docs, make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    )
    assert decontaminated.columns == docs.columns
    assert_rows_equal(decontaminated.select("doc_id", "text"), clean_rows)


def test_items_with_shared_prefix_do_not_cause_join_explosion(spark):
    num_items = 12_000
    items = [
        (item_id, f"{' '.join(NUMBERED_WORDS[:11])} q{item_id}")
        for item_id in range(num_items)
    ]
    benchmark_dump = documents(spark, [(1, "\n".join(text for _, text in items))])
    result = find_contamination(
        benchmark_dump, make_df(spark, items, SCHEMAS["benchmark"])
    )
    assert_rows_equal(
        result.select("n_words", "n_hit", "item_ids"),
        [(12 * num_items, 12 * num_items, list(range(num_items)))],
    )
