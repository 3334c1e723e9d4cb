"""Tests for language identification: code lengths against a byte-level reference, and held-out accuracy."""

from collections import Counter, defaultdict
from math import log2
from zlib import crc32

import numpy as np
import pytest

from accesswatch.llm.language_id import (
    code_lengths,
    fit_language_model,
    identify_languages,
    keep_languages,
)
from accesswatch.llm.plans import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_prose,
    stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_sorted_rows

ROWS = [
    (doc_id, make_prose(doc_id, 30, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 8)
]


def contexts(text, order):
    """Yield each byte with its preceding contexts, from longest to empty."""
    data = b"\xff" * order + text.encode()
    for position in range(order, len(data)):
        yield data[position], [
            data[position - length : position] for length in range(order, -1, -1)
        ]


def code_length(training_texts, text, order):
    next_byte_counts = defaultdict(Counter)
    for byte, byte_contexts in (
        item for sample in training_texts for item in contexts(sample, order)
    ):
        for context in byte_contexts:
            next_byte_counts[context][byte] += 1
    bits = 0
    for byte, byte_contexts in contexts(text, order):
        excluded = set()
        for counts in (
            next_byte_counts[context]
            for context in byte_contexts
            if context in next_byte_counts
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    ("order", "max_entries"), [(0, 0), (4, 10**6), (6, 10**6), (4, 900), (6, 0)]
)
def test_code_lengths_match_reference_regardless_of_memory_limit(
    spark, order, max_entries
):
    labelled_docs = documents(
        spark, [*ROWS, ROWS[0], (None, None, "en"), (1, "x", None), (2, "", "xx")]
    )
    model = fit_language_model(labelled_docs, order, max_entries)
    texts = [
        make_prose("new"),
        "",
        "t",
        "Ωmega\0",
        make_prose("neu", lang="de") + make_prose("新", lang="ja"),
        ROWS[1][1],
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[4]),
        (None, texts[0]),
        (None, None),
    ]
    samples_by_lang = {
        lang: [row[1] for row in [*ROWS, ROWS[0]] if row[2] == lang]
        for lang in sorted(SYLLABLES)
    }
    expected = [
        [
            code_length(samples, text or "", order)
            for samples in samples_by_lang.values()
        ]
        for _, text in rows
    ]
    lengths = [
        row.lengths
        for row in code_lengths(documents(spark, rows, clashing=True), model).collect()
    ]
    assert np.array(sorted(lengths)) == pytest.approx(
        np.array(sorted(expected)), rel=1e-9
    )


def test_language_filter_returns_matching_rows_unchanged(spark):
    docs = documents(
        spark,
        [*ROWS, ROWS[1], (None, make_prose("ohne", lang="de"), "de"), (-1, None)],
        clashing=True,
    )
    filtered = keep_languages(
        docs, fit_language_model(documents(spark, ROWS), max_entries=900), "de", "ja"
    )
    assert_rows_equal(filtered, collect_sorted_rows(docs.filter("lang != 'en'")))


def test_in_memory_trees_respect_max_entries_and_probabilities_sum_to_one(spark):
    model = fit_language_model(
        documents(spark, ROWS, clashing=True), order=2, max_entries=500
    )
    assert (
        0
        < sum(np.count_nonzero(tree.keys >> 8 > 1) for tree in model.trees.values())
        <= 500
    )
    assert not model.rare.isEmpty()
    for tree in model.trees.values():
        for context in (b"th", b"\xff\xff", b"zz", b"ch"):
            ngrams = int.from_bytes(context) * 256 + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams, 2)).sum() == pytest.approx(1)


def test_predicts_languages_of_held_out_sample_documents(spark, sample_dir):
    true_langs = dict(stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_and_texts_without_letters_are_undetermined(
    spark, tmp_path
):
    relabelled = [
        (doc_id, text, "xx" if crc32(str(doc_id).encode()) % 3 == 1 else lang)
        for doc_id, text, lang in ROWS
    ]
    predictions = document_languages(
        spark,
        write_corpus(
            tmp_path, documents=[*relabelled, *EDGE_CASE_ROWS, (-9, "12 + ½ €")]
        ),
    )
    predictions = collect_sorted_rows(predictions.select("doc_id", "lang_pred"))
    assert {(doc_id, lang) for doc_id, _, lang in ROWS} | {
        (-(2**63), "en"),
        (None, "en"),
    } <= set(predictions)
    assert [doc_id for doc_id, lang in predictions if lang == "und"] == [
        None,
        -9,
        -3,
        -2,
        -1,
    ]


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("und", 0.0)), ([(1, "same", "b"), (2, "same", "a")], ("a", 0.5))],
)
def test_handles_empty_training_set_and_tied_languages(spark, training, expected):
    predictions = identify_languages(
        documents(spark, [(1, "some")]), fit_language_model(documents(spark, training))
    )
    assert_rows_equal(predictions.select("lang_pred", "score"), [expected])
