"""Tests for front coding, loser tree merging and substring deduplication against brute-force references."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accesswatch.llm import repeats, sorted_runs
from accesswatch.llm.anchors import Anchoring
from accesswatch.llm.plans import repeated_passages
from accesswatch.llm.repeats import remove_repeats
from accesswatch.llm.sorted_runs import (
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    split_words,
    stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal

STRINGS = st.lists(st.sampled_from([b"a", b"\xff", b"\0", b"a" * 40]), max_size=5).map(
    b"".join
)


def reference_remove_repeats(rows, window_size):
    """Yield (document ID, byte count, removed byte count, removed span count, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_by_doc for window_hash in hashes
    )
    for (doc_id, _), text, hashes in zip(rows, texts, hashes_by_doc):
        removed_mask = np.zeros(len(text), int)
        for start in (
            start
            for start, window_hash in enumerate(hashes)
            if hash_counts[window_hash] > 1
        ):
            removed_mask[start : start + window_size] = 1
        num_spans = int((np.diff(removed_mask, prepend=0) == 1).sum())
        yield doc_id, len(text), int(removed_mask.sum()), num_spans, np.frombuffer(
            text, np.uint8
        )[removed_mask == 0].tobytes()


def repeated_word_counts(rows, ngram_size):
    """For each row, yield the number of words covered by n-grams that occur more than once in the corpus."""
    tokenized_docs = [tuple(split_words(text)) for _, text in rows]
    ngrams_by_doc = [
        [
            words[start : start + ngram_size]
            for start in range(len(words) - ngram_size + 1)
        ]
        for words in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for ngrams in ngrams_by_doc:
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        yield len(
            {
                position
                for start in starts
                for position in range(start, start + ngram_size)
            }
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(STRINGS, st.binary(max_size=3))), min_size=1, max_size=9
    )
)
def test_merge_returns_sorted_entries_with_common_prefix_lengths(runs):
    merged = list(merge_runs([decode_run(encode_run(sorted(run))) for run in runs]))
    strings = sorted(string for run in runs for string, _ in run)
    assert [entry[:2] for entry in merged] == [
        (b, len(os.path.commonprefix([a, b]))) for a, b in zip([b"", *strings], strings)
    ]
    assert Counter((string, payload) for string, _, payload in merged) == Counter(
        item for run in runs for item in run
    )


def test_merge_scans_shared_prefix_once_per_run(monkeypatch):
    def common_prefix_spy(first, second, known_length):
        matched_lengths.append(
            common_prefix(first, second, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    matched_lengths = []
    runs = [
        encode_run(
            [(b"x" * 1_000 + bytes([suffix]), b"") for suffix in range(start, 256, 8)]
        )
        for start in range(8)
    ]
    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs([decode_run(run) for run in runs]))) == 256
    assert sum(matched_lengths) == 7 * 1_000


@pytest.mark.parametrize(
    ("length", "crowd"), [(8, 1), (30, 1), (30, 10**6), (100, 3), (400, 2)]
)
def test_substring_deduplication_matches_reference_regardless_of_hot_key_splitting(
    spark, monkeypatch, length, crowd
):
    rng = random.Random(length)
    fragments = [
        make_prose(seed, rng.randint(1, length // 4)) for seed in range(12)
    ] + ["a" * (length // 2), "é€" * 9]

    def mutate(fragment):
        return fragment[
            rng.choice([0, 0, rng.randrange(len(fragment))]) :
        ] + rng.choice(["", "", str(rng.randrange(99))])

    rows = [
        (doc_id, "".join(map(mutate, rng.choices(fragments, k=rng.randrange(12)))))
        for doc_id in range(300)
    ]
    monkeypatch.setattr(repeats, "SORT_BUFFER_BYTES", 200 * length)
    result = remove_repeats(documents(spark, rows), length, crowd, sample_one_in=1)
    assert_rows_equal(
        result.selectExpr("doc_id", "n_bytes", "n_removed", "size(removed)", "kept"),
        reference_remove_repeats(rows, length),
    )


def test_repeated_passages_match_reference_at_length_threshold_and_on_edge_cases(
    spark, sample_dir, tmp_path
):
    passage = make_prose("passage", 200)
    other = make_prose("other", 200)
    edge_cases = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{other[:399]}>",
        f"[{other[:399]}]",
        "z" * 400,
        "y" * 401,
    ]
    edge_cases += [passage[400:600], passage[600:800], passage[400:800], "ab" * 100_000]
    rows = [
        *stored_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(edge_cases, 10**6),
    ]
    expected = [
        (*row[:-1], sha256(row[-1]).hexdigest(), num_repeated_words)
        for row, num_repeated_words in zip(
            reference_remove_repeats(rows, 400), repeated_word_counts(rows, 51)
        )
    ]
    assert_rows_equal(
        repeated_passages(spark, write_corpus(tmp_path, documents=rows)), expected
    )


def test_passage_over_fifty_words_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    long = make_prose("long", 51)
    short = make_prose("short", 50)
    texts = [
        f"a {long} b",
        f"c d {long}",
        long.replace(" ", "\n"),
        f"e {short} f",
        f"g {short} h",
        make_prose("own", 200),
    ]
    assert len(long) < 400
    result = repeated_passages(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    expected = [(0, 0, 51), (1, 0, 51), (2, 0, 51), (3, 0, 0), (4, 0, 0), (5, 0, 0)]
    assert_rows_equal(
        result.select("doc_id", "n_removed", "n_repeated_words"), expected
    )


def test_repeated_word_spans_respect_word_and_document_boundaries(spark):
    letters = "a b c d e f g h"
    digits = "1 2 3 4 5 6 7 8 9"
    spans_by_text = {
        f"{letters} x {digits}": [(0, 8), (9, 18)],
        f" \t{digits}\r\n{letters.replace(' ', '   ')}\n": [(0, 17)],
        f"x{letters} {letters}x": [],
        "p q r s": [],
        "t u v w": [],
        "p q r s t u v w": [],
        "y " * 8: [],
        "z " * 9: [(0, 9)],
        None: [],
    }
    result = remove_repeats(
        documents(spark, list(enumerate(spans_by_text)), clashing=True), words=8
    )
    assert dict(result.select("text", "repeated_words").collect()) == spans_by_text


@pytest.mark.parametrize(("words", "crowd"), [(8, 1), (51, 1), (51, 10**6)])
def test_repeated_word_counts_match_reference_regardless_of_hot_key_splitting(
    spark, monkeypatch, words, crowd
):
    rng = random.Random(words)
    fragments = [make_prose(seed, rng.randint(1, words)) for seed in range(12)] + [
        "a " * (words // 2),
        "é € " * 2,
    ]

    def mutate(fragment):
        return fragment[
            rng.choice([0, 0, rng.randrange(len(fragment))]) :
        ] + rng.choice([" ", "\n", str(rng.randrange(99))])

    rows = [
        (doc_id, "".join(map(mutate, rng.choices(fragments, k=rng.randrange(12)))))
        for doc_id in range(300)
    ]
    monkeypatch.setattr(repeats, "SORT_BUFFER_BYTES", 1_600 * words)
    result = remove_repeats(
        documents(spark, rows), crowd=crowd, sample_one_in=1, words=words
    )
    assert_rows_equal(
        result.select("doc_id", "n_repeated_words"),
        enumerate(repeated_word_counts(rows, words)),
    )


def test_removes_passage_shared_by_all_documents_and_preserves_other_columns(spark):
    passage = f"\n{make_prose('footer', 120)}\n"
    rows = [
        (
            doc_id,
            f"{make_prose(doc_id, 90)}{doc_id:04}{passage}{doc_id:04}{make_prose(-doc_id - 0.5, 90)}",
        )
        for doc_id in range(600)
    ]
    result = remove_repeats(
        documents(spark, rows, clashing=True), crowd=16, sample_one_in=4
    )
    expected = [
        (row[0], row[-1], "mine", "mine") for row in reference_remove_repeats(rows, 400)
    ]
    assert_rows_equal(result.select("doc_id", "kept", "owner", "spans"), expected)


def test_anchoring_rejects_window_below_minimum_size():
    with pytest.raises(ValueError, match="at least 8"):
        Anchoring(7)
