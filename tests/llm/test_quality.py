"""Tests for the quality classifier on held-out labels and the quality rules against a pure-Python reference."""

import re
from collections import Counter
from itertools import combinations, pairwise
from math import log
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from accesswatch.llm.plans import quality_scores, quality_verdicts
from accesswatch.llm.quality_classifier import (
    FactorisationMachine,
    fit_quality_model,
    quality_score,
)
from accesswatch.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    make_low_quality_text,
    make_prose,
    split_words,
    stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

ROWS = [
    (doc_id, make_prose(doc_id) if doc_id % 5 else make_low_quality_text(doc_id))
    for doc_id in range(300)
]
LABELS = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


def test_margin_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.5, rng.normal(size=(9, 4)))
    feature_ids = np.array([7, 0, 3, 8])
    values = rng.normal(size=4)
    terms = model.parameters[feature_ids] * values[:, None]
    expected = (
        0.5
        + terms[:, 0].sum()
        + sum(first[1:] @ second[1:] for first, second in combinations(terms, 2))
    )
    assert model.margins(feature_ids, values, np.array([0, 0, 4])) == pytest.approx(
        [0.5, expected]
    )


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    docs = documents(
        spark,
        [
            (doc_id, ("left", "tide")[doc_id % 2], "ab"[doc_id // 2 % 2])
            for doc_id in range(128)
        ],
    )
    labels = make_df(
        spark,
        [(doc_id, int(doc_id % 4 in (0, 3))) for doc_id in range(128)],
        SCHEMAS["labels"],
    )
    score = quality_score(
        fit_quality_model(docs, labels, [col("lang")]), col("text"), [col("lang")]
    )
    assert_rows_equal(
        docs.select("doc_id", F.round(score).cast("int")), collect_sorted_rows(labels)
    )


def test_predicts_labels_of_held_out_sample_documents(spark, sample_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.7)
        for doc_id, row in scores.items()
    )
    for true_label in (0, 1):
        doc_ids = (
            doc_id
            for doc_id, label in stored_rows(sample_dir, "labels", "doc_id", "quality")
            if label == true_label
        )
        assert (
            np.mean(
                [
                    scores[doc_id].predicted == true_label
                    for doc_id in doc_ids
                    if is_held_out(doc_id)
                ]
            )
            >= 0.95
        )


def test_scores_edge_cases_and_ignores_held_out_labels_and_other_columns(
    spark, tmp_path_factory
):
    def score_corpus(rows, labels):
        edge_case_labels = [(None, 0), (1, None), (-5, 1), (-5, 1), (10**9, 0)]
        return quality_scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("corpus"),
                documents=rows,
                labels=labels + edge_case_labels,
            ),
        )

    baseline = collect_sorted_rows(score_corpus(ROWS + EDGE_CASE_ROWS, LABELS))
    assert len(baseline) == len(ROWS + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, _, score, _ in baseline
    )
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in LABELS
    ]
    assert_rows_equal(
        score_corpus(
            [(*row, "xx", str(row[0])) for row in reversed(ROWS + EDGE_CASE_ROWS)],
            flipped_labels,
        ),
        baseline,
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 1)]], ids=["no labels", "only good ones"]
)
def test_accepts_all_documents_when_trained_without_negative_labels(
    spark, tmp_path, labels
):
    scores = quality_scores(
        spark, write_corpus(tmp_path, documents=ROWS, labels=labels)
    )
    assert_rows_equal(scores.select("predicted").distinct(), [(1,)])


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_statistics_match_reference_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    nine_words = "a b c d e f g h i"
    edge_cases = [
        "a\n\n \n \na\na\r\nA\na",
        make_prose(0, 19),
        make_prose(0, 20),
        "x " * 8,
        "x " * 9,
        nine_words,
        nine_words,
    ]
    edge_cases += [
        f"{nine_words} {make_prose(1, filler_length)} {nine_words}"
        for filler_length in (41, 42)
    ]
    rows = [
        *stored_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(edge_cases, 10**6),
    ]
    result = quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    assert_rows_equal(
        result,
        [
            (doc_id, *(stats := reference_statistics(text)), not stats[-1], 0.0)
            for doc_id, text in rows
        ],
    )


def test_log_ratio_matches_mean_per_ngram_ratio_of_smoothed_multinomials(spark):
    def extract_ngrams(text):
        return [
            *split_words(text),
            *pairwise(split_words(text)),
            *re.findall("[!.]+", text or ""),
        ]

    rows = [(1, "a b a."), (2, "b c."), (None, "c!! c c!!"), (3, None)]
    target_counts = Counter(extract_ngrams("a b a."))
    raw_counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    log_ratios = {
        ngram: log(
            (target_counts[ngram] + 1)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 1)
        )
        for ngram in raw_counts
    }
    docs = documents(spark, rows, clashing=True)
    model = fit_log_ratios(
        docs, make_df(spark, [(1,), (1,), (None,)], "doc_id long"), smoothing=1
    )
    expected = [
        (
            doc_id,
            np.mean([log_ratios[ngram] for ngram in extract_ngrams(text)] or [0.0]),
            "mine",
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        apply_quality_rules(docs, model).select("doc_id", "log_ratio", "fields"),
        expected,
    )


def test_log_ratio_rejects_low_quality_text_missed_by_heuristics_and_keeps_unlabelled_prose(
    spark, tmp_path
):
    result = quality_verdicts(
        spark, write_corpus(tmp_path, documents=ROWS, labels=LABELS[:150])
    )
    assert_rows_equal(result.select("doc_id", col("kept").cast("int")), LABELS)
