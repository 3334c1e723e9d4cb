"""Tests for PII detection against reference regexes and on held-out sentences. All values are synthetic."""

import operator
import random
import re
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col

from accesswatch.llm.arrays import prefix_scan
from accesswatch.llm.boosting import fit_trees, platt_scaling, sigmoid
from accesswatch.llm.pii import fit_pii_model, pii_spans, redact_spans
from accesswatch.llm.pii_examples import generate_synthetic_examples
from accesswatch.llm.plans import personal_data
from tests.llm.corpus import EDGE_CASE_ROWS, documents, stored_rows, write_corpus
from tests.support import assert_rows_equal, make_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


@pytest.fixture(scope="module")
def redact(spark, model):
    redacted = redact_spans(col("text"), pii_spans(model, col("text")))
    return lambda texts: [
        row[0]
        for row in documents(spark, enumerate(texts), clashing=True)
        .select(redacted)
        .collect()
    ]


def test_rule_based_spans_match_reference_and_are_always_retained(
    spark, sample_dir, tmp_path, capsys
):
    rng = random.Random(0)
    fragments = [*"@.-+ ()_a\né\U0001f600", "1", "0" * 12, "255", "256", "1.2", "x@y.z"]
    fragments += ["4111 1111 1111 1111", "+1 555 010 0199"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_500)
    ]
    fuzz_texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    rows = [
        *stored_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(fuzz_texts, 10**6),
    ]
    expected_spans = [
        [":".join(map(str, span)) for span in reference_pii_spans(text)]
        for _, text in rows
    ]
    plan = personal_data(spark, write_corpus(tmp_path, documents=rows))
    result = plan.toArrow()
    counts = [
        [sum(span.startswith(pii_type) for span in spans) for pii_type in PATTERNS]
        for spans in expected_spans
    ]
    digests = [sha256(",".join(spans).encode()).hexdigest() for spans in expected_spans]
    assert_rows_equal(
        result.drop_columns("spans"),
        [
            (row[0], *doc_counts, digest)
            for row, doc_counts, digest in zip(rows, counts, digests)
        ],
    )
    spans_by_id = dict(zip(result["doc_id"].to_pylist(), result["spans"].to_pylist()))
    assert all(
        set(spans) <= set(spans_by_id[row[0]].split(","))
        for row, spans in zip(rows, expected_spans)
    )
    plan.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_model_detects_pii_missed_by_regexes(redact):
    expected = {
        "\U0001f600 ring (202) 555-0143 tonight": "\U0001f600 ring [PHONE] tonight",
        "My mobile is 2025550143.": "My mobile is [PHONE].",
        "ask kim [at] example [dot] org first": "ask [EMAIL] first",
        "seen from 2001:db8::ff00:42 twice": "seen from [IP] twice",
        "mistyped 4111 1111 1111 1112 there": "mistyped [CARD] there",
        "both +1 (202) 555-0143 4111111111111111 here": "both [PHONE] [CARD] here",
        "\ufeffkim@example.org\ufeff and 192.0.2.1@example.org": "\ufeff[EMAIL]\ufeff and [EMAIL]",
    }
    assert redact(expected) == list(expected.values())


def test_pii_lookalikes_and_null_or_empty_texts_are_unchanged(redact):
    texts = [
        "Your order 2025550143 has shipped",
        "tracking number 4111111111111112",
        "on 2024-03-17 at 12:30:45",
    ]
    texts += [
        "ISBN 978-3-16-148410-0",
        "from 1990-2005",
        "ask @kim",
        "pi is 3.1415926535",
        None,
        "",
    ]
    assert redact(texts) == texts


def test_long_tokens_and_many_spans_do_not_overflow_or_hang(redact):
    long_texts = ["a" * 300_000 + " @", "7" * 100_000, "@" + "a." * 100_000]
    assert redact([*long_texts, "kim@example.org é " * 5_000]) == [
        *long_texts,
        "[EMAIL] é " * 5_000,
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out = generate_synthetic_examples(spark, 5_000).offset(4_000)
    rows = held_out.select(
        "truth", pii_spans(model, col("text")).alias("found")
    ).collect()
    is_true_positive = [
        span[:3] in map(tuple, row.truth)
        for row in rows
        for span in row.found
        if not span.certain
    ]
    is_detected = [
        any(span.start <= start and end <= span.end for span in row.found)
        for row in rows
        for _, start, end in row.truth
    ]
    assert np.mean(is_true_positive) >= 0.95 and np.mean(is_detected) >= 0.9


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 1) != (features[:, 2] > 3)
    trees = fit_trees(features, labels, count=15, depth=3)
    assert ((trees.margins(features) > 0) == labels).all()
    scored = make_df(
        spark, enumerate(features.tolist()), "id int, x array<int>"
    ).select("id", trees.margin(col("x")))
    assert_rows_equal(scored, enumerate(trees.margins(features).tolist()))


def test_platt_scaling_recovers_known_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    assert platt_scaling(
        margins, rng.random(20_000) < sigmoid(margins / 2 - 1)
    ) == pytest.approx((0.5, -1), abs=0.05)


def test_prefix_scan_computes_cumulative_sums_across_array_lengths(spark):
    arrays = [list(range(1, size + 1)) for size in range(40)]
    sums = make_df(spark, [(values,) for values in arrays], "own array<long>").select(
        prefix_scan(col("own"), operator.add)
    )
    assert_rows_equal(
        sums, [(list(accumulate(values, initial=0)),) for values in arrays]
    )


def test_fit_rejects_training_data_without_candidates(spark):
    with pytest.raises(ValueError, match="nothing"):
        fit_pii_model(generate_synthetic_examples(spark, 0))
