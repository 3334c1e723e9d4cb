"""Tests for source mixing: targets against iterative rebalancing, and sampling against budgets and weights."""

import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from accesswatch.llm import mixing
from accesswatch.llm.mixing import mix_sources, repeat_copies
from accesswatch.llm.plans import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split_words,
    stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def reference_rebalance(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= over_cap


@pytest.fixture(scope="module")
def numbered(spark):
    return spark.range(6_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'small', 'big') AS source", "id % 7 AS words"
    )


def test_targets_are_rebalanced_and_met_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    small_source_rows = [
        (10**6, "a b", None, "\U0001f600"),
        (10**6 + 1, "a " * 900, None, "\uffff"),
        (10**6 + 2, "", None, ""),
    ]
    rows = [
        *stored_rows(sample_dir, "documents", "doc_id", "text", "lang", "source"),
        *small_source_rows,
    ]
    rows += [(*row, None, None) for row in EDGE_CASE_ROWS]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    mix = source_mix(spark, write_corpus(tmp_path, documents=rows)).toArrow()
    targets = reference_rebalance(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, _, source in rows
    ]
    assert_rows_equal(mix.select(["doc_id", "size", "source_size", "target"]), expected)
    for _, group in mix.to_pandas().groupby("source", dropna=False):
        assert (
            abs(group.taken.sum() - group.target.max())
            <= group["size"].max() / 2 + 1e-6
        )
        assert group.copies.max() <= min(3, group.copies.min() + 1)


def test_banded_selection_matches_full_sort_per_source(numbered, monkeypatch):
    def collect_mix(docs):
        return collect_sorted_rows(
            mix_sources(docs, [1], col("words"), lit(1), share=0.9)
        )

    banded_rows = collect_mix(numbered)
    monkeypatch.setattr(mixing, "_BANDS_PER_OCTAVE", 0)
    assert banded_rows == collect_mix(numbered.repartition(3))


def test_fractional_epoch_sampling_is_weighted_by_quality(numbered, capsys):
    quality = when(col("doc_id") % 2 == 0, 3.0).when(col("doc_id") % 4 == 1, 1.0)
    mix = mix_sources(numbered, {"big": 1}, lit(1), quality, share=0.25)
    sample_rates = dict(
        mix.where("source = 'big'").groupBy(quality).agg(avg("copies")).collect()
    )
    assert (
        1 - sample_rates[3.0] == pytest.approx((1 - sample_rates[1.0]) ** 3, abs=0.06)
        and sample_rates[None] == 0
    )
    assert_rows_equal(
        mix.groupBy("source").agg(F.sum("copies")), [("big", 1_500), ("small", 0)]
    )
    mix.explain()
    assert not re.search("Python|Arrow|Cartesian", capsys.readouterr().out)


def test_respects_max_epochs_and_preserves_other_columns(spark):
    docs = documents(
        spark,
        [(1, "x", None, "a", 4), (2, "y", None, None, 6), (3, "z", None, "b", None)],
        clashing=True,
    )
    mix = repeat_copies(
        mix_sources(docs, [1], col("n_chars"), lit(float("nan")), share=9, max_epochs=2)
    )
    assert_rows_equal(
        mix.select("doc_id", "epoch", "size", "plan"),
        [(i, epoch, 2 * i + 2, "mine") for i in (1, 2) for epoch in (1, 2)],
    )
