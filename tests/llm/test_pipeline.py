"""End-to-end pipeline tests with injected defects, plus empty and edge-case inputs for the plans and stages."""

import pytest

import corpus_pipeline
from accesswatch.llm import plans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_low_quality_text,
    make_prose,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_sorted_rows

PLANS = [
    plans.simhash_groups,
    plans.quality_scores,
    plans.personal_data,
    plans.document_languages,
    plans.repeated_passages,
    plans.quality_verdicts,
    plans.source_mix,
    plans.leaked_secrets,
    plans.benchmark_overlap,
    corpus_pipeline.run,
]
CLEAN_DOCS = {doc_id: make_prose(doc_id, 80) for doc_id in range(100)}
LOW_QUALITY_DOCS = {
    doc_id: make_low_quality_text(doc_id, 80) for doc_id in range(100, 140)
}
BENCHMARK_QUESTION = make_prose("question", 20)
# The password is a fake test value.
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: CLEAN_DOCS[1].capitalize(),
    202: f"{make_prose(202)} {BENCHMARK_QUESTION}",
    203: f"{make_prose(203, 200)} pwd=n0tReal77",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=labels,
        benchmark=[(1, BENCHMARK_QUESTION)],
    )


def test_each_stage_removes_only_expected_documents(spark, corpus_dir, tmp_path):
    docs = plans.read_corpus_table(spark, corpus_dir, "documents")
    snapshots = [CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        snapshots.append(dict(collect_sorted_rows(docs.select("doc_id", "text"))))
        assert docs.filter("n_chars != length(text)").isEmpty()
    removed_ids = [
        before.keys() - after.keys()
        for before, after in zip(snapshots, snapshots[1:-1])
    ]
    assert removed_ids == [set(LOW_QUALITY_DOCS), {200, 201}, {202}, set()]
    assert snapshots[4] == CLEAN_DOCS | {
        203: INJECTED_DOCS[203].replace("n0tReal77", "[SECRET]")
    }
    word_counts = dict(docs.groupBy("source").sum("size").collect())
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.06)
    corpus_pipeline.main([corpus_dir, str(tmp_path / "mix")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "mix")), collect_sorted_rows(docs)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, corpus_dir, name, stage
):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    result = stage(spark, docs, corpus_dir).toArrow()
    assert result.column_names[: len(docs.columns)] == docs.columns and set(
        result["key"].to_pylist()
    ) == {"mine"}
    assert result["text"].to_pylist().count(make_prose("repeated", 150)) == (
        1 if name == "simhash_near_dedup" else 2
    )
    assert EDGE_CASE_ROWS[-1][1] in result["text"].to_pylist()


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_empty_corpus_returns_no_rows(spark, tmp_path, plan):
    assert plan(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("plan", PLANS[:-1], ids=lambda plan: plan.__name__)
def test_all_null_row_returns_one_row(spark, tmp_path, plan):
    null_tables = {
        name: [(None, None)] for name in ("documents", "labels", "benchmark")
    }
    assert len(plan(spark, write_corpus(tmp_path, **null_tables)).collect()) == 1
