"""Check that plans that write output can be rerun in the same directory, including after a partial failure."""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from accesswatch.plans import learning
from accesswatch.plans.catalog import PLANS
from accesswatch.storage.files import OwnLocation
from tests.support import assert_rows_equal, collect_sorted_rows

PLANS_WITH_OUT_DIR = [
    name
    for name, plan in PLANS.items()
    if "out_dir" in inspect.signature(plan).parameters
]


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir, tmp_path_factory):
    """Run each selected plan twice, several plans at a time, and yield the futures keyed by plan name."""

    def run_twice(name, out_dir):
        return [
            PLANS[name](spark.newSession(), odd_dir, str(out_dir)).toArrow()
            for _ in range(2)
        ]

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    names = dict.fromkeys(case["name"] for case in cases)
    yield {
        name: pool.submit(run_twice, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_OUT_DIR)
def test_plan_is_idempotent(runs, name):
    first, second = runs[name].result()
    if name == "archive_retention":
        assert (
            max(first["removed"].to_pylist()) > 0 == max(second["removed"].to_pylist())
        )
        first = first.drop_columns("removed")
        second = second.drop_columns("removed")
    assert_rows_equal(second, collect_sorted_rows(first))


@pytest.mark.parametrize(
    ("name", "commits"),
    [
        ("archive_retention", 1),
        ("merge_new_messages_into_metrics", 3),
        ("encode_result_messages", 0),
        ("expected_latency_model", 1),
        ("abusive_client_classifier", 0),
        ("live_archive_inspection", 2),
    ],
)
def test_rerun_recovers_from_partial_failure(
    spark, odd_dir, tmp_path, runs, name, commits
):
    original_publish = OwnLocation.publish_as
    allowed_commits = iter(range(commits))

    def publish_or_fail(source, target):
        if str(tmp_path) in target.path and next(allowed_commits, None) is None:
            raise OSError("storage went away")
        return original_publish(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OwnLocation, "publish_as", publish_or_fail)
        PLANS[name](spark, odd_dir, str(tmp_path))
    assert_rows_equal(
        PLANS[name](spark, odd_dir, str(tmp_path)),
        collect_sorted_rows(runs[name].result()[0]),
    )


def test_rerun_without_training_data_does_not_reuse_stale_model(
    spark, sample_dir, tmp_path
):
    learning.abusive_client_classifier(spark, sample_dir, str(tmp_path))
    scores = learning.abusive_client_classifier(
        spark, sample_dir, str(tmp_path), cutoff="2000-01-01T00:00:00Z"
    )
    assert_rows_equal(scores.select("score").distinct(), [(0.5,)])
    assert (
        json.loads((tmp_path / "edition=2" / learning.QUALITY_FILE).read_text())["auc"]
        == 0.5
    )
