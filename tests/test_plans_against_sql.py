"""Check that plans without a SQL definition return rows for edge-case tables and none for empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from accesswatch.plans.catalog import PLANS
from accesswatch.plans.definitions import list_definitions

PLANS_WITH_SQL = [name for name in PLANS if name in list_definitions()]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test's plan. Plans run concurrently because each leaves most cores idle."""

    def run_plan(name, data_dir):
        return PLANS[name](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_plan, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_plan_without_sql_returns_rows_only_for_nonempty_input(results, tables, name):
    assert (results[name, tables].result().num_rows > 0) == (tables == "odd_dir")
