"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from accesswatch.analyses.bots import host_scans
from accesswatch.analyses.networks import subnet_bursts
from accesswatch.monitors.rules import CLIENT_BURSTS, HOST_ERRORS, MONITORS
from accesswatch.operators.joins import null_safe_join
from accesswatch.plans.catalog import PLANS
from accesswatch.session import settings
from accesswatch.sources.events import parse_events, timed
from accesswatch.sources.tables import read_table, stored_events
from accesswatch.streaming.notifications import find_triggering_arrivals
from tests.support import (
    T0,
    assert_rows_equal,
    make_event,
    make_events_df,
    make_df,
    rows_moved,
)

PLANS_WITH_JOINS = [
    "archive_reconcile",
    "arrival_lag_profile",
    "burst_client_networks",
    "client_burst_episodes",
    "host_error_alerts_without_bursts",
    "host_error_incidents",
    "host_latency_percentiles",
    "hosts_failing_together",
    "sample_requests_per_host",
    "top_clients_per_host",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("monitor", MONITORS, ids=lambda monitor: monitor.name)
def test_monitor_prunes_columns_and_shuffles_once(spark, sample_dir, plan_of, monitor):
    plan = plan_of(monitor.evaluate(stored_events(spark, sample_dir)))
    assert set(re.findall(r"(\w+):string", plan.split("ReadSchema")[1])) == {
        *monitor.fields,
        "ts_text",
    }
    assert plan.count("Exchange") == 1 and "partial_" in plan and "Python" not in plan


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, plan_of):
    events = parse_events(
        read_table(spark, sample_dir, "log_messages"), HOST_ERRORS.fields
    )
    assert plan_of(HOST_ERRORS.evaluate(events)).count("from_json") == 1


def test_find_triggering_arrivals_uses_one_scan_and_one_shuffle(spark, plan_of):
    counts = [
        (None, None, 13),
        (None, 1, 10),
        (None, 2, 1),
        (None, 3, 2),
        ("10.0.0.1", 2, 10),
        ("10.0.0.2", None, 11),
    ]
    rows = [
        (client, 0, arrival, [count] + [0] * 19) for client, arrival, count in counts
    ]
    changes = make_df(
        spark,
        rows,
        "client_ip string, block bigint, arrival bigint, counts array<bigint>",
    )
    triggering_arrivals = find_triggering_arrivals(changes, CLIENT_BURSTS)
    operators = re.findall("Scan|Exchange|Sort|Join", plan_of(triggering_arrivals))
    assert_rows_equal(triggering_arrivals, [(None, 2), (None, 3)])
    assert operators == ["Sort", "Exchange", "Scan"]


@pytest.mark.parametrize("name", PLANS_WITH_JOINS)
def test_joins_do_not_require_broadcast_or_single_partition(
    spark, sample_dir, plan_of, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(PLANS[name](spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_join_with_own_aggregate_splits_skewed_partition(spark, plan_of):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, skew_conf):
        ids_df = spark.range(90_000, numPartitions=8)
        skewed_df = ids_df.selectExpr(
            "nullif(if(id % 3 = 0, 0, id), 1) AS key", "xxhash64(id) AS content"
        )
        joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("name", ["sample_requests_per_host", "top_clients_per_host"])
def test_window_group_limit_applies_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(PLANS[name](spark, sample_dir))
    )


def with_background_traffic(spark, events):
    """Return the given events plus 300,000 background events, each from a distinct subnet."""
    background_df = spark.range(300_000).selectExpr(
        "concat_ws('.', 20 + id div 65536, id div 256 % 256, id % 256, 1) AS client_ip",
        "'a.example' AS host",
        f"{T0} + id % 3600 AS event_sec",
    )
    return make_events_df(spark, events).unionByName(
        timed(background_df), allowMissingColumns=True
    )


def test_subnet_bursts_skips_counters_for_isolated_requests(spark):
    burst_events = [
        make_event(19 * (octet == 0), client_ip=f"10.1.7.{octet}")
        for octet in range(31)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), rows_moved(
        spark
    ) as metrics:
        assert_rows_equal(
            subnet_bursts(with_background_traffic(spark, burst_events)),
            [(T0, "10.1.7.0/24", 31, 31)],
        )
    assert metrics.task_bytes < 200 * 2**20


def test_host_scans_skips_counters_for_isolated_requests(spark):
    scan_events = [
        make_event(29 * (i == 0), host=f"h{i}", status=404) for i in range(11)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), rows_moved(
        spark
    ) as metrics:
        assert_rows_equal(
            host_scans(with_background_traffic(spark, scan_events)),
            [(T0, "10.0.0.1", 11, 11, 11)],
        )
    assert metrics.task_bytes < 250 * 2**20
