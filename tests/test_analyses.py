"""Test analyses that SQL can't express against brute force or injected faults, and cover numerical edge cases."""

import random
import statistics
from collections import Counter

import pytest

from accesswatch.analyses.bots import propagate_risk
from accesswatch.analyses.health import write_health_tables
from accesswatch.analyses.latency import (
    change_points,
    clipped_baseline,
    server_slowdowns,
)
from accesswatch.analyses.rate_limits import TokenBucket, refusals
from accesswatch.analyses.root_causes import root_causes
from accesswatch.plans.definitions import load_definition, inline_dependencies
from accesswatch.sources.tables import SCHEMAS, read_table, stored_events
from tests.support import (
    T0,
    assert_rows_equal,
    make_event,
    make_events_df,
    make_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize(
    ("bucket", "block"),
    [(TokenBucket(), 7), (TokenBucket(), 100), (TokenBucket(3, 7), 30)],
)
def test_rate_limit_rejections_match_sequential_replay(spark, bucket, block):
    rng = random.Random(5)
    request_counts = {"flood": 3_000, "at the limit": 300, "just over": 340, "": 60}
    requests = {
        client: sorted(rng.randrange(-300, 300) for _ in range(count))
        for client, count in request_counts.items()
    }
    requests["sudden"] = [0] * 11 + [1, 2, 500]
    expected = []
    for client, seconds in requests.items():
        scaled_tokens = bucket.requests * bucket.per_secs
        last_refill_sec = seconds[0]
        rejected_times = []
        for second in seconds:
            scaled_tokens = min(
                bucket.requests * bucket.per_secs,
                scaled_tokens + (second - last_refill_sec) * bucket.requests,
            )
            last_refill_sec = second
            if scaled_tokens >= bucket.per_secs:
                scaled_tokens -= bucket.per_secs
            else:
                rejected_times.append(T0 + second)
        if rejected_times:
            expected.append(
                (
                    client,
                    len(seconds),
                    len(rejected_times),
                    rejected_times[0],
                    rejected_times[-1],
                )
            )
    events = [
        make_event(second, client_ip=client)
        for client, seconds in requests.items()
        for second in seconds
    ]
    assert_rows_equal(
        refusals(
            make_events_df(spark, events + [make_event(0, client_ip=None)] * 20),
            bucket,
            block,
        ),
        expected,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_risk_propagation_matches_reference_implementation(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    client_errors_sql = f"SELECT client_ip, host FROM ({load_definition('stored_events')}) WHERE status BETWEEN 400 AND 499"
    weights = Counter(
        edge
        for edge in collect_sorted_rows(run_sql(data_dir, client_errors_sql))
        if None not in edge
    )
    abusive_clients = {
        client
        for (client,) in collect_sorted_rows(
            run_sql(data_dir, "SELECT client_ip FROM client_labels WHERE abusive")
        )
    }

    def compute_weighted_means(scores, side):
        weighted_sums = Counter()
        total_weights = Counter()
        for edge, weight in weights.items():
            weighted_sums[edge[side]] += weight * scores[edge[1 - side]]
            total_weights[edge[side]] += weight
        return {
            node: weighted_sums[node] / total for node, total in total_weights.items()
        }

    client_risk = {client: float(client in abusive_clients) for client, _ in weights}
    for _ in range(10):
        host_risk = compute_weighted_means(client_risk, 1)
        client_risk = {
            client: ((client in abusive_clients) + mean) / 2
            for client, mean in compute_weighted_means(host_risk, 0).items()
        }
    risk_df = propagate_risk(
        stored_events(spark, data_dir), read_table(spark, data_dir, "client_labels")
    )
    assert_rows_equal(
        risk_df,
        [
            (client, client in abusive_clients, score)
            for client, score in client_risk.items()
        ],
    )


def test_baseline_is_numerically_stable_with_extreme_outliers(spark):
    inliers = [1024.0 + step / 8_192 for step in range(4)] * 10
    latencies = {
        "outliers": [*inliers, 2.0**100, -(2.0**60)],
        "equal": [0.5] * 3,
        None: [2.0],
    }
    events = [
        make_event(0, host=host, request_time=value)
        for host, values in latencies.items()
        for value in values
    ]
    assert_rows_equal(
        clipped_baseline(make_events_df(spark, events)),
        [
            ("outliers", 42, 40, statistics.fmean(inliers), statistics.stdev(inliers)),
            ("equal", 3, 3, 0.5, 0.0),
            (None, 1, 1, 2.0, None),
        ],
    )


def test_detects_change_point_and_picks_earliest_split_for_flat_series(spark):
    events = [
        make_event(3_600 * hour, host="step", request_time=1.0 if hour < 9 else 4.0)
        for hour in range(20)
    ]
    events += [
        make_event(3_600 * hour, host=host)
        for host, hours in [("flat", 20), ("short", 11)]
        for hour in range(hours)
    ]
    assert_rows_equal(
        change_points(make_events_df(spark, events)),
        [
            ("step", 20, T0 + 9 * 3_600, 1.0, 4.0),
            ("flat", 20, T0 + 6 * 3_600, 0.25, 0.25),
        ],
    )


def test_peer_average_keeps_precision_for_server_with_extreme_latency(spark):
    events = [
        make_event(0, server="sick", request_time=2.0**100),
        make_event(0, server="well"),
        make_event(0, host="no peers"),
    ]
    slowdowns_df = server_slowdowns(make_events_df(spark, events))
    assert_rows_equal(
        slowdowns_df.select("server", "avg_expected_time"),
        [("sick", 0.25), ("well", 2.0**100)],
    )


def test_rollup_overwrites_only_days_present_in_input(spark, tmp_path):
    write_health_tables(
        make_events_df(spark, [make_event(0), make_event(86_400), make_event(90_000)]),
        str(tmp_path),
    )
    tables = write_health_tables(
        make_events_df(spark, [make_event(86_400)] * 5), str(tmp_path)
    )
    for table in tables.values():
        assert_rows_equal(
            table.read().select("period_start", "requests"), [(T0, 1), (T0 + 86_400, 5)]
        )


@pytest.mark.parametrize(
    "constant_errors", [0, 6], ids=["quiet fleet", "one host always fails"]
)
def test_injected_root_causes_rank_first_in_their_incidents(spark, constant_errors):
    rng = random.Random(2)

    def make_request(minute, **overrides):
        defaults = {
            "server": f"web-{rng.randrange(6)}",
            "host": f"h{rng.randrange(4)}.example",
            "country": rng.choice(["XA", "XB", "XC", None]),
            "client_ip": f"10.{rng.randrange(3)}.{rng.randrange(250)}.1",
        }
        return make_event(
            60 * minute + rng.randrange(20, 40), **{**defaults, **overrides}
        )

    events = [
        make_request(minute, request_time=0.2 + minute % 2 / 10)
        for minute in range(90)
        for _ in range(40)
    ]
    events += [
        make_request(minute, host="old.example", status=500)
        for minute in range(90)
        for _ in range(constant_errors)
    ]
    events += [
        make_request(minute, server="web-2", status=503)
        for minute in (20, 21)
        for _ in range(40)
    ]
    events += [
        make_request(40, client_ip=f"10.9.0.{bot}", status=403)
        for bot in range(6)
        for _ in range(20)
    ]
    events += [make_request(60, host="h1.example", request_time=9.0) for _ in range(20)]
    networks = [(f"10.{octet}.0.0/16", f"net-{octet}", None) for octet in (0, 1, 2, 9)]
    ranges_df = make_df(spark, networks, SCHEMAS["network_ranges"])

    top_causes = (
        root_causes(make_events_df(spark, events), ranges_df)
        .where("place = 1")
        .orderBy("incident_start")
        .collect()
    )

    if constant_errors:
        persistent_cause = top_causes.pop(0)
        assert (persistent_cause.value, persistent_cause.alert_minutes) == (
            "old.example",
            90,
        )
        assert persistent_cause.server_errors == 90 * constant_errors
    expected_causes = [
        ("server", "web-2"),
        ("network", "net-9"),
        ("host", "h1.example"),
    ]
    assert [(row.dimension, row.value) for row in top_causes] == expected_causes
    assert (top_causes[0].incident_start, top_causes[0].incident_end) == (
        T0 + 1_200,
        T0 + 1_320,
    )
    assert [row.server_errors for row in top_causes] == [80, 0, 0]
    assert top_causes[1].burst_requests == top_causes[1].client_errors == 120


def test_long_and_simultaneous_outages_are_each_one_incident(spark):
    outages = {
        "a.example": range(-20, 50),
        "b.example": range(-60, 90),
        "c.example": range(0),
    }
    events = [
        make_event(
            60 * minute + 15 * server_id,
            host=host,
            server=str(server_id),
            status=503 if minute in outage_minutes else 200,
        )
        for host, outage_minutes in outages.items()
        for minute in range(-60, 120)
        for server_id in range(4)
    ]
    null_dimension_events = [
        make_event(0, host=None, server=None, country=None, client_ip="-", status=500)
    ] * 3
    causes_df = root_causes(
        make_events_df(spark, events + null_dimension_events),
        make_df(spark, [], SCHEMAS["network_ranges"]),
        limit=1,
    )
    assert_rows_equal(
        causes_df.select("value", "incident_start", "incident_end", "server_errors"),
        [
            ("a.example", T0 - 1_200, T0 + 3_000, 280),
            ("b.example", T0 - 3_600, T0 + 5_400, 600),
            (None, T0, T0 + 60, 3),
        ],
    )


def test_incidents_cover_every_alert_minute_with_two_event_scans(spark, sample_dir):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    events_df = stored_events(spark, sample_dir)
    instrumented_df = events_df.mapInArrow(count_rows, events_df.schema)
    incidents = root_causes(
        instrumented_df, read_table(spark, sample_dir, "network_ranges"), limit=1
    ).toPandas()
    alert_minutes_sql = """-- uses: stored_events, client_burst_alerts, host_error_alerts, host_latency_spikes
        SELECT 'client', client_ip, floor(unnest([window_start, window_end - 1]) / 60) FROM client_burst_alerts
        UNION SELECT 'host', host, floor(unnest([window_start, window_end - 1]) / 60) FROM host_error_alerts
        UNION SELECT 'host', host, window_start / 60 FROM host_latency_spikes
        UNION SELECT 'host', host, minute_start / 60 FROM stored_events GROUP BY ALL
              HAVING count(*) FILTER (status BETWEEN 500 AND 599) > greatest(2, count(*) / 5)"""
    assert (
        incidents.alert_minutes.sum()
        == run_sql(sample_dir, inline_dependencies(alert_minutes_sql)).num_rows
    )
    assert rows_scanned.value == 2 * events_df.count()
