"""Small hand-computed test cases covering plan thresholds, ties and null keys. All log data is synthetic."""

import pytest
from pyspark.sql.functions import col

from accesswatch.plans.catalog import PLANS
from tests.support import (
    T0,
    assert_rows_equal,
    make_event,
    make_log_line,
    message,
    to_utc_datetime,
    write_tables,
)

DAY = 86_400


@pytest.fixture
def plan(spark, tmp_path):
    """Return a function that runs a plan over the given events and other tables."""

    def make_record(record_id, fields):
        string_fields = {
            name: None if value is None else str(value)
            for name, value in fields.items()
        }
        return {
            **string_fields,
            "record_id": record_id,
            "ts_text": string_fields["event_sec"],
        }

    def run_plan(name, events=(), **tables):
        records = [make_record(*indexed_event) for indexed_event in enumerate(events)]
        return PLANS[name](
            spark, write_tables(tmp_path, access_records=records, **tables)
        )

    return run_plan


def make_document(offset, payload, partition=0):
    return {**message(offset, None, partition=partition), "payload": payload}


def test_blocklist_doubles_ban_for_repeat_within_a_day_and_excludes_trusted_clients(
    plan,
):
    events = [make_event(second) for second in (0, DAY, 2 * DAY + 1) for _ in range(11)]
    events += [make_event(619), make_event(300, status=404), make_event(620)]
    events += [
        make_event(0, client_ip=client)
        for client in ("10.9.0.1", None)
        for _ in range(11)
    ]
    bans_df = plan(
        "client_blocklist", events, network_ranges=[("10.9.0.0/16", "partner", True)]
    )
    assert_rows_equal(
        bans_df,
        [
            ("10.0.0.1", T0 + 1, T0 + 620, 1, 2, 1),
            ("10.0.0.1", T0 + DAY + 1, T0 + DAY + 1_220, 1, 0, 0),
            ("10.0.0.1", T0 + 2 * DAY + 2, T0 + 2 * DAY + 621, 1, 0, 0),
        ],
    )


def test_endpoint_averages_ignore_missing_values(plan):
    lines = [
        make_log_line(
            0, path="/a/1", status=399, request_time=1, bytes_sent=100, cached="true"
        ),
        make_log_line(
            0, path="/a/2?x", status=400, request_time=2, bytes_sent="-", cached="false"
        ),
        make_log_line(0, path="/a/3", status=599, request_time="-", bytes_sent=300),
        make_log_line(0, path="/a/4", status=600, host=None),
        make_log_line(0),
    ]
    archive = [
        make_document(offset, line.decode()) for offset, line in enumerate(lines)
    ]
    assert_rows_equal(
        plan("archive_endpoint_report", archived_messages=archive),
        [
            ("a.example", "/a/{id}", 3, 2, 1.5, 200.0, 0.5),
            (None, "/a/{id}", 1, 0, 0.25, None, None),
        ],
    )


def test_reconciliation_distinguishes_missed_from_pending_by_last_archived_offset(plan):
    archive = [
        make_document(0, "gone"),
        make_document(1, None),
        make_document(2, "same"),
        make_document(4, "cut"),
    ]
    messages = [
        message(1, None),
        *[message(2, b"same")] * 2,
        message(3, b"a"),
        message(4, b"cut off"),
        message(5, b"b"),
    ]
    messages += [message(6, b"c"), message(0, b"d", partition=1)]
    report_df = plan(
        "archive_reconcile", archived_messages=archive, log_messages=messages
    )
    assert_rows_equal(
        report_df, [("access", 0, 2, 1, 1, 2, 1), ("access", 1, 0, 0, 0, 1, 0)]
    )


def test_gap_audit_reports_offsets_missing_from_both_topic_and_archive(plan):
    messages = [
        message(6, None),
        message(6, None),
        message(8, None),
        message(70_000, None),
        message(7, None, partition=1),
    ]
    gaps_df = plan(
        "offset_gap_audit",
        archived_messages=[make_document(5, None), make_document(8, None)],
        log_messages=messages,
    )
    assert_rows_equal(
        gaps_df, [("access", 0, 7, 7, 1), ("access", 0, 9, 69_999, 69_991)]
    )


def test_sweep_counts_only_windows_strictly_above_each_threshold(plan):
    sweep_df = plan(
        "alert_threshold_sweep",
        [make_event(0, status=404)] * 10 + [make_event(0, client_ip=None)] * 11,
    )
    assert sweep_df.count() == 14
    assert_rows_equal(
        sweep_df.filter("alert_windows + alerted_keys > 0"),
        [
            ("client_burst_alerts", 5, 40, 2),
            ("client_burst_alerts", 10, 20, 1),
            ("host_error_alerts", 5, 30, 1),
        ],
    )


def test_network_match_prefers_longest_prefix_then_trusted_then_name(plan):
    ranges = [
        ("10.0.0.0/8", "wide", True),
        ("10.1.9.9/16", "b", None),
        ("10.1.0.0/16", "a", False),
    ]
    ranges += [
        ("10.1.0.0/16", None, False),
        ("10.2.0.0/16", "a", False),
        ("10.2.0.0/16", "z", True),
    ]
    events = [
        make_event(0, client_ip=client)
        for client in ("10.1.0.1", "10.2.0.1", "10.01.0.1", None)
        for _ in range(11)
    ]
    assert_rows_equal(
        plan(
            "burst_client_networks",
            events + [make_event(0)] * 10,
            network_ranges=ranges,
        ),
        [
            ("10.1.0.1", 20, 11, 16, "a", False),
            ("10.2.0.1", 20, 11, 16, "z", True),
            ("10.01.0.1", 20, 11, None, None, False),
        ],
    )


def test_subnet_alert_requires_over_thirty_requests_from_non_bursting_clients(plan):
    events = [
        make_event(0, client_ip=f"10.1.7.{octet}")
        for octet in (1, 2, 3)
        for _ in range(10)
    ]
    events += [make_event(0, client_ip="10.1.7.9")] * 11 + [
        make_event(19, client_ip="10.1.7.4"),
        make_event(0, client_ip="10.1.8.1"),
    ]
    assert_rows_equal(plan("subnet_burst_alerts", events), [(T0, "10.1.7.0/24", 31, 4)])


def test_scan_alert_requires_eleven_distinct_hosts_within_thirty_seconds(plan):
    events = [
        make_event(0, host=f"h{index}", client_ip=client)
        for index in range(10)
        for client in ("in", "out", None)
    ]
    events += [
        make_event(29, host="H0", client_ip=client, status=499)
        for client in ("in", "in", None)
    ]
    events += [
        make_event(30, host="H0", client_ip="out"),
        make_event(0, host=None, client_ip="out"),
    ]
    assert_rows_equal(plan("host_scan_alerts", events), [(T0, "in", 11, 12, 2)])


def test_periodic_client_requires_twenty_gaps_with_eighty_percent_regular(plan):
    gaps_by_client = {
        "just": [5] * 14 + [4, 6] + [7] * 4,
        "irregular": [5] * 15 + [7] * 5,
        "too few": [5] * 19,
        "too fast": [4] * 20,
        "lower median": [8] * 10 + [9] * 10,
    }
    events = [
        make_event(sum(gaps[:i]), client_ip=client)
        for client, gaps in gaps_by_client.items()
        for i in range(len(gaps) + 1)
    ]
    periodic_df = plan("periodic_clients", events * 2).drop("host")
    assert_rows_equal(periodic_df, [("just", 20, 5, 16), ("lower median", 20, 8, 20)])


def test_adjacent_burst_windows_merge_into_one_episode(plan):
    events = [
        make_event(second, client_ip=None) for second in (0, 39, 79) for _ in range(11)
    ]
    assert_rows_equal(
        plan("client_burst_episodes", [*events, make_event(99, client_ip=None)]),
        [
            (None, T0 - 19, T0 + 59, 40, 11, T0 - 19, 22),
            (None, T0 + 60, T0 + 99, 20, 11, T0 + 60, 11),
        ],
    )


def test_incident_breaks_ties_by_lowest_status_and_client(plan):
    events = [
        make_event(0, status=404, client_ip="b"),
        make_event(0, status=403, client_ip="B"),
    ] * 8 + [make_event(0, status=500)]
    events += [make_event(0, status=400, host=None, client_ip=None)] * 16 + [
        make_event(0, status=404, host="calm")
    ] * 15
    assert_rows_equal(
        plan("host_error_incidents", events),
        [
            ("a.example", T0 - 29, T0 + 30, 16, 2, 403, "B", 8),
            (None, T0 - 29, T0 + 30, 16, 0, 400, None, 0),
        ],
    )


def test_alert_is_confirmed_only_with_sixteen_errors_from_non_bursting_clients(plan):
    events = [
        make_event(0, status=404, host=host, client_ip=None)
        for host in ["stands"] * 16 + ["falls"] * 15
    ]
    events += [make_event(0, status=404, host=host) for host in ("stands", "falls")] + [
        make_event(0)
    ] * 9
    alerts_df = plan("host_error_alerts_without_bursts", events).filter(
        col("window_start") == T0
    )
    assert_rows_equal(
        alerts_df, [(T0, "stands", 17, 1, True), (T0, "falls", 16, 1, False)]
    )


def test_budget_burn_requires_error_rate_above_ten_percent_in_both_windows(plan):
    def make_minute_events(second, host, errors, successes):
        return [
            make_event(second, host=host, status=status)
            for status in [500] * errors + [200] * successes
        ]

    events = make_minute_events(0, None, 3, 17) + make_minute_events(
        0, "a tenth", 2, 18
    )
    events += make_minute_events(0, "few", 9, 10) + [
        make_event(0, host="few", status=None)
    ]
    events += make_minute_events(0, "over", 10, 0) + make_minute_events(
        300, "over", 1, 9
    )
    events += make_minute_events(0, "goes on", 10, 0) + make_minute_events(
        240, "goes on", 0, 10
    )
    events += make_minute_events(0, "long ago", 0, 19) + make_minute_events(
        3_600, "long ago", 5, 0
    )
    events += make_minute_events(60, "lately", 0, 15) + make_minute_events(
        3_600, "lately", 5, 0
    )
    assert_rows_equal(
        plan("host_error_budget_burn", events),
        [
            (T0 + 60, None, 20, 0.15, 0.15),
            (T0 + 300, "goes on", 20, 0.5, 0.5),
            (T0 + 3_660, "lately", 20, 1.0, 0.25),
        ],
    )


def test_success_drop_requires_count_below_half_of_a_baseline_of_at_least_five(plan):
    daily_counts = {"half": (6, 3), "under": (5, 2), "small": (4, 0), None: (5, 0)}
    events = [
        make_event(day * DAY, country=country)
        for country, counts in daily_counts.items()
        for day in (0, 1)
        for _ in range(counts[day])
    ]
    events_without_next_day_logs = [make_event(3_600)] * 9
    drops_df = plan("country_success_drops", events + events_without_next_day_logs)
    assert_rows_equal(drops_df, [(T0 + DAY, "under", 2, 5), (T0 + DAY, None, 0, 5)])


def test_breakdown_distinguishes_subtotals_from_null_keys(plan):
    breakdown_df = plan(
        "traffic_breakdown",
        [
            make_event(0, request_time=1),
            make_event(DAY - 1, country=None, request_time=None),
        ],
    )
    assert breakdown_df.count() == 24
    assert_rows_equal(
        breakdown_df.filter("rolled_up IN (7, 14, 15)").drop(
            "day_start", "server", "method"
        ),
        [
            (7, "XA", None, 1, 1.0),
            (7, None, None, 1, None),
            (14, None, 200, 2, 1.0),
            (15, None, None, 2, 1.0),
        ],
    )


def test_client_is_retained_only_if_active_on_previous_day(plan):
    visits = {"daily": (DAY - 1, DAY, 2 * DAY), "skips": (0, 0, 2 * DAY), None: (0,)}
    events = [
        make_event(second, client_ip=client, host=None)
        for client, seconds in visits.items()
        for second in seconds
    ]
    assert_rows_equal(
        plan(
            "new_and_returning_clients", [*events, make_event(DAY, client_ip="daily")]
        ),
        [
            (T0, None, 2, 2, 0),
            (T0 + DAY, None, 1, 0, 1),
            (T0 + 2 * DAY, None, 2, 0, 1),
            (T0 + DAY, "a.example", 1, 1, 0),
        ],
    )


def test_top_clients_break_ties_by_code_point_and_include_null_clients_in_total(plan):
    top_df = plan(
        "top_clients_per_host",
        [make_event(0, client_ip=client) for client in [*"zzabcdE", None, None, None]],
    )
    expected = [
        (1, "z", 2, 0.2),
        (2, "E", 1, 0.1),
        (3, "a", 1, 0.1),
        (4, "b", 1, 0.1),
        (5, "c", 1, 0.1),
    ]
    assert_rows_equal(top_df.drop("day_start", "host"), expected)


def test_arrival_is_late_if_lag_exceeds_a_minute_and_early_if_negative(plan):
    messages = [
        message(offset, make_log_line(599 - lag, server=None), 599.9)
        for offset, lag in enumerate((-1, 0, 60, 61))
    ]
    profile_df = plan(
        "arrival_lag_profile",
        log_messages=[*messages, message(9, make_log_line(600), 600)],
    )
    assert_rows_equal(
        profile_df,
        [(T0, None, 4, 1, 1, 0, 61, 61), (T0 + 600, "web-1", 1, 0, 0, 0, 0, 0)],
    )


def test_lateness_is_measured_against_strictly_earlier_arrivals(plan):
    arrivals = [
        (60, 0),
        (-900, 0),
        (50, 0.000_001),
        (49, 0.001),
        (0, 1),
        (-1, DAY),
        (62, 1),
    ]
    messages = [
        message(offset, make_log_line(second), arrival)
        for offset, (second, arrival) in enumerate(arrivals)
    ]
    curve_df = plan("lateness_loss_curve", log_messages=messages)
    assert_rows_equal(
        curve_df,
        [(0, 6, 4), (10, 6, 3), (60, 6, 1), (300, 6, 0), (600, 6, 0), (3_600, 6, 0)],
    )


def test_host_limit_alerts_use_limit_in_effect_at_window_start(plan):
    limits = [
        ("a.example", to_utc_datetime(T0 + second), limit)
        for second, limit in [(-3, 3), (-2, 9), (-2, 2), (0, None)]
    ]
    messages = [message(offset, make_log_line(0, status=404)) for offset in range(3)]
    alerts_df = plan(
        "stream_host_limit_alerts",
        log_messages=messages,
        host_limits=[*limits, (None, to_utc_datetime(0), 0)],
    )
    assert_rows_equal(
        alerts_df, [(T0 - 2, "a.example", 3, 2), (T0 - 1, "a.example", 3, 2)]
    )


def test_scorecard_uses_latest_label_for_observed_clients(plan):
    events = [
        make_event(0, client_ip=client, host=host)
        for client, host in ["aX", "bX", "cY", (None, "Z")]
        for _ in range(11)
    ]
    raw_labels = [
        ("a", 0, True),
        ("a", 0, False),
        ("b", 0, True),
        ("b", 1, False),
        ("c", 0, True),
        ("c", 1, None),
    ]
    raw_labels += [("calm", 0, True), ("never seen", 0, True)]
    labels = [
        (client, to_utc_datetime(second), abusive)
        for client, second, abusive in raw_labels
    ]
    assert_rows_equal(
        plan(
            "detector_scorecard",
            [*events, make_event(0, client_ip="calm")],
            client_labels=labels,
        ),
        [
            *[
                (name, 3, 2, 1, 1, 1, 2 / 3, 2 / 3)
                for name in ("client_burst_alerts", "any")
            ],
            ("coordinated_client_groups", 2, 1, 1, 2, 0, 0.5, 1 / 3),
            *[
                (name, 0, 0, 0, 3, 0, None, 0.0)
                for name in (
                    "host_scan_alerts",
                    "periodic_clients",
                    "subnet_burst_alerts",
                )
            ],
        ],
    )


def test_drift_is_zero_for_equal_distributions_and_null_if_one_is_missing(plan):
    historical_events = [
        make_event(0, host=None, request_time=latency, status=status)
        for latency, status in [(1, 200), (1.01, 200), (4, 500)]
    ]
    live_messages = [
        message(offset, make_log_line(0, host=None, country=None, request_time=latency))
        for offset, latency in enumerate((1.005, 9))
    ]
    assert_rows_equal(
        plan(
            "traffic_drift_report", historical_events, log_messages=live_messages
        ).drop("host"),
        [
            ("server", 3, 2, 0.0),
            ("method", 3, 2, 0.0),
            ("country", 3, 0, None),
            ("status", 3, 2, 1 / 3),
            ("request_time", 3, 2, 0.5),
        ],
    )


def test_inspection_reads_archive_snapshot_after_each_stage(plan):
    midnight = 1_762_300_800 - T0
    messages = [
        message(1, b'{"path": "/admin"}'),
        message(3, b'{"path": 1}', midnight - 1),
    ]
    messages += [message(4, b'{"user_agent": "PROBE"}', midnight)] * 2 + [
        message(0, None, midnight, partition=1)
    ]
    report_df = plan(
        "live_archive_inspection",
        archived_messages=[make_document(1, '{"path": "/"}')],
        log_messages=messages,
    )
    assert_rows_equal(
        report_df.drop("topic"),
        [(1, 0, 2, 0, 2, 1, 1), (2, 0, 3, 1, 3, 1, 0), (2, 1, 1, 0, 0, 0, 0)],
    )
