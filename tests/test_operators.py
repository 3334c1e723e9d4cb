"""Compare the generic operators with brute-force results, using small blocks to exercise block boundaries."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from accesswatch.operators.graphs import connected_components
from accesswatch.operators.overlaps import find_overlapping_sets
from accesswatch.operators.ranks import exact_percentiles
from accesswatch.operators.sequences import (
    pair_consecutive_values,
    with_max_before,
    with_trailing_moments,
)
from accesswatch.operators.spans import join_spans, merge_spans, count_overlapping_spans
from accesswatch.operators.windows import (
    Windows,
    prefilter_events,
    window_aggregate,
    window_counts,
    window_distinct_counts,
)
from tests.support import (
    T0,
    assert_rows_equal,
    make_event,
    make_events_df,
    make_df,
    collect_sorted_rows,
)

KEYS = ["hot", "hot", "", None]
SPAN_SCHEMA = "key string, start bigint, end bigint"


@pytest.fixture
def rng():
    return random.Random(7)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def make_random_spans(rng, count, longest):
    starts = (rng.randrange(-200, 200) for _ in range(count))
    return [
        (rng.choice(KEYS), start, start + rng.randint(1, longest)) for start in starts
    ]


@pytest.mark.parametrize(
    "windows",
    [Windows(20, 1), Windows(7, 3), Windows(60, 60), Windows(100, 1)],
    ids=str,
)
def test_packed_window_counts_match_window_aggregate(spark, rng, windows):
    seconds = [rng.randrange(-150, 150) + rng.choice([0, -T0]) for _ in range(500)]
    statuses = [200, 404, 500, None]
    events = make_events_df(
        spark,
        [
            make_event(sec, host=rng.choice(KEYS), status=rng.choice(statuses))
            for sec in seconds
        ],
    )
    is_failed = col("status") > 400
    expected_df = window_aggregate(
        events,
        ["host"],
        windows,
        count=F.count("*"),
        failed=count_if(is_failed),
        distinct=count_distinct("status"),
    )
    assert_rows_equal(
        window_counts(events, ["host"], windows, 2, {"failed": is_failed}),
        collect_sorted_rows(expected_df.filter("count > 2").drop("distinct")),
    )
    assert_rows_equal(
        window_distinct_counts(events, ["host"], "status", windows, 1),
        collect_sorted_rows(
            expected_df.filter(col("distinct") > 1).drop("count", "failed")
        ),
    )


@pytest.mark.parametrize(
    "windows",
    [Windows(20, 1), Windows(7, 3), Windows(60, 60), Windows(100, 1)],
    ids=str,
)
def test_prefilter_keeps_all_events_in_windows_over_threshold(spark, rng, windows):
    rows = [make_event(1_000 * i, host="lone") for i in range(20)]
    for host in [None, "", *map(str, range(150))]:
        start = rng.randrange(-100, 100) * windows.hop + rng.choice([0, -T0])
        window_offsets = [
            0,
            windows.size - 1,
            *(rng.randrange(windows.size) for _ in range(9)),
        ]
        nearby_offsets = [
            rng.randrange(-3 * windows.size, 4 * windows.size) for _ in range(3)
        ]
        rows += [
            make_event(start + sec, host=host)
            for sec in window_offsets + nearby_offsets
        ]
    events = make_events_df(spark, rows)
    filtered_df = prefilter_events(events, ["host"], windows, 10)

    def get_windows_over_threshold(df):
        return window_aggregate(df, ["host"], windows, count=F.count("*")).filter(
            "count > 10"
        )

    assert_rows_equal(
        get_windows_over_threshold(filtered_df),
        collect_sorted_rows(get_windows_over_threshold(events)),
    )
    assert (
        filtered_df.columns == events.columns
        and filtered_df.filter("host = 'lone'").isEmpty()
    )


def test_windows_reject_hop_larger_than_size():
    with pytest.raises(ValueError, match="hop"):
        Windows(size=10, hop=11)


@pytest.mark.parametrize("block", [3, 25, 1_000])
def test_merge_spans(spark, rng, block):
    spans = make_random_spans(rng, 250, longest=6)
    expected = []
    for key, key_spans in group_by_key(spans).items():
        merged = []
        for start, end in sorted(key_spans):
            if merged and start <= merged[-1][2]:
                merged[-1][2:] = max(merged[-1][2], end), merged[-1][3] + 1
            else:
                merged.append([key, start, end, 1])
        expected += merged
    spans_df = make_df(spark, spans, SPAN_SCHEMA).withColumn("members", lit(1))
    assert_rows_equal(
        merge_spans(spans_df, ["key"], 6, {"members": F.sum}, block), expected
    )


def test_count_overlapping_spans(spark, rng):
    spans = make_random_spans(rng, 150, longest=40)
    expected = Counter(
        (key, second) for key, start, end in spans for second in range(start, end)
    )
    overlaps = collect_sorted_rows(
        count_overlapping_spans(make_df(spark, spans, SPAN_SCHEMA), ["key"], block=16)
    )
    actual = [
        ((key, second), count)
        for key, start, end, count in overlaps
        for second in range(start, end)
    ]
    assert len(actual) == len(expected) and dict(actual) == expected


def test_join_spans_left_join_keeps_unmatched_points(spark):
    spans = make_df(spark, [(None, -5, 25), (None, 26, 27), ("a", 0, 1)], SPAN_SCHEMA)
    points = make_df(
        spark,
        [(None, -5), (None, 24), (None, 25), (None, 26), ("b", 0)],
        "key string, at bigint",
    )
    assert_rows_equal(
        join_spans(points, spans, ["key"], "at", "left", block=10),
        [
            (None, -5, -5, 25),
            (None, 24, -5, 25),
            (None, 25, None, None),
            (None, 26, 26, 27),
            ("b", 0, None, None),
        ],
    )


def test_pair_consecutive_values(spark, rng):
    rows = [(rng.choice(KEYS), rng.randrange(-300, 300)) for _ in range(200)] + [
        ("alone", 5)
    ] * 2
    expected = [
        (key, *pair)
        for key, values in group_by_key(rows).items()
        for pair in pairwise(sorted(set(values)))
    ]
    assert_rows_equal(
        pair_consecutive_values(
            make_df(spark, rows, "key string, value bigint"), ["key"], "value", 8
        ),
        expected,
    )


def test_max_before_ignores_ties(spark, rng):
    rows = [
        (ts := rng.randrange(-200, 200), ts + rng.randrange(-60, 60))
        for _ in range(300)
    ]
    expected = [
        (
            ts,
            value,
            max((other for other_ts, other in rows if other_ts < ts), default=None),
        )
        for ts, value in rows
    ]
    assert_rows_equal(
        with_max_before(
            make_df(spark, rows, "at bigint, value bigint"), "at", "value", [4, 32]
        ),
        expected,
    )


def test_trailing_moments_recover_from_extreme_outlier(spark, rng):
    rows = [
        (key, ts, rng.random())
        for key in ("a", None)
        for ts in rng.sample(range(-60, 60), 70)
    ]
    rows.append(("a", -61, 1e30))
    expected = []
    for key, ts, value in rows:
        preceding = [
            other
            for other_key, other_ts, other in rows
            if other_key == key and ts - 10 <= other_ts < ts
        ]
        mean = statistics.fmean(preceding) if preceding else None
        sd = statistics.stdev(preceding) if preceding[1:] else None
        expected.append((key, ts, value, len(preceding), mean, sd))
    series = make_df(spark, rows, "key string, at bigint, value double")
    assert_rows_equal(
        with_trailing_moments(series, ["key"], "at", "value", 10), expected
    )


def test_exact_percentiles(spark, rng):
    edge_cases = [0.0, -0.0, 5e-324, -5e-324, 1e300, -1e300, 1.0, 1.0, None]
    values = (
        rng.choice([rng.gauss(0, 5), 1 + rng.random() / 99, rng.choice(edge_cases)])
        for _ in range(900)
    )
    rows = [(rng.choice(KEYS), value) for value in values]
    rows += [("alone", 3.0), ("unknown", None)]
    percentiles = {f"p{percent}": percent for percent in (1, 25, 50, 95, 100)}
    expected = []
    for key, values in group_by_key(rows).items():
        if ranked := sorted(value for value in values if value is not None):
            expected.append(
                (
                    key,
                    len(ranked),
                    *[
                        ranked[(len(ranked) * p + 99) // 100 - 1]
                        for p in percentiles.values()
                    ],
                )
            )
    assert_rows_equal(
        exact_percentiles(
            make_df(spark, rows, "key string, value double"),
            ["key"],
            "value",
            percentiles,
        ),
        expected,
    )


def test_connected_components_follow_long_chains(spark, rng):
    nodes = [f"n{i}" for i in rng.sample(range(1_000), 400)]
    chain = nodes[:300]
    star = nodes[300:399]
    isolated = nodes[399]
    edges = [
        *pairwise(chain),
        *pairwise(reversed(chain[:9])),
        *[(star[0], leaf) for leaf in star],
        (isolated, isolated),
    ]
    expected = [
        (node, min(component)) for component in (chain, star) for node in component
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "node string, other string")),
        expected,
    )


@pytest.mark.parametrize("min_shared", [2, 3])
def test_find_overlapping_sets(spark, rng, min_shared):
    sets = {
        f"o{i}": {0, *rng.sample(range(25), rng.randrange(6))} - {rng.randrange(4)}
        for i in range(60)
    }
    members = make_df(
        spark,
        [(set_id, item) for set_id, items in sets.items() for item in items],
        "who string, what int",
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    assert_rows_equal(
        find_overlapping_sets(members, "who", "what", min_shared, tile=3), expected
    )
