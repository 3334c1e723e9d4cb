"""Compare approximate results and samples with exact results, within each method's error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from accesswatch.analyses.sketches import heavy_hitter_clients
from accesswatch.analyses.traffic import stratified_sample
from accesswatch.plans import hosts, streams, volumes
from accesswatch.plans.definitions import inline_dependencies
from accesswatch.sources.tables import read_stored_records
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, dependencies, query, key_length):
    rows = collect_sorted_rows(
        run_sql(data_dir, inline_dependencies(f"-- uses: {dependencies}\n{query}"))
    )
    return {row[:key_length]: row[key_length:] for row in rows}


def assert_close_client_counts(result_df, expected):
    rows = collect_sorted_rows(result_df)
    assert [row[:3] for row in rows] == [
        (*key, requests) for key, (requests, _) in expected.items()
    ]
    errors = [
        abs(row[3] - clients) / max(2, 0.05 * clients)
        for row, (_, clients) in zip(rows, expected.values())
    ]
    assert max(errors) <= 3 and sum(error > 1 for error in errors) <= len(errors) / 100


def test_distinct_clients_per_day_and_overall(spark, data_dir):
    query = """SELECT host, day_start, count(*), count(DISTINCT client_ip) FROM stored_events
               WHERE client_ip IS NOT NULL GROUP BY host, ROLLUP (day_start)"""
    result_df = volumes.approx_distinct_clients(spark, data_dir)
    assert_close_client_counts(
        result_df, query_exact_results(data_dir, "stored_events", query, 2)
    )


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = "SELECT host, list_sort(list(request_time)) FROM stored_events WHERE request_time IS NOT NULL GROUP BY ALL"
    expected = query_exact_results(data_dir, "stored_events", query, 1)
    rows = collect_sorted_rows(hosts.approx_latency_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (host, len(values)) for (host,), (values,) in expected.items()
    ]
    for (_, samples, *estimates), (values,) in zip(rows, expected.values()):
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = samples / 500 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * samples <= max_rank + tolerance
            )


def assert_heavy_clients(result_df, expected):
    actual = {row[:2]: row[2:] for row in collect_sorted_rows(result_df)}
    assert {
        key for key, (requests, total) in expected.items() if requests > total / 100
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        requests, expected_total = expected[key]
        assert (
            total == expected_total
            and requests >= total / 200
            and abs(estimate - requests) <= total / 200
        )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    query = """SELECT hour_start, client_ip, count(*), CAST(sum(count(*)) OVER (PARTITION BY hour_start) AS BIGINT)
               FROM stored_events WHERE client_ip IS NOT NULL GROUP BY hour_start, client_ip"""
    assert_heavy_clients(
        volumes.approx_heavy_clients(spark, data_dir),
        query_exact_results(data_dir, "stored_events", query, 2),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    client_expr = "CASE WHEN id < 2001 THEN 'early' WHEN id % 97 < 30 THEN concat('steady ', id % 97) ELSE string(id) END"
    events = spark.range(200_000).selectExpr(
        "0L AS event_sec", f"{client_expr} AS client_ip"
    )
    repeat_clients = events.groupBy("client_ip").count().filter("count > 1").collect()
    expected = {(0, name): (count, 200_000) for name, count in repeat_clients}
    assert_heavy_clients(heavy_hitter_clients(events), expected)


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark, data_dir):
    query = "SELECT host, status, list_sort(list(record_id)) FROM type_log_records GROUP BY ALL"
    strata = query_exact_results(data_dir, "type_log_records", query, 2)
    sample = collect_sorted_rows(volumes.sample_requests_per_host(spark, data_dir))
    assert sample == collect_sorted_rows(
        stratified_sample(read_stored_records(spark, data_dir).repartition(5))
    )
    assert [(*row[:3], row[4]) for row in sample] == [
        (*stratum, draw + 1, len(ids) / min(len(ids), 20))
        for stratum, (ids,) in strata.items()
        for draw in range(min(len(ids), 20))
    ]
    assert len({row[3] for row in sample}) == len(sample)
    positions = [
        (ids.index(row[3]), len(ids)) for row in sample for ids in strata[row[:2]]
    ]
    in_first_half = [position < size / 2 for position, size in positions if size > 100]
    assert (
        len(in_first_half) < 500
        or 0.4 <= sum(in_first_half) / len(in_first_half) <= 0.6
    )
