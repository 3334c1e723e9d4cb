"""Test the ML models for quality on held-out data, data leakage and detection of injected anomalies."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from accesswatch.functions.periods import epoch_of
from accesswatch.models import abuse
from accesswatch.models.anomalies import compute_anomaly_scores
from accesswatch.models.clusters import cluster_clients
from accesswatch.models.expected_latency import LatencyModel, evaluate_predictions
from accesswatch.models.forecast import forecast_next_day, forecast_daily_seasonality
from accesswatch.plans import learning
from accesswatch.plans.definitions import load_definition
from accesswatch.sources.tables import SCHEMAS
from tests.support import (
    T0,
    assert_rows_equal,
    make_event,
    make_events_df,
    make_df,
    to_utc_datetime,
    collect_sorted_rows,
    run_sql,
)

CUTOFF = epoch_of("2025-11-03T00:00:00Z")


@pytest.fixture(scope="module")
def history(sample_dir):
    return run_sql(sample_dir, load_definition("stored_events")).to_pandas()


def test_classifier_meets_auc_threshold_on_test_split(
    spark, sample_dir, history, tmp_path
):
    scores = learning.abusive_client_classifier(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    query = """SELECT client_ip, first(abusive ORDER BY labeled_at DESC, abusive DESC) AS abusive,
                      if(max(labeled_at) < '2025-11-07T00:00:00Z', 'train', 'test') AS expected_split
               FROM client_labels WHERE COLUMNS(*) IS NOT NULL GROUP BY client_ip"""
    scores = scores.merge(run_sql(sample_dir, query).to_pandas(), how="left")
    assert sorted(scores.client_ip) == sorted(history.client_ip.dropna().unique())
    assert (
        scores.split == scores.expected_split.fillna("unlabeled")
    ).all() and scores.score.between(0, 1).all()
    test_df = scores[scores.split == "test"].astype({"abusive": bool})
    margins = np.subtract.outer(
        test_df.score[test_df.abusive].values, test_df.score[~test_df.abusive].values
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.8
    metrics = json.loads((tmp_path / "edition=1" / learning.QUALITY_FILE).read_text())
    assert metrics["auc"] == pytest.approx(auc, abs=0.005)


def score_clients(spark, labels, model_path):
    events = [
        make_event(0, client_ip=f"c{size}", status=401 if size > 4 else 200)
        for size in range(1, 9)
        for _ in range(size)
    ]
    label_rows = [
        (client, to_utc_datetime(T0 + offset), label)
        for client, offset, label in labels
    ]
    labels_df = make_df(spark, label_rows, SCHEMAS["client_labels"])
    examples = abuse.build_labelled_examples(
        make_events_df(spark, events), labels_df, T0
    )
    abuse.train(examples, str(model_path))
    return abuse.score(examples, str(model_path)).select("client_ip", "score")


def test_held_out_client_labels_do_not_affect_scores(spark, tmp_path):
    train_labels = [
        ("c1", -5, False),
        ("c2", -5, False),
        ("c7", -5, True),
        ("c8", -5, True),
    ]
    first = score_clients(
        spark, [*train_labels, ("c5", -5, True), ("c5", 0, True)], tmp_path / "first"
    )
    second = score_clients(
        spark, [*train_labels, ("c5", -5, False), ("c5", 0, False)], tmp_path / "second"
    )
    assert_rows_equal(first, collect_sorted_rows(second))


def test_classifier_learns_synthetic_pattern_from_four_labels(spark, tmp_path):
    labels = [
        ("c1", -5, False),
        ("c2", -5, False),
        ("c7", -5, True),
        ("c8", -5, True),
        ("c8", -5, False),
    ]
    scores = dict(
        collect_sorted_rows(
            score_clients(
                spark,
                [*labels, (None, -5, True), ("absent", -5, True)],
                tmp_path / "model",
            )
        )
    )
    assert max(scores["c3"], scores["c4"]) < 0.5 < min(scores["c5"], scores["c6"])


def test_scores_default_to_half_with_single_training_class(spark, tmp_path):
    scores = score_clients(
        spark,
        [("c1", -5, False), ("c8", 0, True), ("c7", -5, None)],
        tmp_path / "model",
    )
    assert {score for _, score in collect_sorted_rows(scores)} == {0.5}


def test_clusters_converge_with_low_inertia(spark, sample_dir, history):
    clients = (
        learning.client_behaviour_clusters(spark, sample_dir)
        .toPandas()
        .set_index("client_ip")
        .sort_index()
    )
    by_client = history.assign(error=history.status.between(400, 499)).groupby(
        "client_ip"
    )
    peaks = (
        history.groupby(["client_ip", "minute_start"]).size().groupby("client_ip").max()
    )
    features = np.column_stack(
        [by_client.size(), by_client.host.nunique(), peaks, by_client.error.mean()]
    )
    assert np.allclose(
        clients[["requests", "hosts", "peak_minute", "error_share"]], features
    )

    points = np.column_stack([np.log1p(features[:, :3]), features[:, 3]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clients.cluster == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clients.cluster).mean() >= 0.97
    assert (
        distances[np.arange(len(points)), clients.cluster].sum()
        <= 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize(("sizes", "kinds"), [([2, 2, 2], 1), ([1, 1, 9], 2)])
def test_identical_clients_share_cluster_with_fewer_than_k_distinct_points(
    spark, sizes, kinds
):
    events = [
        make_event(0, client_ip=f"c{i}")
        for i, size in enumerate(sizes)
        for _ in range(size)
    ]
    clusters = (
        cluster_clients(make_events_df(spark, events))
        .select("requests", "cluster")
        .distinct()
        .collect()
    )
    assert len(clusters) == len({row.cluster for row in clusters}) == kinds


def test_forecast_outperforms_mean_baseline(spark, sample_dir, history):
    forecast = learning.host_traffic_forecast(spark, sample_dir).toPandas()
    week_counts = (
        history[history.event_sec.between(CUTOFF - 168 * 3_600, CUTOFF - 1)]
        .groupby("host")
        .size()
    )
    actual = history.groupby(["host", "hour_start"]).size()
    hours = range(CUTOFF, CUTOFF + 86_400, 3_600)
    expected = {
        (host, hour): actual.get((host, hour), 0)
        for host in week_counts.index
        for hour in hours
    }
    assert (
        len(forecast) == len(expected)
        and forecast.set_index(["host", "hour_start"]).actual.to_dict() == expected
    )
    assert (forecast.forecast >= 0).all()
    baseline_error = (
        (forecast.actual - forecast.host.map(week_counts) / 168) ** 2
    ).sum()
    assert ((forecast.actual - forecast.forecast) ** 2).sum() <= (
        0.95 if week_counts.sum() >= 100_000 else 1
    ) * baseline_error


def test_forecast_ignores_events_at_or_after_cutoff(spark):
    past_events = [make_event(-3_600 * hour) for hour in (1, 2, 25, 168, 169)]
    future_events = [make_event(0)] * 50 + [make_event(5, host="new")]
    first = forecast_next_day(make_events_df(spark, past_events), T0).drop("actual")
    second = forecast_next_day(
        make_events_df(spark, past_events + future_events), T0
    ).drop("actual")
    assert_rows_equal(second, collect_sorted_rows(first))


def test_seasonality_preserves_daily_pattern_and_ignores_single_spike():
    daily_pattern = 1 + np.sin(np.arange(24) * np.pi / 12) / 2
    assert np.allclose(
        forecast_daily_seasonality(np.tile(100 * daily_pattern, 7)), daily_pattern
    )
    counts_with_spike = np.full(168, 100.0)
    counts_with_spike[100] = 2_000
    assert np.ptp(forecast_daily_seasonality(counts_with_spike)) < 0.01


def test_latency_model_outperforms_host_mean_baseline(
    spark, sample_dir, history, tmp_path
):
    predictions = (
        learning.expected_latency_model(spark, sample_dir, str(tmp_path))
        .toPandas()
        .sort_values("record_id")
    )
    valid_df = history[history.request_time > 0].sort_values("record_id")
    valid_df = valid_df.assign(log_time=np.log(valid_df.request_time.astype(float)))
    train_df = valid_df[valid_df.event_sec < CUTOFF]
    test_df = valid_df[valid_df.event_sec >= CUTOFF]
    assert list(predictions.record_id) == list(test_df.record_id)
    assert np.allclose(predictions.log_time, test_df.log_time)
    host_means = test_df.host.map(train_df.groupby("host").log_time.mean()).fillna(
        train_df.log_time.mean()
    )
    rmse = np.sqrt(
        np.mean((predictions.predicted_log_time - predictions.log_time).values ** 2)
    )
    assert rmse <= 0.93 * np.sqrt(np.mean((host_means - test_df.log_time) ** 2))
    metrics = json.loads((tmp_path / "edition=1" / learning.QUALITY_FILE).read_text())
    assert metrics["rmse"] == pytest.approx(rmse)


def test_latency_model_recovers_synthetic_host_and_server_factors(spark, tmp_path):
    host_factors = {"fast": 0.1, "": 1.0, None: 3.0}
    server_factors = {"well": 1.0, "Well": 1.0, None: 2.0}
    events = [
        make_event(
            second,
            host=host,
            server=server,
            request_time=host_factors[host] * server_factors[server],
        )
        for host in host_factors
        for server in server_factors
        for second in range(-300, 2)
    ]
    events = make_events_df(
        spark,
        events + [make_event(-1, request_time=value) for value in (None, 0.0, -1.0)],
    )
    predictions = (
        LatencyModel(spark, str(tmp_path))
        .fit(events, T0)
        .predict(events.where(col("event_sec") >= T0))
    )
    metrics = evaluate_predictions(predictions).first()
    assert metrics.events == 18 and metrics.rmse < 0.01 * metrics.log_time_sd


def test_held_out_request_times_do_not_change_predictions(spark, tmp_path):
    def fit_and_predict(held_out_time):
        events = [
            make_event(-5),
            make_event(-(10**11), host=None, request_time=4.0),
            make_event(-1, request_time=0.0),
        ]
        events += [
            make_event(0, host=host, server=None, request_time=held_out_time)
            for host in ("a.example", None, "new")
        ]
        events = make_events_df(spark, events)
        model_dir = str(tmp_path / str(held_out_time))
        LatencyModel(spark, model_dir).fit(events, T0)
        predictions = LatencyModel(spark, model_dir).predict(
            events.where(col("event_sec") >= T0)
        )
        return collect_sorted_rows(
            predictions.select("record_id", "predicted_log_time")
        )

    first = fit_and_predict(0.5)
    assert (
        first == fit_and_predict(90.0)
        and np.isfinite([value for _, value in first]).all()
    )


def test_injected_anomalies_get_highest_scores(spark):
    rng = random.Random(4)
    baseline_requests = {"busy": 40, "quiet": 6, None: 10}
    anomalies = {
        ("busy", 10): {"status": 503},
        ("quiet", 20): {"request_time": 20.0},
        ("busy", 30): {"client_ip": "10.9.9.9"},
        (None, 40): {"status": 404},
    }

    def make_request(host, minute):
        defaults = {
            "client_ip": f"10.0.0.{rng.randrange(200)}",
            "country": f"X{rng.randrange(5)}",
            "status": rng.choices([200, 404, 503], [90, 7, 3])[0],
            "request_time": rng.lognormvariate(-1, 0.4),
        }
        return make_event(
            60 * minute, host=host, **{**defaults, **anomalies.get((host, minute), {})}
        )

    events = [
        make_request(host, minute)
        for host, requests in baseline_requests.items()
        for minute in range(120)
        for _ in range(round(requests * rng.uniform(0.7, 1.3)))
    ]
    scores = (
        compute_anomaly_scores(make_events_df(spark, events))
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    assert len(scores) == 360
    assert {
        (row.host, (row.window_start - T0) // 60): row.main_signal for row in scores[:4]
    } == dict(zip(anomalies, ["server_errors", "latency", "clients", "client_errors"]))
