"""Unsupervised, threshold-free anomaly scoring per host and minute.

Each signal is standardised against the host's baseline. The score is the Mahalanobis distance of those z-scores,
so it also detects unusual combinations of individually normal values, such as many requests from few clients.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    grouping,
    log,
    sqrt,
    try_divide,
)

from accesswatch.functions.periods import MINUTE, floor_to
from accesswatch.functions.statuses import CLIENT_ERROR, SERVER_ERROR
from accesswatch.operators.joins import null_safe_join
from accesswatch.storage.scratch import materialize

# Volumes and latency vary multiplicatively. Error counts are binomial, so their spread scales with sqrt(requests).
SIGNALS = {
    "volume": "ln(requests)",
    "clients": "log1p(clients)",
    "countries": "log1p(countries)",
    "client_errors": "count_4xx / sqrt(requests)",
    "server_errors": "count_5xx / sqrt(requests)",
    "latency": "ln(typical_request_time)",
}

# Weight of the fleet-wide prior, in minutes. Shrinking towards it stabilises baselines for hosts with little data.
_PRIOR_MINUTES = 5
_MIN_VARIANCE = 1e-4
_RIDGE = 0.05


def host_minutes(events: DataFrame) -> DataFrame:
    """Aggregate by host and minute: requests, errors, distinct clients and countries, geometric mean request time."""
    group_keys = ["window_start", "host"]
    partial_aggs = (
        events.withColumns(
            {
                "window_start": floor_to("event_sec", MINUTE),
                "log_time": log("request_time"),
            }
        )
        .groupingSets(
            [[*group_keys, "client_ip"], [*group_keys, "country"]],
            *group_keys,
            "client_ip",
            "country",
        )
        .agg(
            grouping("client_ip").alias("by_country"),
            count("*").alias("requests"),
            CLIENT_ERROR.tally().alias("count_4xx"),
            SERVER_ERROR.tally().alias("count_5xx"),
            F.sum("log_time").alias("log_sum"),
            count("log_time").alias("timed"),
        )
    )
    return partial_aggs.groupBy(*group_keys).agg(
        *[
            F.sum(col(name) * col("by_country")).alias(name)
            for name in ("requests", "count_4xx", "count_5xx")
        ],
        count("client_ip").alias("clients"),
        count("country").alias("countries"),
        exp(try_divide(F.sum("log_sum"), F.sum("timed"))).alias("typical_request_time"),
    )


def compute_anomaly_scores(events: DataFrame) -> DataFrame:
    """Return the ``anomaly_score`` (usually below 1) and the most anomalous signal for each host and minute."""
    metrics = materialize(host_minutes(events), "minutes")
    z_scores = _with_z_scores(metrics)
    deviations = [
        expr(f"struct(abs(z_{name}) AS size, '{name}' AS name, z_{name} AS z)")
        for name in SIGNALS
    ]
    main_signal = greatest(*deviations)
    return z_scores.select(
        *metrics.columns,
        _mahalanobis_distance(z_scores).alias("anomaly_score"),
        main_signal["name"].alias("main_signal"),
        main_signal["z"].alias("main_signal_z"),
    )


def _with_z_scores(metrics: DataFrame) -> DataFrame:
    """Add each signal's per-host z-score as ``z_<signal>``. Null signals get a z-score of 0."""
    moments = [
        expr(f"array(nvl(avg({signal}), 0), nvl(var_pop({signal}), 0))")
        for signal in SIGNALS.values()
    ]
    baseline_aggs, z_scores = [], {}
    for (name, signal), (fleet_mean, fleet_variance) in zip(
        SIGNALS.items(), metrics.agg(*moments).first()
    ):
        host_weight = expr(f"count({signal}) / (count({signal}) + {_PRIOR_MINUTES})")
        mean = fleet_mean + host_weight * (expr(f"avg({signal})") - fleet_mean)
        variance = fleet_variance + host_weight * (
            expr(f"var_pop({signal})") - fleet_variance
        )
        baseline_aggs += [
            mean.alias(f"mean_{name}"),
            sqrt(variance + _MIN_VARIANCE).alias(f"sd_{name}"),
        ]
        z_scores[f"z_{name}"] = expr(
            f"coalesce(({signal} - mean_{name}) / sd_{name}, 0)"
        )
    return null_safe_join(
        metrics, metrics.groupBy("host").agg(*baseline_aggs), ["host"]
    ).withColumns(z_scores)


def _mahalanobis_distance(z_scores: DataFrame) -> Column:
    """Return the root mean square of the z-scores after whitening with their fleet-wide covariance."""
    moments = z_scores.agg(
        *[expr(f"coalesce(avg(z_{a} * z_{b}), 0)") for a in SIGNALS for b in SIGNALS]
    ).first()
    covariance = np.array(moments).reshape(len(SIGNALS), -1) + _RIDGE * np.eye(
        len(SIGNALS)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    components = (
        " + ".join(f"{weight:e} * z_{name}" for weight, name in zip(row, SIGNALS))
        for row in whitening
    )
    return sqrt(
        sum(expr(f"pow({component}, 2)") for component in components) / len(SIGNALS)
    )
