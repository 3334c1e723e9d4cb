"""Latency analyses: percentiles, spikes, baselines, change points and slow servers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from accesswatch.functions.periods import DAY, HOUR, floor_to
from accesswatch.monitors.rules import HOST_LATENCY
from accesswatch.operators.joins import null_safe_join
from accesswatch.operators.ranks import exact_percentiles
from accesswatch.operators.sequences import with_trailing_moments
from accesswatch.storage.scratch import materialize

_MIN_SD = 1e-6
_FIT_TOLERANCE = 1e-9


def hourly_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact p50, p95, p99 and maximum request time per host and hour."""
    hourly = events.withColumn("hour_start", floor_to("event_sec", HOUR))
    percentiles = {"p50": 50, "p95": 95, "p99": 99, "slowest": 100}
    return exact_percentiles(
        hourly, ["hour_start", "host"], "request_time", percentiles
    )


def detect_spikes(
    events: DataFrame,
    baseline_secs: int = DAY,
    min_minutes: int = 10,
    max_z: float = 3.0,
) -> DataFrame:
    """Return minutes whose mean latency has a z-score above ``max_z`` against the host's trailing per-minute means."""
    return detect_spikes_from_means(
        HOST_LATENCY.evaluate(events).drop("window_end"),
        baseline_secs,
        min_minutes,
        max_z,
    )


def detect_spikes_from_means(
    means: DataFrame,
    baseline_secs: int = DAY,
    min_minutes: int = 10,
    max_z: float = 3.0,
) -> DataFrame:
    """Like :func:`detect_spikes`, but takes one ``(window_start, host, avg_request_time)`` row per host and minute."""
    non_null_means = means.dropna(subset=["avg_request_time"])
    renames = {
        "trailing_count": "baseline_minutes",
        "trailing_mean": "baseline_mean",
        "trailing_sd": "baseline_sd",
    }
    return (
        with_trailing_moments(
            non_null_means, ["host"], "window_start", "avg_request_time", baseline_secs
        )
        .withColumnsRenamed(renames)
        .withColumn(
            "z_score",
            try_divide(col("avg_request_time") - col("baseline_mean"), "baseline_sd"),
        )
        .filter(
            (col("baseline_minutes") >= min_minutes) & (col("baseline_sd") > _MIN_SD)
        )
        .filter(col("z_score") > max_z)
    )


def clipped_baseline(
    events: DataFrame, iterations: int = 5, max_z: float = 3.0
) -> DataFrame:
    """Compute each host's latency mean and standard deviation with iterative sigma clipping at ``max_z``.

    Events are scanned once. Every iteration runs on a much smaller histogram of distinct values and their counts.
    """
    value = col("value")
    histogram = (
        events.dropna(subset=["request_time"])
        .groupBy("host", col("request_time").cast("double").alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    histogram = materialize(histogram, "latencies")
    # Shift by the value nearest zero before summing to keep the variance numerically stable with extreme outliers.
    origins = histogram.groupBy("host").agg(
        F.sum("copies").alias("samples"), min_by(value, F.abs(value)).alias("origin")
    )
    stats = _weighted_stats(null_safe_join(histogram, origins, ["host"]))
    for _ in range(iterations):
        within_max_z = F.abs(value - col("baseline_mean")) <= max_z * col("baseline_sd")
        is_inlier = value.between(col("low"), col("high")) & (
            within_max_z | (col("low") == col("high"))
        )
        stats = _weighted_stats(
            null_safe_join(histogram, stats, ["host"], condition=is_inlier)
        )
    return stats.select("host", "samples", "kept", "baseline_mean", "baseline_sd")


def _weighted_stats(histogram: DataFrame) -> DataFrame:
    """Compute the min, max, count, mean and sample standard deviation per host, weighting values by ``copies``."""
    shifted = col("value") - col("origin")
    count = F.sum("copies")
    total = F.sum(col("copies") * shifted)
    sum_squares = F.sum(col("copies") * shifted * shifted) - total * total / count
    clamped_sum_squares = when(
        F.min("value") < F.max("value"), greatest(sum_squares, lit(0.0))
    ).otherwise(0.0)
    return histogram.groupBy("host", "samples", "origin").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count.alias("kept"),
        (col("origin") + total / count).alias("baseline_mean"),
        sqrt(try_divide(clamped_sum_squares, count - 1)).alias("baseline_sd"),
    )


def change_points(events: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find the hour that best splits each host's hourly log-latency into two segments of at least ``min_hours``.

    For a mean-centred series, splitting after ``k`` of ``n`` hours reduces the squared error by
    ``S^2 n / (k (n - k))``, where ``S`` is the sum of the first ``k`` values. A single cumulative sum over the
    hourly rows therefore scores every split.
    """
    series = (
        events.filter(col("host").isNotNull() & (col("request_time") > 0))
        .groupBy("host", floor_to("event_sec", HOUR).alias("change_hour"))
        .agg(avg(log("request_time")).alias("level"))
    )
    host_window = Window.partitionBy("host")
    preceding = host_window.orderBy("change_hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hours_before = col("before")
    hours_after = col("hours") - col("before")
    cusum = col("excess")
    split = struct(
        "change_hour",
        exp(col("centre") + cusum / hours_before).alias("level_before"),
        exp(col("centre") - cusum / hours_after).alias("level_after"),
    )
    return (
        series.withColumns(
            {
                "hours": F.count("*").over(host_window),
                "centre": avg("level").over(host_window),
            }
        )
        .withColumns(
            {
                "before": F.count("*").over(preceding),
                "excess": F.sum(expr("level - centre")).over(preceding),
            }
        )
        .filter(least(hours_before, hours_after) >= min_hours)
        .withColumn("gain", cusum * cusum * col("hours") / (hours_before * hours_after))
        .withColumn("best_gain", F.max("gain").over(host_window))
        .filter(col("gain") >= col("best_gain") - _FIT_TOLERANCE)
        .groupBy("host", "hours")
        .agg(F.min(split).alias("split"))
        .select("host", "hours", "split.*")
    )


def server_slowdowns(events: DataFrame) -> DataFrame:
    """Compare each server's daily mean request time with that of the other servers for the same hosts and day."""
    daily_totals = (
        events.dropna(subset=["server", "host"])
        .filter(col("request_time") > 0)
        .groupBy(floor_to("event_sec", DAY).alias("day_start"), "host", "server")
        .agg(F.count("*").alias("requests"), F.sum("request_time").alias("seconds"))
    )
    window = Window.partitionBy("day_start", "host")

    def sum_over_peers(column: str) -> Column:
        """Sum the preceding and following servers. Subtracting from the total risks catastrophic cancellation."""
        frames = (
            window.orderBy(sort("server")).rowsBetween(Window.unboundedPreceding, -1)
            for sort in (asc, desc)
        )
        return sum(coalesce(F.sum(column).over(frame), lit(0)) for frame in frames)

    requests = F.sum("requests")
    actual = F.sum("seconds")
    expected = F.sum(col("requests") * col("expected"))
    return (
        daily_totals.withColumn(
            "expected",
            try_divide(sum_over_peers("seconds"), sum_over_peers("requests")),
        )
        .dropna(subset=["expected"])
        .groupBy("day_start", "server")
        .agg(
            requests.alias("requests"),
            (actual / requests).alias("avg_request_time"),
            (expected / requests).alias("avg_expected_time"),
            (actual / expected).alias("slowdown"),
        )
    )
