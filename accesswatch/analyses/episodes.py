"""Merge overlapping alerts into episodes and incidents for investigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from accesswatch.monitors.rules import CLIENT_BURSTS, HOST_ERRORS, CountMonitor
from accesswatch.operators.joins import count_distinct_rows
from accesswatch.operators.spans import join_spans, merge_spans
from accesswatch.operators.windows import window_counts
from accesswatch.storage.scratch import materialize


def alert_spans(events: DataFrame, monitor: CountMonitor) -> DataFrame:
    """Merge each key's overlapping or adjacent alert windows into spans with ``start`` and ``end``.

    Each span includes its number of ``alert_windows``, their ``peak_count``, and the start of the earliest peak
    window as ``peak_start``. The result is materialized so that Spark has size statistics for join planning.
    """
    alerts = monitor.evaluate(events).select(
        monitor.key,
        col("window_start").alias("start"),
        col("window_end").alias("end"),
        lit(1).alias("alert_windows"),
        struct("count", (-col("window_start")).alias("earliness")).alias("peak"),
    )
    merged = merge_spans(
        alerts,
        [monitor.key],
        monitor.windows.size,
        {"alert_windows": F.sum, "peak": F.max},
    )
    spans = merged.withColumns(
        {"peak_count": col("peak.count"), "peak_start": -col("peak.earliness")}
    )
    return materialize(spans.drop("peak"), "spans")


def burst_episodes(
    events: DataFrame, monitor: CountMonitor = CLIENT_BURSTS
) -> DataFrame:
    """Return one row per contiguous span of a client's alerts, with the client's request count in that span."""
    episode_cols = [
        monitor.key,
        "start",
        "end",
        "alert_windows",
        "peak_count",
        "peak_start",
    ]
    counts = count_distinct_rows(monitor.watched(events), monitor.key, "event_sec")
    return (
        join_spans(counts, alert_spans(events, monitor), [monitor.key])
        .groupBy(*episode_cols)
        .agg(F.sum("copies").alias("requests"))
        .withColumnsRenamed({"start": "episode_start", "end": "episode_end"})
    )


def error_incidents(
    events: DataFrame, monitor: CountMonitor = HOST_ERRORS
) -> DataFrame:
    """Return one row per contiguous span of a host's alerts, with the top status and client by error count."""
    incident_key = [monitor.key, "start", "end"]
    counts = count_distinct_rows(
        monitor.watched(events), monitor.key, "event_sec", "status", "client_ip"
    )
    errors = join_spans(
        counts, alert_spans(events, monitor).select(*incident_key), [monitor.key]
    )
    # Grouping sets compute both aggregations in one pass; each output row is for either a status or a client.
    error_counts = errors.groupingSets(
        [[*incident_key, "status"], [*incident_key, "client_ip"]],
        *incident_key,
        "status",
        "client_ip"
    ).agg(F.sum("copies").alias("errors"))
    top_contributors = {
        name: F.min(
            when(col(name).isNotNull(), struct((-col("errors")).alias("rarity"), name))
        )
        for name in ("status", "client_ip")
    }
    return (
        error_counts.groupBy(*incident_key)
        .agg(
            F.sum(when(col("status").isNotNull(), col("errors"))).alias("errors"),
            count("client_ip").alias("clients"),
            top_contributors["status"]["status"].alias("top_status"),
            top_contributors["client_ip"]["client_ip"].alias("top_client"),
            coalesce(-top_contributors["client_ip"]["rarity"], lit(0)).alias(
                "top_client_errors"
            ),
        )
        .withColumnsRenamed({"start": "incident_start", "end": "incident_end"})
    )


def errors_excluding_bursts(
    events: DataFrame,
    monitor: CountMonitor = HOST_ERRORS,
    burst_monitor: CountMonitor = CLIENT_BURSTS,
) -> DataFrame:
    """Return each host alert with its error count from bursting clients and whether it still fires without them."""
    bursts = alert_spans(
        events.dropna(subset=[burst_monitor.key]), burst_monitor
    ).select(burst_monitor.key, "start", "end")
    counts = count_distinct_rows(
        monitor.watched(events),
        monitor.key,
        burst_monitor.key,
        "event_sec",
        "event_time",
    )
    joined = join_spans(counts, bursts, [burst_monitor.key], how="left")
    in_burst = {"burst_count": col("start").isNotNull()}
    alerts = window_counts(
        joined,
        [monitor.key],
        monitor.windows,
        monitor.threshold,
        in_burst,
        weight="copies",
    )
    non_burst_count = col("count") - col("burst_count")
    return alerts.drop("window_end").withColumn(
        "still_alerts", non_burst_count > monitor.threshold
    )
