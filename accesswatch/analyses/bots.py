"""Detect bots that request counts alone miss: scanners, periodic clients and coordinated groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from accesswatch.functions.periods import DAY, MINUTE, floor_to
from accesswatch.functions.statuses import CLIENT_ERROR
from accesswatch.operators.graphs import connected_components, propagate_scores
from accesswatch.operators.joins import null_safe_join, count_distinct_rows
from accesswatch.operators.sequences import pair_consecutive_values
from accesswatch.operators.windows import (
    Windows,
    prefilter_events,
    window_counts,
    window_distinct_counts,
)
from accesswatch.sources.events import timed
from accesswatch.storage.scratch import materialize

SCAN_WINDOWS = Windows(size=30, hop=1)

_CLIENT_HOST_KEY = ["client_ip", "host"]


def scan_windows(
    events: DataFrame, windows: Windows = SCAN_WINDOWS, max_hosts: int = 10
) -> DataFrame:
    """Return windows in which a client contacted more than ``max_hosts`` hosts, with the count in ``distinct``."""
    return window_distinct_counts(
        events.dropna(subset=_CLIENT_HOST_KEY),
        ["client_ip"],
        "host",
        windows,
        max_hosts,
    )


def host_scans(
    events: DataFrame, windows: Windows = SCAN_WINDOWS, max_hosts: int = 10
) -> DataFrame:
    """Return the :func:`scan_windows` with the client's request and 4xx error counts for each window."""
    candidates = prefilter_events(
        events.dropna(subset=_CLIENT_HOST_KEY), ["client_ip"], windows, max_hosts
    )
    requests = timed(
        materialize(
            candidates.select(*_CLIENT_HOST_KEY, "status", "event_sec"), "calls"
        )
    )
    scans = materialize(scan_windows(requests, windows, max_hosts), "scans")
    classified = requests.withColumn("failed", CLIENT_ERROR.matches())
    counts = count_distinct_rows(
        classified, "client_ip", "event_sec", "event_time", "failed"
    )
    scanner_counts = null_safe_join(
        counts, scans.select("client_ip").distinct(), ["client_ip"], "left_semi"
    )
    volumes = window_counts(
        scanner_counts,
        ["client_ip"],
        windows,
        max_hosts,
        {"errors": col("failed")},
        "copies",
    )
    return scans.join(volumes, ["window_start", "client_ip"]).select(
        "window_start",
        "client_ip",
        col("distinct").alias("hosts"),
        col("count").alias("requests"),
        "errors",
    )


def timer_clients(
    events: DataFrame,
    min_gaps: int = 20,
    min_period: int = 5,
    tolerance: int = 1,
    min_regular: float = 0.8,
) -> DataFrame:
    """Find clients that call a host periodically, with most gaps within ``tolerance`` seconds of the median gap."""
    # The distinct gaps of a client-host pair sum to at most the observed time range, so even years yield only thousands.
    gap_counts = (
        pair_consecutive_values(
            events.dropna(subset=_CLIENT_HOST_KEY), _CLIENT_HOST_KEY, "event_sec", DAY
        )
        .groupBy(*_CLIENT_HOST_KEY, (col("later") - col("earlier")).alias("gap"))
        .count()
    )
    client_host_window = Window.partitionBy(*_CLIENT_HOST_KEY)
    at_or_above_median = 2 * col("reached") >= col("gaps")
    is_regular = F.abs(col("gap") - col("period_secs")) <= tolerance
    return (
        gap_counts.withColumn("gaps", F.sum("count").over(client_host_window))
        .filter(col("gaps") >= min_gaps)
        .withColumn("reached", F.sum("count").over(client_host_window.orderBy("gap")))
        .withColumn(
            "period_secs",
            F.min(when(at_or_above_median, col("gap"))).over(client_host_window),
        )
        .filter(is_regular & (col("period_secs") >= min_period))
        .groupBy(*_CLIENT_HOST_KEY, "gaps", "period_secs")
        .agg(F.sum("count").alias("regular_gaps"))
        .filter(col("regular_gaps") / col("gaps") >= min_regular)
    )


def coordinated_groups(events: DataFrame, max_requests: int = 10) -> DataFrame:
    """Find connected components of clients linked by exceeding ``max_requests`` on the same host in the same minute.

    Each client is linked only to the minimum ``client_ip`` for that host and minute, which yields the same
    components as linking every pair.
    """
    heavy_hitters = (
        events.dropna(subset=_CLIENT_HOST_KEY)
        .groupBy(*_CLIENT_HOST_KEY, floor_to("event_sec", MINUTE).alias("minute"))
        .count()
        .filter(col("count") > max_requests)
    )
    heavy_hitters = materialize(heavy_hitters, "hammering")
    min_ips = heavy_hitters.groupBy("host", "minute").agg(
        F.min("client_ip").alias("other")
    )
    edges = null_safe_join(heavy_hitters, min_ips, ["host", "minute"]).select(
        col("client_ip").alias("node"), "other"
    )
    members = connected_components(edges).toDF("client_ip", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return null_safe_join(members, group_sizes, ["group_id"])


def propagate_risk(
    events: DataFrame, labels: DataFrame, iterations: int = 10, restart: float = 0.5
) -> DataFrame:
    """Score each client with 4xx errors from 0 to 1 by propagating risk from known abusers through shared hosts."""
    abusers = (
        labels.filter("abusive")
        .select("client_ip")
        .distinct()
        .withColumn("seed", lit(1.0))
    )
    client_errors = events.dropna(subset=_CLIENT_HOST_KEY).filter(
        CLIENT_ERROR.matches()
    )
    weights = client_errors.groupBy(*_CLIENT_HOST_KEY).agg(count("*").alias("weight"))
    edges = null_safe_join(weights, abusers, ["client_ip"], "left").fillna(
        {"seed": 0.0}
    )
    return propagate_scores(edges, "client_ip", "host", iterations, restart).select(
        "client_ip", (col("seed") > 0).alias("known"), col("value").alias("risk")
    )
