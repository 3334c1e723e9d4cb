"""Error and latency reports for hosts and servers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from accesswatch.analyses import (
    drift,
    episodes,
    health,
    latency,
    outages,
    root_causes,
    sketches,
)
from accesswatch.operators.joins import union_all
from accesswatch.sources.events import parse_events
from accesswatch.sources.tables import read_table, stored_events
from accesswatch.storage.scratch import resolve_output_folder


def host_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each host's 4xx alerts into incidents, with the top status and client for each."""
    return episodes.error_incidents(stored_events(spark, data_dir))


def host_error_alerts_without_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each host alert would still have fired with bursting clients excluded."""
    return episodes.errors_excluding_bursts(stored_events(spark, data_dir))


def host_error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a host's 5xx rate exceeded 10% over both the five-minute and one-hour windows."""
    return outages.budget_burn(stored_events(spark, data_dir))


def hosts_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of hosts that repeatedly returned server errors in the same minutes."""
    return outages.joint_failures(stored_events(spark, data_dir))


def incident_root_causes(
    spark: SparkSession, data_dir: str, causes: int = 5
) -> DataFrame:
    """Group related alerts into incidents and rank the servers, hosts, networks or countries that best explain each."""
    network_ranges = read_table(spark, data_dir, "network_ranges")
    return root_causes.root_causes(
        stored_events(spark, data_dir), network_ranges, causes
    )


def host_health_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the per-host dashboard tables at minute, hour and day grain, and return their union."""
    tables = health.write_health_tables(
        stored_events(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return union_all(
        table.read().select(lit(grain).alias("grain"), "*").drop("day_start")
        for grain, table in tables.items()
    )


def host_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per host and hour."""
    return latency.hourly_percentiles(stored_events(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per host over the full history."""
    return sketches.latency_quantiles(stored_events(spark, data_dir))


def host_latency_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a host's latency spiked relative to the preceding day."""
    return latency.detect_spikes(stored_events(spark, data_dir))


def host_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's baseline latency, excluding outliers."""
    return latency.clipped_baseline(stored_events(spark, data_dir))


def host_latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of the most likely change point in each host's latency."""
    return latency.change_points(stored_events(spark, data_dir))


def slow_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server's daily latency with that of its peers serving the same hosts."""
    return latency.server_slowdowns(stored_events(spark, data_dir))


def traffic_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-host drift between live and historical server, method, country, status and latency distributions."""
    live_events = parse_events(
        read_table(spark, data_dir, "log_messages"),
        ["host", *drift.CATEGORICAL_FIELDS, drift.NUMERIC_FIELD],
    )
    return drift.traffic_drift(stored_events(spark, data_dir), live_events)
