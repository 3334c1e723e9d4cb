"""Reports on the clients behind bursts, scans and bot traffic."""

from pyspark.sql import DataFrame, SparkSession

from accesswatch.analyses import (
    blocklist,
    bots,
    episodes,
    networks,
    rate_limits,
    scorecard,
)
from accesswatch.sources.tables import read_table, stored_events


def client_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each client's overlapping burst alerts into episodes."""
    return episodes.burst_episodes(stored_events(spark, data_dir))


def burst_client_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each bursting client's network and whether that network is trusted."""
    return networks.bursting_networks(
        stored_events(spark, data_dir), read_table(spark, data_dir, "network_ranges")
    )


def client_blocklist(
    spark: SparkSession, data_dir: str, first_ban_secs: int = 600
) -> DataFrame:
    """Compute escalating bans for untrusted bursting clients, and the requests each ban would have blocked."""
    events = stored_events(spark, data_dir)
    bans = blocklist.ban_periods(
        events, read_table(spark, data_dir, "network_ranges"), first_ban_secs
    )
    return blocklist.ban_impact(events, bans)


def subnet_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts distributed across a /24 subnet whose addresses each stay under the per-client threshold."""
    return networks.subnet_bursts(stored_events(spark, data_dir))


def host_scan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-second windows in which a client requested more than 10 distinct hosts."""
    return bots.host_scans(stored_events(spark, data_dir))


def periodic_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that call a host at regular intervals."""
    return bots.timer_clients(stored_events(spark, data_dir))


def rate_limit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requests per client that a rate limit of 10 per 20 seconds would have rejected."""
    return rate_limits.refusals(stored_events(spark, data_dir))


def coordinated_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected groups of clients that send heavy traffic to the same hosts in the same minutes."""
    return bots.coordinated_groups(stored_events(spark, data_dir))


def client_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from known abusive clients to other clients with failed requests on the same hosts."""
    return bots.propagate_risk(
        stored_events(spark, data_dir), read_table(spark, data_dir, "client_labels")
    )


def detector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each abuse detector's true positives, false negatives and false positives against analyst labels."""
    return scorecard.scorecard(
        stored_events(spark, data_dir), read_table(spark, data_dir, "client_labels")
    )
