"""Reports on traffic volume, traffic sources and log delivery lag."""

from pyspark.sql import DataFrame, SparkSession

from accesswatch.analyses import delivery, outages, sketches, traffic
from accesswatch.sources.events import parse_events
from accesswatch.sources.tables import read_table, stored_events, read_stored_records
from accesswatch.storage.scratch import resolve_output_folder


def hopping_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per server over 30-minute windows with a five-minute hop."""
    return traffic.server_load(stored_events(spark, data_dir))


def server_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per server."""
    return traffic.peak_concurrency(stored_events(spark, data_dir))


def top_clients_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five clients by request count per host and day."""
    return traffic.top_clients(stored_events(spark, data_dir))


def traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by country, server, method and status, including all subtotals."""
    return traffic.breakdown(stored_events(spark, data_dir))


def new_and_returning_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each host's daily clients, including how many are new or returning from the previous day."""
    return traffic.client_turnover(stored_events(spark, data_dir))


def country_success_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a country's success count dropped by more than 50% day over day."""
    return outages.success_drops(stored_events(spark, data_dir))


def sample_requests_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted stratified sample of up to 20 records per host and status."""
    return traffic.stratified_sample(read_stored_records(spark, data_dir))


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily client sketches per host, and use them to estimate distinct clients per day and overall."""
    sketch_store = sketches.ClientSketches(spark, resolve_output_folder(spark, out_dir))
    sketch_store.update(stored_events(spark, data_dir))
    return sketch_store.estimates()


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter clients with over 1% of an hour's requests, using a bounded number of counters."""
    return sketches.heavy_hitter_clients(stored_events(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between event time and topic arrival per server and ten-minute window."""
    return delivery.lag_profile(
        parse_events(read_table(spark, data_dir, "log_messages"), ["server"])
    )


def lateness_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events at risk of being dropped under each of several watermark delays."""
    return delivery.watermark_loss_curve(
        parse_events(read_table(spark, data_dir, "log_messages"), [])
    )
