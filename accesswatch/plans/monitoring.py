"""Plans for parsing logs and running the four monitors over historical data."""

from pyspark.sql import DataFrame, SparkSession

from accesswatch.monitors.backfill import backfill, export_messages
from accesswatch.monitors.rules import (
    CLIENT_BURSTS,
    COUNTRY_SUCCESSES,
    HOST_ERRORS,
    HOST_LATENCY,
    to_common_schema,
)
from accesswatch.monitors.tuning import sweep_thresholds
from accesswatch.operators.joins import union_all
from accesswatch.sources.events import FIELDS, parse_messages
from accesswatch.sources.tables import (
    POSITION_COLUMNS,
    read_table,
    stored_events,
    read_stored_records,
)
from accesswatch.storage.scratch import resolve_output_folder


def type_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the status, request time and timestamp of every stored record. Unparseable values become null."""
    return read_stored_records(spark, data_dir)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed fields alongside their topic position. Malformed messages yield nulls."""
    return parse_messages(read_table(spark, data_dir, "log_messages")).select(
        *POSITION_COLUMNS, *FIELDS, "event_sec"
    )


def client_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-second windows in which a client sent more than 10 requests."""
    return CLIENT_BURSTS.evaluate(stored_events(spark, data_dir))


def host_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-second windows in which a host served more than 15 4xx responses."""
    return HOST_ERRORS.evaluate(stored_events(spark, data_dir))


def country_success_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 2xx responses per country and minute."""
    return COUNTRY_SUCCESSES.evaluate(stored_events(spark, data_dir))


def host_latency_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per host and minute."""
    return HOST_LATENCY.evaluate(stored_events(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the client burst and host error alerts that would have fired at each of several thresholds."""
    events = stored_events(spark, data_dir)
    return union_all(
        sweep_thresholds(events, monitor) for monitor in (CLIENT_BURSTS, HOST_ERRORS)
    )


def encode_result_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all four monitors' results as JSON Lines, and return the messages of the three count-based monitors."""
    messages = export_messages(
        stored_events(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return union_all(
        messages[monitor] for monitor in (CLIENT_BURSTS, HOST_ERRORS, COUNTRY_SUCCESSES)
    )


def backfill_monitors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill a table for each monitor from the raw archive, and return the union of the four tables."""
    tables = backfill(
        read_table(spark, data_dir, "archived_messages"),
        resolve_output_folder(spark, out_dir),
    )
    return union_all(
        to_common_schema(table.read(), monitor, ["topic"])
        for monitor, table in tables.items()
    )
