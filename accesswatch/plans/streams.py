"""Plans that run streaming jobs over a stored topic until all available messages are processed.

Most jobs are order-independent and read the table in place. For jobs that depend on arrival order, the table is
replayed in micro-batches of ``period_secs``. Rerunning a job with the same ``out_dir`` processes only new messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from accesswatch.archive.inspection import count_documents
from accesswatch.functions.periods import HOUR
from accesswatch.monitors.audit import audit_results
from accesswatch.monitors.backfill import parse_archived_events
from accesswatch.monitors.rules import (
    CLIENT_BURSTS,
    COUNTRY_SUCCESSES,
    HOST_ERRORS,
    HOST_LATENCY,
    to_common_schema,
)
from accesswatch.operators.joins import union_all
from accesswatch.sources.tables import read_table, stored_events, table_path
from accesswatch.sources.topics import FolderTopic
from accesswatch.storage.scratch import resolve_output_folder
from accesswatch.streaming.aggregates import (
    ActiveClientsJob,
    LateAlertsJob,
    SuccessHistoryJob,
)
from accesswatch.streaming.closed_minutes import ClosedMinutesJob
from accesswatch.streaming.ingest import ArchiveJob, IngestJob, ResendFilterJob
from accesswatch.streaming.monitors import MonitorJob, create_standard_jobs
from accesswatch.streaming.notifications import NotificationJob
from accesswatch.streaming.retries import RetryRecoveryJob
from accesswatch.streaming.runtime import StreamJob, replay, run
from accesswatch.streaming.sessions import SessionJob
from accesswatch.streaming.silences import SilenceJob
from accesswatch.streaming.thresholds import HostLimitJob, LearnedErrorJob
from accesswatch.streaming.upserts import (
    ClientDocumentsJob,
    LatestResultsJob,
    UpsertJob,
)


def _open_table_topic(data_dir: str, table: str = "log_messages") -> FolderTopic:
    return FolderTopic(table_path(data_dir, table))


def _run_to_completion(job: StreamJob, data_dir: str) -> DataFrame:
    run([job], _open_table_topic(data_dir))
    return job.results()


def _run_upsert_job(job: UpsertJob, data_dir: str, table: str) -> DataFrame:
    run([job], _open_table_topic(data_dir, table))
    job.compact()
    return job.results()


def _run_replay(job: StreamJob, data_dir: str, period_secs: int) -> DataFrame:
    replay(job, read_table(job.spark, data_dir, "log_messages"), period_secs)
    return job.results()


def _run_standard_jobs(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[list[MonitorJob], ArchiveJob]:
    monitor_jobs, archive_job = create_standard_jobs(
        spark, resolve_output_folder(spark, out_dir)
    )
    run([*monitor_jobs, archive_job], _open_table_topic(data_dir))
    return monitor_jobs, archive_job


def stream_client_burst_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an alert for each 20-second window in which a client sent more than 10 requests."""
    return _run_to_completion(
        MonitorJob(spark, resolve_output_folder(spark, out_dir), CLIENT_BURSTS),
        data_dir,
    )


def stream_host_error_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an alert for each 30-second window in which a host served more than 15 4xx responses."""
    return _run_to_completion(
        MonitorJob(spark, resolve_output_folder(spark, out_dir), HOST_ERRORS), data_dir
    )


def stream_country_success_per_minute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the running count of 2xx responses per country and minute."""
    return _run_to_completion(
        MonitorJob(spark, resolve_output_folder(spark, out_dir), COUNTRY_SUCCESSES),
        data_dir,
    )


def stream_host_latency_per_minute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the running mean latency per host and minute."""
    return _run_to_completion(
        MonitorJob(spark, resolve_output_folder(spark, out_dir), HOST_LATENCY), data_dir
    )


def stream_archive_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every raw message exactly once, keyed by topic, partition and offset."""
    return _run_to_completion(
        ArchiveJob(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def run_all_monitors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the four monitors and the archive job concurrently, and return monitor results and document counts."""
    monitor_jobs, archive_job = _run_standard_jobs(spark, data_dir, out_dir)
    results = union_all(
        to_common_schema(job.results(), job.monitor) for job in monitor_jobs
    )
    document_counts = count_documents(archive_job.results()).select(
        lit(archive_job.name).alias("monitor"),
        col("topic").alias("group_key"),
        col("count").cast("double").alias("measure"),
    )
    return results.unionByName(
        document_counts, allowMissingColumns=True
    ).withColumnRenamed("monitor", "job")


def live_results_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the five standard jobs until caught up, and count mismatches between published results and the archive."""
    monitor_jobs, archive_job = _run_standard_jobs(spark, data_dir, out_dir)
    events = parse_archived_events(archive_job.results())
    return union_all(
        audit_results(job.results(), events, job.monitor) for job in monitor_jobs
    )


def stream_bounded_state_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness_secs: int = 600,
    period_secs: int = HOUR,
) -> DataFrame:
    """Publish host 4xx alerts with bounded state, dropping events that exceed the allowed lateness."""
    job = MonitorJob(
        spark,
        resolve_output_folder(spark, out_dir),
        HOST_ERRORS,
        lateness_secs=lateness_secs,
    )
    return _run_replay(job, data_dir, period_secs)


def stream_closed_minutes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_secs: int = HOUR,
) -> DataFrame:
    """Append each host's one-minute window once it is final, and route late events to a side output."""
    return _run_replay(
        ClosedMinutesJob(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        period_secs,
    )


def stream_update_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the changelog of per-country success counts, replayed in 15-minute micro-batches."""
    job = SuccessHistoryJob(spark, resolve_output_folder(spark, out_dir))
    return _run_replay(job, data_dir, job.period_secs)


def stream_late_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the burst alerts updated or triggered by late-arriving messages."""
    return _run_to_completion(
        LateAlertsJob(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_alert_notifications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_secs: int = HOUR,
) -> DataFrame:
    """Emit burst notifications, throttled to one per client every five minutes."""
    return _run_replay(
        NotificationJob(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        period_secs,
    )


def stream_host_limit_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit host 4xx alerts using the per-host limit in effect at the time."""
    limits = read_table(spark, data_dir, "host_limits")
    return _run_to_completion(
        HostLimitJob(spark, resolve_output_folder(spark, out_dir), limits), data_dir
    )


def stream_learned_error_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn each host's baseline 4xx rate from historical data, and score each minute of live traffic against it."""
    job = LearnedErrorJob(spark, resolve_output_folder(spark, out_dir))
    job.learn(stored_events(spark, data_dir))
    return _run_to_completion(job, data_dir)


def stream_approx_active_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct clients per country over five-minute windows with a one-minute hop."""
    return _run_to_completion(
        ActiveClientsJob(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_silent_servers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_secs: int = HOUR,
) -> DataFrame:
    """Detect gaps of more than two minutes in each server's messages, including ongoing gaps."""
    return _run_replay(
        SilenceJob(spark, resolve_output_folder(spark, out_dir)), data_dir, period_secs
    )


def stream_client_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise each client's requests with a five-minute inactivity gap."""
    return _run_to_completion(
        SessionJob(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_retry_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each 5xx response with the seconds until the client successfully retried the request."""
    return _run_to_completion(
        RetryRecoveryJob(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_ingest_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid messages into a typed table, quarantine the rest, and return the outcome per topic position."""
    return _run_to_completion(
        IngestJob(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_drop_resent_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate resent messages, store the unique requests, and count them per minute and host."""
    return _run_to_completion(
        ResendFilterJob(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_upsert_client_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each client's latest request into a table."""
    return _run_upsert_job(
        ClientDocumentsJob(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        "log_messages",
    )


def stream_upsert_latest_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest published value for each window and key into a table."""
    return _run_upsert_job(
        LatestResultsJob(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        "published_updates",
    )
