"""Plans for maintaining, auditing and querying the raw archive."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from accesswatch.archive import audit, inspection
from accesswatch.archive.metrics import FIRST_DELIVERY, LatencyMetrics
from accesswatch.archive.reports import inspect_archive, summarise_inspection
from accesswatch.archive.store import Archive, as_documents
from accesswatch.functions.periods import epoch_of
from accesswatch.operators.joins import union_all
from accesswatch.sources.tables import POSITION_COLUMNS, read_table, table_path
from accesswatch.sources.topics import ArrivalRange, FolderTopic
from accesswatch.storage.files import Location
from accesswatch.storage.scratch import resolve_output_folder
from accesswatch.streaming.ingest import ArchiveJob
from accesswatch.streaming.runtime import run


def _read_archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_messages")


def _read_live_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_documents(read_table(spark, data_dir, "log_messages"))


def _import_archive(spark: SparkSession, data_dir: str, out_dir: str | None) -> Archive:
    """Open the archive and seed it only if it is new, since reimporting would restore expired documents."""
    archive = Archive(spark, resolve_output_folder(spark, out_dir))
    if not archive.table.version:
        archive.add(_read_archived_documents(spark, data_dir), origin="stored")
    return archive


def archive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived documents per topic."""
    return inspection.count_documents(_read_archived_documents(spark, data_dir))


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in archived payloads to reveal schema drift."""
    return inspection.field_profile(read_table(spark, data_dir, "archived_messages"))


def archive_search(
    spark: SparkSession,
    data_dir: str,
    path_term: str = "admin",
    agent_term: str = "probe",
) -> DataFrame:
    """Find archived documents whose path or user agent contains the corresponding search term."""
    return inspection.search(
        _read_archived_documents(spark, data_dir), path_term, agent_term
    )


def archive_endpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, errors and cache hits per endpoint, using archived fields that the monitors do not read."""
    return inspection.endpoint_report(_read_archived_documents(spark, data_dir))


def archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive per topic partition, counting intact, corrupted, missing and pending messages."""
    return audit.reconcile(
        _read_archived_documents(spark, data_dir), _read_live_documents(spark, data_dir)
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both the topic and the archive."""
    return audit.offset_gaps(
        _read_archived_documents(spark, data_dir), _read_live_documents(spark, data_dir)
    )


def archive_merge_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replays: int = 2
) -> DataFrame:
    """Import the archive and merge the topic into it ``replays`` times. The merge is idempotent."""
    archive = _import_archive(spark, data_dir, out_dir)
    for _ in range(replays):
        archive.add(_read_live_documents(spark, data_dir), origin="added")
    return archive.read().select("doc_id", *POSITION_COLUMNS, "payload", "origin")


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-11-04T22:50:00Z",
) -> DataFrame:
    """Import the archive, expire documents appended before ``cutoff``, and report removed and retained counts."""
    report = _import_archive(spark, data_dir, out_dir).expire(
        epoch_of(cutoff), grace_secs=0
    )
    partitions = (
        _read_archived_documents(spark, data_dir)
        .select("topic", "msg_partition")
        .distinct()
    )
    return report.join(partitions, partitions.columns, "full").fillna(
        {"removed": 0, "kept": 0}
    )


def merge_new_messages_into_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build per-minute latency metrics from the archive, then incrementally merge in new messages from the topic."""
    metrics = LatencyMetrics(spark, resolve_output_folder(spark, out_dir))
    metrics.merge(_read_archived_documents(spark, data_dir))
    metrics.merge(_read_live_documents(spark, data_dir))
    return metrics.read(since_delivery=FIRST_DELIVERY)


def live_archive_inspection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
    pause_at: str = "2025-11-05T00:00:00Z",
    path_term: str = "admin",
    agent_term: str = "probe",
) -> DataFrame:
    """Stream the topic into the archive in two stages split at ``pause_at``, inspecting the archive after each."""
    base_dir = resolve_output_folder(spark, out_dir)
    archive_dir = archive_dir or f"{base_dir}/archive"
    reports_dir = Location(spark, f"{base_dir}/reports")
    archive = _import_archive(spark, data_dir, archive_dir)
    topic = FolderTopic(table_path(data_dir, "log_messages"))
    summaries = []
    previous_report = None
    inspected_version = 0
    for stage, period in enumerate(pairwise([None, epoch_of(pause_at), None]), 1):
        if not (report := reports_dir / f"stage-{stage}").exists():
            run(
                [ArchiveJob(spark, f"{base_dir}/{report.name}", archive_dir)],
                ArrivalRange(topic, *period),
            )
            documents = archive.read()
            new_documents = archive.table.appended_since(inspected_version)
            inspect_archive(
                documents,
                _read_live_documents(spark, data_dir),
                reports_dir,
                report.name,
                path_term,
                agent_term,
                previous_report,
                new_documents,
            )
            previous_report = report
            inspected_version = archive.table.version
        summaries.append(
            summarise_inspection(report).select(lit(stage).alias("stage"), "*")
        )
    return union_all(summaries)
