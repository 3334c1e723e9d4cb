"""Archive inspection reports: search results, a field profile and an audit of the current archive, saved together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when
from pyspark.sql.types import StructType

from accesswatch.archive.audit import summarise_partitions, reconcile
from accesswatch.archive.inspection import combine_profiles, field_profile, search
from accesswatch.session import run_in_parallel
from accesswatch.storage.files import Location

_PARTITION_KEY = ["topic", "msg_partition"]
_SUMMARY_INPUT_SCHEMA = (
    "topic string, msg_partition int, doc_id string, json_type string,"
    " documents bigint, missing_offsets bigint, pending bigint"
)


def inspect_archive(
    documents: DataFrame,
    live: DataFrame,
    reports_dir: Location,
    name: str,
    path_term: str,
    agent_term: str,
    previous_report: Location | None = None,
    new_documents: DataFrame | None = None,
) -> None:
    """Atomically write the Parquet tables ``found``, ``fields`` and ``audit`` to ``reports_dir / name``.

    The audit compares the archived ``documents`` with the ``live`` ones in the topic. The archive is not modified.

    For an incremental run, pass both ``previous_report`` and ``new_documents``. Only the new documents are parsed, and
    their search hits and field profile are merged with that report's. The search terms must be the same, and
    ``new_documents`` must be the only change to the archive since that report. The audit always reads all documents.
    """
    is_incremental = previous_report is not None and new_documents is not None
    unparsed = new_documents if is_incremental else documents
    hits = search(unparsed, path_term, agent_term, keep=_PARTITION_KEY)
    profile = field_profile(unparsed, within=_PARTITION_KEY)
    if is_incremental:
        hits = hits.unionByName(
            _read_report_tables(previous_report, ["found"], hits.schema)
        )
        profile = combine_profiles(
            profile.unionByName(
                _read_report_tables(previous_report, ["fields"], profile.schema)
            ),
            within=_PARTITION_KEY,
        )
    # One row per topic partition, collected once for both joins. Broadcast to avoid shuffling the topic by partition.
    partition_stats = broadcast(
        reports_dir.spark.createDataFrame(summarise_partitions(documents).toArrow())
    )
    audit = reconcile(documents, live, partition_stats).join(
        partition_stats.drop("archived_to"), _PARTITION_KEY, "left"
    )
    tables = {
        "found": hits,
        "fields": profile,
        "audit": audit.fillna({"documents": 0, "missing_offsets": 0}),
    }
    with reports_dir.draft() as staging_dir:
        run_in_parallel(
            reports_dir.spark,
            lambda table: tables[table].write.parquet((staging_dir / table).path),
            tables,
        )
        staging_dir.publish_as(reports_dir / name)


def summarise_inspection(report: Location) -> DataFrame:
    """Summarise a saved report with one row per topic partition that has archived documents."""
    is_audit_row = col("pending").isNotNull()
    return (
        _read_report_tables(report, ["found", "fields", "audit"], _SUMMARY_INPUT_SCHEMA)
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.max(when(is_audit_row, col("documents"))).alias("documents"),
            count("doc_id").alias("hits"),
            count("json_type").alias("fields"),
            F.max("missing_offsets").alias("missing_offsets"),
            F.max("pending").alias("pending"),
        )
        .filter("documents > 0")
    )


def _read_report_tables(
    report: Location, tables: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read the given report tables into one DataFrame, filling missing columns with nulls."""
    return report.spark.read.schema(schema).parquet(
        *((report / table).path for table in tables)
    )
