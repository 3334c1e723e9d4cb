"""Batch backfills of monitor results for data that the streaming jobs missed or processed incorrectly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from accesswatch.functions.periods import DAY, floor_to
from accesswatch.monitors.messages import encode_results
from accesswatch.monitors.rules import MONITORS, Monitor
from accesswatch.session import run_in_parallel
from accesswatch.sources.events import parse_messages, timed
from accesswatch.storage.files import Location
from accesswatch.storage.scratch import materialize
from accesswatch.storage.table import Table


def parse_archived_events(
    documents: DataFrame, monitors: Sequence[Monitor] = MONITORS
) -> DataFrame:
    """Parse archived documents into events. Parsing dominates the cost, so it is done once for all monitors."""
    fields = sorted({field for monitor in monitors for field in monitor.fields})
    parsed = parse_messages(documents, fields, "payload").select(
        "topic", "event_sec", *fields
    )
    return timed(materialize(parsed, "events"))


def backfill(
    documents: DataFrame, output_dir: str, monitors: Sequence[Monitor] = MONITORS
) -> dict[Monitor, Table]:
    """Rebuild one table per monitor from archived documents, grouping by topic and overwriting existing results."""
    spark = documents.sparkSession
    events = parse_archived_events(documents, monitors)

    def rebuild_table(monitor: Monitor) -> Table:
        results = monitor.evaluate(events, within=["topic"]).withColumn(
            "day_start", floor_to("window_start", DAY)
        )
        table = Table(
            spark, f"{output_dir}/{monitor.name}", results.schema, "day_start"
        )
        table.replace(results, also=table.partitions())
        return table

    return dict(zip(monitors, run_in_parallel(spark, rebuild_table, monitors)))


def export_messages(
    events: DataFrame, output_dir: str, monitors: Sequence[Monitor] = MONITORS
) -> dict[Monitor, DataFrame]:
    """Write each monitor's final messages as JSON Lines to ``<output_dir>/edition=<n>/<name>`` and read them back."""
    spark = events.sparkSession
    export_root = Location(spark, output_dir)
    with export_root.draft() as staging_dir:

        def write_messages(monitor: Monitor) -> None:
            encode_results(monitor.evaluate(events), monitor).write.text(
                (staging_dir / monitor.name).path
            )

        run_in_parallel(spark, write_messages, monitors)
        staging_dir.publish_as(version_dir := export_root.next_edition())
    return {
        monitor: spark.read.text((version_dir / monitor.name).path).select(
            lit(monitor.name).alias("monitor"), "value"
        )
        for monitor in monitors
    }
