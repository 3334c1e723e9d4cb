"""Rotated access-log files with one JSON record per line, plain or compressed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from accesswatch.sources.events import decode_records
from accesswatch.sources.topics import DEFAULT_BATCH_BYTES, file_stream_options


@dataclass(frozen=True)
class LogFiles:
    """A folder of completed log files. Files are tracked by path, so they must not be renamed or appended to."""

    path: str
    max_bytes_per_batch: int | None = DEFAULT_BATCH_BYTES

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream untyped records with timestamps in ``ts_text``. Malformed lines yield nulls; blanks are skipped."""
        lines = spark.readStream.options(
            **file_stream_options(self.max_bytes_per_batch)
        ).text(self.path)
        return decode_records(lines.filter(trim("value") != "")).drop(
            "value", "is_object"
        )
