"""Document storage. A document is a message's text, keyed by its position (topic, partition and offset)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from accesswatch.functions.documents import document_id, message_text
from accesswatch.functions.periods import arrival_sec
from accesswatch.sources.tables import DOCUMENT_SCHEMA, POSITION_COLUMNS
from accesswatch.storage.positions import append_new_positions, with_segment
from accesswatch.storage.scratch import materialize
from accesswatch.storage.table import READER_GRACE_SECS, Table


def as_documents(messages: DataFrame) -> DataFrame:
    """Decode message bytes into ``payload`` text. Payloads are not parsed, so nothing is dropped or rejected."""
    return messages.select(
        *POSITION_COLUMNS, "appended_at", message_text(col("value")).alias("payload")
    )


class Archive:
    """A table with at most one document per position."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            f"{DOCUMENT_SCHEMA}, origin string, segment bigint",
            "segment",
            POSITION_COLUMNS,
        )

    def add(self, documents: DataFrame, origin: str) -> None:
        """Idempotently append the documents at new positions, labelled with their ``origin``."""
        append_new_positions(
            self.table, with_segment(documents).withColumn("origin", lit(origin))
        )

    def read(self) -> DataFrame:
        """Return all documents with their ``doc_id``."""
        return (
            self.table.refresh()
            .read()
            .select(document_id().alias("doc_id"), "*")
            .drop("segment")
        )

    def expire(
        self, cutoff_sec: int, grace_secs: float = READER_GRACE_SECS
    ) -> DataFrame:
        """Delete documents appended before ``cutoff_sec`` (epoch seconds) and compact small files.

        The caller must be the archive's only writer. Returns the ``removed`` and ``kept`` document counts and the
        retained offset range per topic partition. ``grace_secs`` is passed to :meth:`Table.remove_superseded`.
        """
        is_expired = arrival_sec() < cutoff_sec
        expired_counts = (
            self.table.refresh()
            .read()
            .groupBy("topic", "msg_partition", "segment")
            .agg(count_if(is_expired).alias("removed"))
        )
        expired_counts = materialize(expired_counts, "census")
        affected_partitions = self.table.partitions_of(
            expired_counts.filter("removed > 0")
        )
        self.table.rewrite(affected_partitions, keep=lambda df: df.filter(~is_expired))
        self.table.compact()
        self.table.remove_superseded(grace_secs)

        partition_key = ["topic", "msg_partition"]
        documents = self.table.read()
        retained_stats = documents.groupBy(*partition_key).agg(
            count("*").alias("kept"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        return (
            expired_counts.groupBy(*partition_key)
            .agg(F.sum("removed").alias("removed"))
            .join(retained_stats, partition_key, "left")
            .fillna({"kept": 0})
        )
