"""A changelog sink that stores the output of each micro-batch of a streaming query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from accesswatch.operators.ranks import latest_per_key
from accesswatch.session import empty_dataframe, get_streaming_query_id
from accesswatch.storage.files import Location


class Changelog:
    """A file-based sink with one ``batch_id=<n>`` folder per micro-batch.

    Spark's built-in file sink doesn't support update mode. This sink writes each batch to a staging folder and then
    renames it, so writes are atomic and retries are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.folder = Location(spark, path)
        self.schema = schema
        self.file_format = file_format

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the changelog. Use as the ``foreachBatch`` callback."""
        self._claim(get_streaming_query_id(batch_df.sparkSession))
        # Fully compute a retried batch even if it was already written, since that is what commits its state.
        staging_dir = self.folder.new_child("_draft-")
        batch_df.write.format(self.file_format).save(staging_dir.path)
        staging_dir.publish_as(self.folder / f"batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Read all emitted rows with their ``batch_id``."""
        spark = self.folder.spark
        schema = f"{self.schema}, batch_id bigint"
        if not any(self.folder.names()):
            return empty_dataframe(spark, schema)
        return spark.read.format(self.file_format).schema(schema).load(self.folder.path)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest emitted row for each key."""
        return latest_per_key(self.read(), keys, ["batch_id"]).drop("batch_id")

    def _claim(self, query_id: str) -> None:
        """Bind the folder to one query ID. A new checkpoint restarts batch IDs at 0, which would look like retries."""
        query_id_file = self.folder / "_query_id"
        if not query_id_file.exists():
            self.folder.add_file("_query_id", query_id)
        if query_id_file.read_text() != query_id:
            raise RuntimeError(
                f"{self.folder.path} was written under another checkpoint; use a new folder"
            )
