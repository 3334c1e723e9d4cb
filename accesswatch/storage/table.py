"""A partitioned Parquet table with atomic commits.

Spark's overwrite deletes old files before the new ones are in place, so a job that fails in between loses
rows. Here each write goes to a new folder and is committed by a small version file that lists the active folders::

    <table>/data/write=<tier>-<id>/<partition column>=<value>/*.parquet
    <table>/_versions/<number>.json

Merges use ordinary DataFrame operations and are limited to the partitions affected by the incoming rows.

A table supports one writer at a time and any number of readers. There is no locking between writers, so maintenance
must run inside the writing job or while that job is stopped.
"""

import json
import time
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from accesswatch.session import cached, empty_dataframe
from accesswatch.storage.files import Location, OwnLocation

CombineFn = Callable[[DataFrame], DataFrame]
HighWaterMarks = Mapping[str, int] | None

READER_GRACE_SECS = 3_600
WRITES_PER_TIER = 16

_MAX_VERSIONS = 2**30
# The tier for folders that hold only rewrites of existing rows. Upserts exclude it from tiered compaction.
_REWRITTEN = "rewritten"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _filter_by_partitions(
    folders: Iterable[str], partitions: Iterable[int]
) -> set[str]:
    partition_values = set(partitions)
    return {
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    }


def _filter_by_tier(folders: Iterable[str], tier: int) -> set[str]:
    return {folder for folder in folders if folder.startswith(f"write={tier}-")}


def _partitions_with_min_writes(
    folders: Iterable[str], min_writes: int = 1
) -> set[int]:
    return {
        value
        for value, writes in Counter(map(_parse_partition_value, folders)).items()
        if writes >= min_writes
    }


class Table:
    """A table partitioned by a non-null integer column, with each file sorted by ``sort_by``.

    A write can include ``marks``: named high-water marks that are committed atomically with its rows. Jobs use them
    to track how much input the table reflects, so that the same input is never applied twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.version = 0
        self.marks: dict[str, int] = {}
        self._folders: set[str] = set()
        self._data = Location(spark, f"{path}/data")
        self._versions = Location(spark, f"{path}/_versions")
        self._own: dict[str, OwnLocation] = {}
        self._superseded_at: dict[str, float] = {}
        self.refresh()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table, reading its schema and partition column from the first version file."""
        metadata = json.loads(Location(spark, f"{path}/_versions/1.json").read_text())
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            metadata["partition_by"],
        )

    def refresh(self) -> "Table":
        """Load the latest committed version."""
        if self._version_file(self.version + 1).exists():
            versions = range(1, _MAX_VERSIONS)
            self.version = bisect_left(
                versions,
                True,
                key=lambda version: not self._version_file(version).exists(),
            )
            metadata = json.loads(self._version_file(self.version).read_text())
            self._folders, self.marks = set(metadata["folders"]), metadata["marks"]
        return self

    def partitions(self, min_writes: int = 1) -> set[int]:
        """Return the partitions that consist of at least ``min_writes`` separate writes."""
        return _partitions_with_min_writes(self._folders, min_writes)

    def partitions_of(self, rows: DataFrame | Iterable[Row]) -> set[int]:
        """Return the distinct partition values in ``rows``, one for each folder that writing them would create."""
        if isinstance(rows, DataFrame):
            rows = rows.select(self.partition_by).distinct().collect()
        return {row[self.partition_by] for row in rows}

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the currently loaded version, optionally pruned to the given partitions."""
        return self._scan(
            self._folders
            if partitions is None
            else _filter_by_partitions(self._folders, partitions)
        )

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows added between ``version`` and the loaded version, or None if earlier rows were rewritten."""
        base_folders = (
            set(json.loads(self._version_file(version).read_text())["folders"])
            if version
            else set()
        )
        return (
            self._scan(self._folders - base_folders)
            if base_folders <= self._folders
            else None
        )

    def append(self, rows: DataFrame, marks: HighWaterMarks = None) -> None:
        """Append rows. Equivalent to an :meth:`upsert` that never replaces a row."""
        self.upsert(rows, _identity, marks)

    def upsert(
        self, rows: DataFrame, combine: CombineFn, marks: HighWaterMarks = None
    ) -> None:
        """Upsert rows without rewriting their partitions (merge-on-read). Read the table with :meth:`read_combined`.

        ``combine`` reduces rows to one per key, and must accept its own output as input. Once a partition accumulates
        enough writes in one tier, they are compacted into a single write in the next. A stream can therefore run
        indefinitely: folders per partition and write amplification both grow only logarithmically.
        """
        self._commit(self._write(combine(rows)), marks=marks)
        for tier in count():
            tier_folders = _filter_by_tier(self._folders, tier)
            if not (
                to_compact := _filter_by_partitions(
                    tier_folders,
                    _partitions_with_min_writes(tier_folders, WRITES_PER_TIER),
                )
            ):
                break
            self._commit(
                self._write(combine(self._scan(to_compact)), tier + 1), to_compact
            )

    def merge(
        self, rows: DataFrame, combine: CombineFn, marks: HighWaterMarks = None
    ) -> None:
        """Like :meth:`upsert`, but rewrite the affected partitions (copy-on-write), so that :meth:`read` suffices."""
        with cached(rows):
            to_rewrite = _filter_by_partitions(
                self.refresh()._folders, self.partitions_of(rows)
            )
            self._commit(
                self._write(combine(self._scan(to_rewrite).unionByName(rows))),
                to_rewrite,
                marks,
            )

    def replace(self, rows: DataFrame, also: Iterable[int] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and clear any other partitions listed in ``also``."""
        new_folders = self._write(rows)
        self._commit(
            new_folders,
            _filter_by_partitions(
                self._folders, {*_partitions_with_min_writes(new_folders), *also}
            ),
        )

    def read_combined(self, combine: CombineFn) -> DataFrame:
        """Read one row per key, applying ``combine`` only to partitions with uncompacted upserts."""
        uncompacted = _filter_by_partitions(
            self._folders, self.partitions(min_writes=2)
        )
        return self._scan(self._folders - uncompacted).unionByName(
            combine(self._scan(uncompacted))
        )

    def rewrite(self, partitions: Iterable[int], keep: CombineFn) -> None:
        """Rewrite the given partitions with only the rows that ``keep`` returns."""
        if to_rewrite := _filter_by_partitions(self._folders, partitions):
            self._commit(
                self._write(keep(self._scan(to_rewrite)), _REWRITTEN), to_rewrite
            )

    def compact(self, combine: CombineFn = _identity) -> None:
        """Compact each partition that has multiple writes into a single write of a few large files."""
        self.rewrite(self.refresh().partitions(min_writes=2), combine)

    def remove_superseded(self, grace_secs: float = READER_GRACE_SECS) -> None:
        """Delete folders that this instance wrote and later replaced, after a grace period for in-flight readers."""
        for folder, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= grace_secs:
                self._own.pop(folder).remove()
                del self._superseded_at[folder]

    def unused_folders(self) -> list[str]:
        """List folders that the latest version doesn't reference. They are safe to delete if no job is writing."""
        all_folders = {
            f"{write}/{name}"
            for write in self._data.names()
            for name in (self._data / write).names()
        }
        return [
            f"{self._data.path}/{folder}"
            for folder in sorted(all_folders - self.refresh()._folders)
        ]

    def _version_file(self, version: int) -> Location:
        return self._versions / f"{version}.json"

    def _scan(self, folders: set[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._data.path)
        return reader.parquet(
            *(f"{self._data.path}/{folder}" for folder in sorted(folders))
        ).select(*self.schema.names)

    def _write(self, rows: DataFrame, tier: int | str = 0) -> set[str]:
        """Write rows without committing them. Return the new folders, one per partition."""
        rows = rows.select(*self.schema.names)
        # With AQE, rebalancing produces evenly sized files. Without AQE, one task would get a whole partition.
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            rows = rows.hint("rebalance", self.partition_by)
        target = self._data.new_child(f"write={tier}-")
        sorted_df = rows.sortWithinPartitions(self.partition_by, *self.sort_by)
        sorted_df.write.partitionBy(self.partition_by).parquet(target.path)
        new_folders = {
            f"{target.name}/{partition_dir.name}": partition_dir
            for partition_dir in target.children()
        }
        self._own.update(new_folders)
        return set(new_folders)

    def _commit(
        self, added: set[str], removed: Iterable[str] = (), marks: HighWaterMarks = None
    ) -> None:
        """Commit the next version, unless nothing has changed."""
        removed = set(removed)
        folders = (self._folders - removed) | added
        marks = {**self.marks, **(marks or {})}
        if self.version and (folders, marks) == (self._folders, self.marks):
            return
        layout = {"schema": self.schema.jsonValue(), "partition_by": self.partition_by}
        metadata_json = json.dumps(
            {**layout, "folders": sorted(folders), "marks": marks}
        )
        if not self._versions.add_file(f"{self.version + 1}.json", metadata_json):
            raise RuntimeError(
                f"{self._data.path} has changed since it was opened; it may have only one writer"
            )
        self.version, self._folders, self.marks = self.version + 1, folders, marks
        self._superseded_at.update(
            dict.fromkeys(removed & self._own.keys(), time.monotonic())
        )
        self.remove_superseded()
