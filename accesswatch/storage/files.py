"""File system operations that Spark's readers and writers don't provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the session's Hadoop configuration. Does not support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> Iterator[str]:
        """List the folder's entry names, excluding the hidden ones that Spark's readers ignore."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return (
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Location") -> bool:
        """Rename to ``target`` unless it already exists. Return whether the rename happened."""
        if not target.exists() and self._fs.rename(self._path, target._path):
            return True
        if not target.exists():
            raise OSError(f"could not move {self.path} to {target.path}")
        return False

    def new_child(self, prefix: str) -> "OwnLocation":
        """Return a uniquely named location in this folder."""
        return OwnLocation(self.spark, f"{self.path}/{prefix}{uuid4().hex}")

    @contextmanager
    def draft(self) -> Iterator["OwnLocation"]:
        """Yield a staging location in this folder, hidden from readers. Anything left there is deleted on exit."""
        staging_location = self.new_child("_draft-")
        try:
            yield staging_location
        finally:
            staging_location.remove()

    def next_edition(self) -> "Location":
        """Return the next ``edition=<n>`` folder. Publishing staged output there leaves earlier runs intact."""
        editions = (
            int(name.removeprefix("edition="))
            for name in self.names()
            if name.startswith("edition=")
        )
        return self / f"edition={max(editions, default=0) + 1}"

    def add_file(self, name: str, text: str) -> bool:
        """Atomically create a file in this folder unless it already exists. Return whether it was created."""
        staging_file = self.new_child("_draft-")
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return staging_file.publish_as(self / name)


class OwnLocation(Location):
    """A location created by this process, and therefore the only kind that the library ever deletes."""

    def __truediv__(self, name: str) -> "OwnLocation":
        return OwnLocation(self.spark, f"{self.path}/{name}")

    def children(self) -> list["OwnLocation"]:
        return [self / name for name in self.names()]

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def publish_as(self, target: Location) -> bool:
        """Rename to ``target``, or delete this location if ``target`` exists. Return whether the rename happened."""
        published = self.move_to(target)
        if not published:
            self.remove()
        return published
