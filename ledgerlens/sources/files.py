"""Directory operations on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the cluster's configuration and credentials.

    All methods take paths relative to the directory. None of them deletes or overwrites existing data.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._new_path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root = root.rstrip("/")

    @property
    def is_local(self) -> bool:
        """Whether the path uses the ``file:`` scheme (a local disk or a mounted share)."""
        return self._system.getUri().getScheme() == "file"

    def is_same(self, other: Folder) -> bool:
        return self._system.makeQualified(self._at("")).equals(
            other._system.makeQualified(other._at(""))
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _at(self, name: str):
        return self._new_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def has_content(self, name: str) -> bool:
        """Return whether the path is a file or a non-empty directory."""
        return self._system.isFile(self._at(name)) or bool(self.names(f"{name}/*"))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a path whose last component is a glob pattern."""
        matches = self._system.globStatus(self._at(pattern))
        if not matches:
            return []
        # Fetching the listing as a single string takes a few JVM calls in total instead of several per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if the path does not exist."""
        return (
            self._system.getContentSummary(self._at(name)).getLength()
            if self.exists(name)
            else 0
        )

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def write_once(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` with a hidden staging path, then rename it to ``name``. Do nothing if ``name`` exists."""
        if not self.exists(name):
            staging_name = _temp_name(name)
            write(self.path(staging_name))
            self.move(staging_name, name)

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file, raising an error if it already exists."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, name: str, text: str) -> bool:
        """Atomically create a small file if absent, returning True on success. Only one concurrent writer succeeds."""
        staging_name = _temp_name(name)
        if not self.is_local:
            self.write_text(staging_name, text)
            created = not self.exists(name) and self._system.rename(
                self._at(staging_name), self._at(name)
            )
            self._system.delete(self._at(staging_name), False)
            return created
        # A local rename would overwrite an existing file, whereas creating a hard link fails.
        staging_path, target_path = (
            Path(self._system.pathToFile(self._at(n)).getPath())
            for n in (staging_name, name)
        )
        staging_path.parent.mkdir(parents=True, exist_ok=True)
        staging_path.write_text(text, "utf-8")
        try:
            target_path.hardlink_to(staging_path)
        except FileExistsError:
            return False
        finally:
            staging_path.unlink()
        return True

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A uniquely named directory, created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/ledgerlens-{uuid.uuid4().hex}")
        self.make_folder("")
        self._system.deleteOnExit(self._at(""))

    def remove(self, name: str) -> None:
        self._system.delete(self._at(name), True)


def _temp_name(name: str) -> str:
    """Return a unique name in the same directory, prefixed with an underscore so that Spark readers ignore it."""
    parent, separator, _ = name.rpartition("/")
    return f"{parent}{separator}_{uuid.uuid4().hex}"
