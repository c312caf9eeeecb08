"""Path utilities for the Hadoop file system that the Spark session is configured to use."""

import json
import re
import tempfile
import uuid
from dataclasses import dataclass
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaMember, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_DRAFT_PREFIX = "_draft-"
_SCHEME_AND_AUTHORITY = re.compile("(?:[^/:]+:)?(?://[^/]*)?")


@lru_cache(maxsize=16)
def _get_hadoop_handles(spark: SparkSession, root: str) -> tuple[JavaObject, JavaClass]:
    """Return a root's FileSystem and the Path class. Cached, as lookup costs more than a rename."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class(root).getFileSystem(hadoop_conf), path_class


@lru_cache(maxsize=16)
def _get_listing_methods(spark: SparkSession) -> tuple[JavaMember, JavaMember]:
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    return (
        file_util.stat2Paths,
        getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString,
    )


def _statuses_to_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Convert a FileStatus array to paths in bulk, avoiding several Py4J calls per entry."""
    if statuses is None:
        return []
    to_paths, to_string = _get_listing_methods(spark)
    # The format is "{hdfs://a/b,hdfs://a/c}". Splitting is safe as Hadoop forbids colons in names.
    joined_paths = to_string(to_paths(statuses))[1:-1]
    return re.split(r",(?=[\w+.-]+:/)", joined_paths) if joined_paths else []


@dataclass(frozen=True)
class Location:
    """A file or folder that is accessible from every node in the cluster."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        root = _SCHEME_AND_AUTHORITY.match(self.path)[0] + "/"
        file_system, path_class = _get_hadoop_handles(self.spark, root)
        return file_system, path_class(self.path)

    def parent(self) -> "Location":
        """Return the parent folder."""
        return Location(self.spark, self.qualified().rpartition("/")[0] + "/")

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names in this folder, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        paths = _statuses_to_paths(self.spark, file_system.listStatus(path))
        return sorted(path.rpartition("/")[2] for path in paths)

    def visible_names(self) -> list[str]:
        """Return ``names``, excluding those that Spark treats as hidden."""
        return [
            name
            for name in self.names()
            if not name.startswith(".") and (not name.startswith("_") or "=" in name)
        ]

    def has_match(self, glob: str) -> bool:
        """Return whether anything in this folder matches a relative glob."""
        file_system, pattern = (self / glob)._resolve()
        return bool(file_system.globStatus(pattern))

    def matches(self, glob: str) -> list[str]:
        """Return the relative paths that match a relative glob."""
        file_system, pattern = (self / glob)._resolve()
        paths = _statuses_to_paths(self.spark, file_system.globStatus(pattern))
        return ["/".join(path.split("/")[-len(glob.split("/")) :]) for path in paths]

    def draft(self) -> "Location":
        """Return a unique staging path in this folder, hidden from Spark readers."""
        return self / f"{_DRAFT_PREFIX}{uuid.uuid4().hex}"

    def drafts(self) -> list["Location"]:
        """Return the unpublished staging paths in this folder."""
        return [self / name for name in self.names() if name.startswith(_DRAFT_PREFIX)]

    def publish_as(self, target: "Location") -> None:
        """Atomically rename this file or folder to ``target``. Never overwrites."""
        file_system, source = self._resolve()
        _, destination = target._resolve()
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def try_rename(self, target: "Location") -> bool:
        """Attempt a rename that may race with other jobs, and return whether it succeeded."""
        file_system, source = self._resolve()
        try:
            return file_system.rename(source, target._resolve()[1])
        except Py4JJavaError as error:
            if "FileNotFoundException" not in error.java_exception.toString():
                raise
            return False

    def make_folder(self, private: bool = False) -> None:
        """Create this folder and any missing parents. ``private`` makes the folder owner-only."""
        file_system, path = self._resolve()
        file_system.mkdirs(path.getParent() if private else path)
        if private:
            permission = getattr(
                self.spark._jvm, "org.apache.hadoop.fs.permission.FsPermission"
            )
            file_system.mkdirs(path, permission("700"))

    def write_text(self, text: str) -> None:
        """Create a small text file. Never overwrites."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Never overwrites."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


@dataclass(frozen=True)
class VersionedSetting:
    """A small JSON value stored with its full version history."""

    location: Location

    def read(self) -> dict | None:
        """Return the latest value, or ``None`` if none has been written."""
        names = self.location.visible_names()
        return json.loads((self.location / names[-1]).read_text()) if names else None

    def write(self, value: dict) -> None:
        """Atomically write ``value`` as a new version."""
        staging_file = self.location.draft()
        version = len(self.location.visible_names()) + 1
        staging_file.write_text(json.dumps(value))
        staging_file.publish_as(self.location / f"{version:08d}.json")


class Scratch(Location):
    """A new folder under ``spark.checkpoint.dir`` that only its owner may open.

    It is removed at the end of its ``with`` block if it has one, and else with the application.
    For files that are to be renamed into some folder, it is made as a draft ``beside`` that.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, beside: Location | None = None
    ) -> None:
        parent = (
            beside.parent()
            if beside
            else Location(spark, _get_shared_scratch_folder(spark))
        )
        prefix = _DRAFT_PREFIX if beside else "askveil-"
        super().__init__(spark, (parent / f"{prefix}{purpose}-{uuid.uuid4().hex}").path)
        file_system, path = self._resolve()
        self.make_folder(private=True)
        file_system.deleteOnExit(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def _get_shared_scratch_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
