"""Shared storage: folders on any Hadoop file system, and durable intermediate results.

Intermediate results are written to the folder set by ``spark.checkpoint.dir``, never to an
executor's local disk, so they survive executor loss.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._gateway.jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def names(self, subfolder: str = ".") -> list[str]:
        """List the sorted entry names in the folder or a subfolder; empty if it does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._entry(subfolder))
        paths = self._gateway.jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return sorted(
            path.rpartition("/")[2]
            for path in _fetch_path_strings(self._gateway, paths)
        )

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as created by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def publish(self, name: str, text: str = "") -> None:
        """Create a small file atomically; fail if it already exists."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._files.create(self._entry(temp_name), False)) as file:
            file.write(text.encode())
        self.rename(temp_name, name)
        self._made.add(name)

    def read_text(self, name: str) -> str:
        """Read a small file as a string."""
        with closing(self._files.open(self._entry(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry within the folder; fail if the target already exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._entry(name), target):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def made(self, name: str) -> bool:
        """Return whether this instance created the entry."""
        return name in self._made

    def remove(self, name: str) -> None:
        """Delete an entry; raise ``ValueError`` unless this instance created it."""
        if not self.made(name):
            raise ValueError(
                f"refusing to remove {self.path}/{name}: it was made elsewhere"
            )
        self._files.delete(self._entry(name), True)
        self._made.remove(name)

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a subfolder that is removed when Spark exits, and return its path."""
        name = self.new_name(prefix)
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)


def list_input_files(frame: DataFrame) -> list[str]:
    """Return a DataFrame's input files, reusing Spark's existing file listing."""
    return _fetch_path_strings(
        frame.sparkSession.sparkContext._gateway, frame._jdf.inputFiles()
    )


def _fetch_path_strings(gateway, java_array) -> list[str]:
    """Fetch paths from the JVM as one string; a Py4J call per path is slow for large folders."""
    objects = gateway.new_array(gateway.jvm.java.lang.Object, len(java_array))
    gateway.jvm.java.lang.System.arraycopy(java_array, 0, objects, 0, len(java_array))
    joined = gateway.jvm.org.apache.commons.lang3.StringUtils.joinWith("\0", objects)
    return joined.split("\0") if joined else []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    It may be left unconfigured only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="bidloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path in the shared folder that does not exist yet.

    It is removed when the enclosing ``scratch_scope`` ends, or otherwise when Spark exits.
    """
    if (scope := _SCOPE.get()) is not None:
        return f"{scope}/{name}-{uuid.uuid4().hex}"
    return f"{Folder(spark, get_shared_folder(spark)).temporary_subfolder('bidloom')}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created in the ``with`` block on exit, so streams do not leak them."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = shared_folder.new_name("bidloom")
    token = _SCOPE.set(f"{shared_folder.path}/{name}")
    try:
        yield
    finally:
        _SCOPE.reset(token)
        shared_folder.remove(name)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame like ``checkpoint``, but as Parquet for accurate size statistics.

    A later join then broadcasts the result if it is small enough and shuffles it otherwise.
    """
    path = make_scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a ``with`` block, then unpersist it."""
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()
