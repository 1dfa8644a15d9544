"""Hadoop file system helpers for work directories and atomic output commits.

Only a `StagingDir` can be deleted, and it is always a new directory created by the current run.
"""

import atexit
import shutil
import tempfile
from contextlib import closing
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, accessible to all executors.

    On a cluster, it must be configured with `spark.checkpoint.dir`. In local mode, it defaults
    to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="offblock-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_dir_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, without creating it."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def fail_if_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the output directory exists, so that a job can fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"the output folder {path} already exists")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to, for non-Spark readers."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if `path` exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def entries(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in `folder` that match a glob, or `[]` if `folder` is missing."""
    fs, hadoop_path = _locate(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


class StagingDir:
    """A staging directory under `parent`, hidden from readers until `publish` renames it.

    Used as a context manager, it is deleted on exit unless it was published. Publishing is a
    single rename, so it requires atomic directory renames, as Spark checkpoints do.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._published = False
        self._path = f"{parent}/_draft-{uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory path to write to."""
        return self._path

    def publish(self, name: str) -> bool:
        """Rename the directory to `parent/name`. If that exists, do nothing and return False."""
        target = f"{self._parent}/{name}"
        fs, hadoop_path = _locate(self._spark, target)
        if fs.exists(hadoop_path):
            return False
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(_locate(self._spark, self._path)[1], hadoop_path):
            raise OSError(f"could not rename {self._path} to {target}")
        self._path, self._published = target, True
        return True

    def remove(self) -> None:
        """Delete the directory recursively, even if it has been published."""
        fs, hadoop_path = _locate(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._published:
            self.remove()


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`. PySpark has no public API for these."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
