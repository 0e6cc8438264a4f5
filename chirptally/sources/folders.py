"""Folder utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import atexit
import copy
import tempfile
import uuid
from contextlib import closing, suppress
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Chunk size for sending file content to the JVM.
_WRITE_BYTES = 1 << 20


class OwnFolder:
    """A folder with a unique random name, owned by this process.

    The library only ever deletes these folders, so cleanup cannot remove a caller's data.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._spark = spark
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def move(self, target_path: str, subpath: str = "") -> "OwnFolder | None":
        """Move this folder or its ``subpath`` to ``target_path``; return ``None`` if that exists."""
        moved = copy.copy(self)
        moved.name, moved.path = target_path.rpartition("/")[2], target_path
        _, moved._location = _resolve_hadoop_path(self._spark, target_path)
        if self._file_system.exists(moved._location):
            return None
        rename(self._spark, self.path + subpath, target_path)
        return moved

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


_scratch_roots: dict[str, OwnFolder] = {}


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a new scratch folder that all executors can access. It is deleted at process exit."""
    checkpoint_dir = get_checkpoint_folder(spark)
    new_root = OwnFolder(spark, checkpoint_dir, "chirptally")
    root = _scratch_roots.setdefault(checkpoint_dir, new_root)
    if root is new_root:
        atexit.register(_remove_at_exit, root)
    return OwnFolder(spark, root.path, prefix)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the temp folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder to ``new_path``, which must not already exist."""
    file_system, target = _resolve_hadoop_path(spark, new_path)
    if not file_system.exists(parent := target.getParent()):
        file_system.mkdirs(parent)
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, path)[1], target
    ):
        raise OSError(f"could not move {path} to {new_path}")


def write_shared_file(
    spark: SparkSession, prefix: str, suffix: str, content: bytes
) -> str:
    """Write a uniquely named file to a scratch folder and return its fully qualified path."""
    folder = create_scratch_folder(spark, prefix)
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder.path}/{folder.name}{suffix}"
    )
    with closing(file_system.create(hadoop_path, False)) as stream:
        for offset in range(0, len(content), _WRITE_BYTES):
            stream.write(content[offset : offset + _WRITE_BYTES])
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _remove_at_exit(folder: OwnFolder) -> None:
    # The JVM may have already shut down; the folder is then left behind like any other checkpoint.
    with suppress(Py4JError, OSError):
        folder.remove()
