"""Filesystem utilities built on the Hadoop API, supporting every storage scheme Spark can read."""

import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or folder."""
    filesystem, hadoop_path = _locate(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.isFile(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return is_file(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    filesystem, hadoop_path = _locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def list_child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Like :func:`list_child_names`, but return only subfolders."""
    names = list_child_names(spark, folder)
    return [
        name for name in names if not is_file(spark, f"{folder.rstrip('/')}/{name}")
    ]


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in the folder, as Spark does when a write completes."""
    filesystem, hadoop_path = _locate(spark, f"{folder}/_SUCCESS")
    filesystem.create(hadoop_path, True).close()


class OutputPartFiles:
    """Manages the part files in a folder that this run has just overwritten and therefore owns."""

    def __init__(self, spark: SparkSession, folder: str):
        self._filesystem, self._folder = _locate(spark, folder)
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._listed = {}

    def larger_than(self, size: int) -> dict[str, int]:
        """Return a mapping of file name to size for files larger than ``size`` bytes."""
        statuses = [
            status
            for status in self._filesystem.listStatus(self._folder)
            if status.getLen() > size
        ]
        self._listed = {status.getPath().getName(): status for status in statuses}
        return {name: status.getLen() for name, status in self._listed.items()}

    def remove(self, name: str) -> None:
        """Delete a file listed by the most recent call to :meth:`larger_than`."""
        if not self._filesystem.delete(self._listed[name].getPath(), False):
            raise OSError(f"Could not remove {name}")

    def keep_filled_as(self, extension: str) -> bool:
        """Delete empty files, rename the rest to use ``extension``, and return whether any remain."""
        sizes = self.larger_than(-1)
        for name, size in sizes.items():
            target_path = self._path(self._folder, name.rpartition(".")[0] + extension)
            if not size:
                self.remove(name)
            elif not self._filesystem.rename(self._listed[name].getPath(), target_path):
                raise OSError(f"Could not rename {name}")
        return any(sizes.values())


class RunFolder:
    """A uniquely named folder for this run. Unlike a temporary folder, it persists after a failure."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self._filesystem, self._location = _locate(spark, f"{parent}/{self.name}")
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.delete(self._location, True)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _locate(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by :func:`make_temporary_folder` early. Other paths are ignored."""
    filesystem, hadoop_path = _locate(spark, folder)
    if filesystem.cancelDeleteOnExit(hadoop_path):
        filesystem.delete(hadoop_path, True)
