"""Minimal Hadoop FileSystem helpers that work on any URI Spark can open.

Delete and overwrite operations are deliberately omitted.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

from wordvote.session import jvm_class


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def make_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. This is atomic on both file systems and object stores."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.create(path, False).close()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def move_files(spark: SparkSession, source: str, target: str, last: str) -> None:
    """Move files from a small folder to ``target``, skipping any that already exist there.

    The file named ``last`` is moved after all the others.
    """
    file_system, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path)
    missing_names = set(list_child_names(spark, source)) - set(
        list_child_names(spark, target)
    )
    path_class = jvm_class(spark, "org.apache.hadoop.fs.Path")
    for name in sorted(missing_names, key=lambda name: name == last):
        if not file_system.rename(path_class(source, name), path_class(target, name)):
            raise OSError(f"could not move {name} from {source} to {target}")


def get_file_count_and_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the recursive file count and total bytes, or zeros for a glob or missing path."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return 0, 0
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Convert a path to a percent-encoded URI, using the default file system if it has no scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
