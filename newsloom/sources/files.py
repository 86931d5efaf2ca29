"""Hadoop FileSystem helpers for sinks, usable on any file system that Spark can access.

Like Spark's streaming checkpoints, they rely on atomic renames. None of them deletes data.
"""

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the lexicographically last glob match, or `None` if there is none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and directories matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(
            f"could not move {source} to {target}; is another job writing there?"
        )


def move_data_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move non-hidden files to `target`, preserving subdirectories and prefixing file names."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    for entry in fs.listStatus(source_path):
        name = entry.getPath().getName()
        if entry.isDirectory():
            move_data_files(spark, f"{source}/{name}", f"{target}/{name}", prefix)
        elif not name.startswith(("_", ".")):
            move(spark, f"{source}/{name}", f"{target}/{prefix}{name}")


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Create `folder` atomically by calling `write` on a hidden sibling path and renaming it."""
    staging_path = _hidden_sibling_path(folder, f"writing-{uuid.uuid4().hex}")
    write(staging_path)
    move(spark, staging_path, folder)


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replace `path` with the output of `write`, archiving old data in sibling `.NAME.replaced`."""
    commit_pending_replacement(spark, path)
    publish(spark, _hidden_sibling_path(path, "next"), write)
    commit_pending_replacement(spark, path)


def commit_pending_replacement(spark: SparkSession, path: str) -> None:
    """Commit a fully staged replacement, including one left behind by an interrupted job."""
    if exists(spark, _hidden_sibling_path(path, "next")):
        if exists(spark, path):
            move(
                spark,
                path,
                f"{_hidden_sibling_path(path, 'replaced')}/{time.time_ns()}",
            )
        move(spark, _hidden_sibling_path(path, "next"), path)


def _hidden_sibling_path(path: str, suffix: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.{suffix}"
