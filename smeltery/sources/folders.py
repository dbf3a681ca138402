"""Path, listing and marker file utilities for any Hadoop-compatible file system."""

import json
import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

# Matches data files, partition directories, marker files and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_)|\.spark-staging-|[^=]+=")


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isFile(jvm_path)


def contains_path(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` or is under it, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        file_system, jvm_path = hadoop_path(spark, raw_path)
        return file_system.makeQualified(jvm_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(folder))


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths overlap, since overwriting the output would corrupt the job's input."""
    if contains_path(spark, target, source) or contains_path(spark, source, target):
        raise ValueError(f"the output {target} overlaps the input {source}")


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted child paths, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        f"{folder}/{entry.getPath().getName()}"
        for entry in file_system.listStatus(jvm_path)
    )


def publish_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to the same partitions in ``target``, without overwriting."""
    file_system, _ = hadoop_path(spark, target)
    for entry in list_children(spark, source):
        name = entry.rpartition("/")[2]
        if "=" in name:
            publish_files(spark, entry, f"{target}/{name}")
        elif name.startswith("part-"):
            src, dst = (
                hadoop_path(spark, path)[1] for path in (entry, f"{target}/{name}")
            )
            file_system.mkdirs(dst.getParent())
            if not file_system.rename(src, dst):
                raise OSError(f"could not move {entry} to {target}")


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path holds anything but Spark output, to guard against mistyped paths."""
    names = (entry.rpartition("/")[2] for entry in list_children(spark, path))
    if is_file(spark, path) or not all(map(_SPARK_OUTPUT_PATTERN.match, names)):
        raise FileExistsError(
            f"{path} holds something other than a table, so it is not replaced"
        )


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON marker file."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path, True)) as stream:
        stream.write(json.dumps(content).encode())


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON marker file, returning ``None`` if it is missing or partially written."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    with closing(file_system.open(jvm_path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None
