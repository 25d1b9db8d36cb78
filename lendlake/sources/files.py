"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession


@lru_cache(maxsize=256)
def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path. Cached because each lookup takes four JVM calls."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last path in a folder that matches a glob pattern, or ``None``."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, hadoop_path = resolve(spark, f"{escaped_folder}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if len(matches) else None


def read(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read(spark, path).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create(spark, path, text.encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    (fs, source_path), target_path = resolve(spark, path), resolve(spark, target)[1]
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {path} to {target}")


def set_modification_time(spark: SparkSession, path: str, seconds: int) -> None:
    """Set a file's modification time in epoch seconds, if the file system supports it."""
    fs, hadoop_path = resolve(spark, path)
    fs.setTimes(hadoop_path, seconds * 1000, -1)


def move_contents(spark: SparkSession, folder: str, target: str) -> None:
    """Move a folder's data files into ``target``, recursively merging partition folders."""
    for name in list_names(spark, folder):
        if not exists(spark, f"{target}/{name}"):
            move(spark, f"{folder}/{name}", f"{target}/{name}")
        elif "=" in name:
            move_contents(spark, f"{folder}/{name}", f"{target}/{name}")


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created in this run."""
    fs, hadoop_path = resolve(spark, own_folder)
    fs.delete(hadoop_path, True)
