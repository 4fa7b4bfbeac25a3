"""Versioned output folders that become visible only once committed.

Jobs never overwrite output. They write to ``<root>/version=N`` and then add a commit marker, and readers ignore
folders without one. An interrupted job leaves the previous version current, and a rerun supersedes it atomically.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

VERSION = "version"
_CLAIMED, _COMPLETE = "_CLAIMED", "_COMPLETE"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, which work with any storage that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No input at {path}")


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    """Write a small dict to a new JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def mark(spark: SparkSession, folder: str, marker: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{marker}")
    return fs.createNewFile(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it when the context exits."""
    folder = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def safe_subfolder(root: str, name: str) -> str:
    """Return the subfolder path for a user-supplied name, validated to prevent path traversal."""
    if not re.fullmatch(r"[^\W_][\w .-]*", name):
        raise ValueError(
            f"{name!r} must begin with a letter or digit and hold only those, spaces, '_', '.' and '-'"
        )
    return f"{root}/{name}"


def version_folder(root: str, number: int) -> str:
    return f"{root}/{VERSION}={number}"


def parse_version_number(folder: str) -> int:
    return int(re.findall(rf"/{VERSION}=(\d+)", folder)[-1])


def _list_versions(spark: SparkSession, root: str) -> list[int]:
    """Return all version numbers, committed or not, in ascending order from a single directory listing."""
    fs, hadoop_path = _get_fs_and_path(spark, root)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(map(int, re.findall(rf"/{VERSION}=(\d+)[,}}]", listing)))


def _is_complete(spark: SparkSession, root: str, number: int) -> bool:
    return exists(spark, f"{version_folder(root, number)}/{_COMPLETE}")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Return the committed version numbers in ascending order."""
    return [
        number
        for number in _list_versions(spark, root)
        if _is_complete(spark, root, number)
    ]


def latest_version_folder(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest committed version under ``root``."""
    for number in reversed(_list_versions(spark, root)):
        if _is_complete(spark, root, number):
            return version_folder(root, number)
    raise FileNotFoundError(f"No complete output under {root}")


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new version folder under ``root`` and commit it if the block succeeds."""
    number = max(_list_versions(spark, root), default=0) + 1
    while not mark(spark, version_folder(root, number), _CLAIMED):
        number += 1
    yield version_folder(root, number)
    mark(spark, version_folder(root, number), _COMPLETE)
