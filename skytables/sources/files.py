"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a URI. Only plain file names are allowed, to prevent path traversal."""
    if any(name in ("", ".", "..") or "/" in name for name in names):
        raise ValueError(f"not plain file names: {list(names)}")
    return posixpath.join(folder, *names)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if the directory is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, join(folder, pattern))
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, on file systems that support it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.setTimes(hadoop_path, epoch_millis, -1)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document, such as a report or a completion marker."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=2, sort_keys=True).encode() + b"\n")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`. Return None if it is missing or only partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise
    finally:
        stream.close()


def read_pinned_settings(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the settings that :func:`pin_settings` recorded for ``folder``, or an empty dict."""
    return read_json(spark, join(folder, "settings.json")) or {}


def pin_settings(spark: SparkSession, folder: str, **settings: Any) -> None:
    """Record the settings used to write ``folder``. Raise ValueError if different settings are already pinned."""
    pinned_settings = read_pinned_settings(spark, folder)
    if not pinned_settings:
        write_json(spark, join(folder, "settings.json"), settings)
    elif pinned_settings != json.loads(json.dumps(settings)):
        raise ValueError(
            f"{folder} was made with {pinned_settings} and cannot be continued with {settings}"
        )


@contextmanager
def recording(
    spark: SparkSession, folder: str, mode: str, **facts: Any
) -> Iterator[None]:
    """Wrap a write to ``folder`` in the given save ``mode`` and commit ``facts`` to a sidecar manifest on success.

    The manifest stays empty until the block completes, which marks the write as incomplete.
    """
    if mode != "overwrite" and exists(spark, folder):
        if mode != "append":
            raise FileExistsError(f"{folder} already exists")
        if (manifest := read_manifest(spark, folder)) not in (None, facts):
            raise ValueError(
                f"{folder} was made with {manifest} and cannot be continued with {facts}"
            )
    write_json(spark, _manifest_path(folder), {})
    yield
    write_json(spark, _manifest_path(folder), facts)


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the manifest written by :func:`recording`, given a table directory or one of its partitions or part files."""
    path = path.rstrip("/")
    if exists(spark, _manifest_path(path)):
        if manifest := read_json(spark, _manifest_path(path)):
            return manifest
        raise ValueError(
            f"{path} was not written to its end; run the job that makes it again"
        )
    parent, name = posixpath.split(path)
    is_partition_or_part_file = "=" in name or name.startswith(("part-", "*"))
    return (
        read_manifest(spark, parent) if parent and is_partition_or_part_file else None
    )


def _manifest_path(folder: str) -> str:
    # Spark's readers ignore names that start with an underscore.
    parent, name = posixpath.split(folder.rstrip("/"))
    return posixpath.join(parent, f"_{name}.json")
