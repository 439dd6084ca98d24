"""Atomic publishing of a set of files through versioned folders.

Each write goes to a new numbered folder and is committed by writing an empty marker file last.
Readers therefore always see one complete version, even if a writer is interrupted.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from riskloom.storage import exists, list_folder, write_marker

_PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of the next version and publish it if the block exits without an error."""
    version_path = _path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )
    yield version_path
    write_marker(spark, f"{version_path}/{_PUBLISHED_MARKER}")


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published version, or None if there is none."""
    version_paths = (
        _path(folder, version)
        for version in sorted(_list_version_numbers(spark, folder), reverse=True)
    )
    return next(
        (
            path
            for path in version_paths
            if exists(spark, f"{path}/{_PUBLISHED_MARKER}")
        ),
        None,
    )


def require_latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or raise FileNotFoundError."""
    version_path = find_latest_version(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"Nothing has been completely written to {folder}")
    return version_path


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    matches = (
        re.fullmatch(r"version-(\d+)", name) for name in list_folder(spark, folder)
    )
    return [int(match[1]) for match in matches if match]


def _path(folder: str, version: int) -> str:
    return f"{folder}/version-{version:05d}"
