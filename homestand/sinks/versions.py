"""Versioned output directories with atomic commits.

A writer fills a new directory and writes the commit marker last. Readers see only committed directories, so a
failed run leaves the previous version current. A single writer per dataset is assumed. Old versions are kept;
expiring them is left to the storage retention policy.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from homestand import filesystem

_COMMIT_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{9})")


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    matches = map(_VERSION_NAME_PATTERN.fullmatch, filesystem.list_names(spark, folder))
    return [int(match.group(1)) for match in matches if match]


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:09d}"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of the next version, and commit it if the block exits without an error."""
    path = _version_path(folder, max(_numbers(spark, folder), default=0) + 1)
    yield path
    filesystem.write_text(spark, f"{path}/{_COMMIT_MARKER}", "")


def iter_published_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of committed versions, newest first."""
    for version in reversed(_numbers(spark, folder)):
        if filesystem.exists(
            spark, f"{_version_path(folder, version)}/{_COMMIT_MARKER}"
        ):
            yield _version_path(folder, version)


def get_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    return next(iter_published_versions(spark, folder), None)


def get_version_name(path: str) -> str:
    """Return the version name from a path. Names sort from oldest to newest."""
    return path.rpartition("/")[2]
