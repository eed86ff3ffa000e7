"""Versioned outputs with atomic commits and non-destructive overwrites.

A job writes to a new version folder under its output path, then commits it by creating a single
marker file::

    predictions/v00000001-3f9c2a1b/            superseded
    predictions/v00000002-77d0e4c5/            left by an interrupted run; has no marker
    predictions/v00000002-c81b09aa/            current
    predictions/_committed/v00000001-3f9c2a1b
    predictions/_committed/v00000002-c81b09aa

Readers use the highest committed version. As a result, multiple tables are updated atomically, a
job can read the output it is overwriting, and in-progress scans are never interrupted. Each output
supports only one writer at a time.

A streaming job numbers its versions by the micro-batches they cover, and stores its checkpoint and
append-only tables alongside them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wordvote.sources import storage

COMMIT_MARKERS_FOLDER = "_committed"
STREAM_CHECKPOINT = "_checkpoint"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8,})-[0-9a-f]{8}")


def list_committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Map each committed version number of an output to its folder."""
    matches = map(
        _VERSION_NAME_PATTERN.fullmatch,
        storage.list_child_names(spark, f"{path}/{COMMIT_MARKERS_FOLDER}"),
    )
    return {
        int(match[1]): f"{path.rstrip('/')}/{match[0]}" for match in matches if match
    }


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to the folder that should be read.

    A versioned output resolves to its current version. A path that does not exist but whose parent
    is a versioned output (such as ``packs/training``) resolves to the subfolder of that name in the
    current version. Any other path is returned unchanged.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    for output_path, suffix in ((path, ""), (parent, f"/{name}")):
        if _is_versioned_output(spark, output_path) and not (
            suffix and storage.exists(spark, path)
        ):
            versions = list_committed_versions(spark, output_path)
            if not versions:
                raise FileNotFoundError(f"{output_path} holds no complete output")
            return versions[max(versions)] + suffix
    return path


def is_streaming_output(spark: SparkSession, path: str) -> bool:
    """Whether an output belongs to a streaming job, which numbers the versions itself."""
    return storage.exists(spark, f"{path}/{STREAM_CHECKPOINT}")


def list_stale_folders(spark: SparkSession, path: str) -> list[str]:
    """List an output's superseded and abandoned version folders, for its owner to clean up.

    Folders newer than the current version are excluded because a run may still be writing them.
    """
    versions = list_committed_versions(spark, path)
    latest = max(versions, default=-1)
    matches = map(
        _VERSION_NAME_PATTERN.fullmatch, storage.list_child_names(spark, path)
    )
    candidates = (
        f"{path.rstrip('/')}/{match[0]}"
        for match in matches
        if match and int(match[1]) <= latest
    )
    return [folder for folder in candidates if folder != versions[latest]]


def check_writable(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Raise `FileExistsError` unless `publish` could write to the path."""
    if not _is_versioned_output(spark, path) and storage.list_child_names(spark, path):
        raise FileExistsError(
            f"{path} holds files that are not an output of this library"
        )
    if not overwrite and list_committed_versions(spark, path):
        raise FileExistsError(f"{path} already holds output; ask to overwrite it")


def mark_as_output(spark: SparkSession, path: str, overwrite: bool = True) -> None:
    """Mark a path as a versioned output, so that nothing is read until a version is committed."""
    check_writable(spark, path, overwrite)
    storage.make_folder(spark, f"{path}/{COMMIT_MARKERS_FOLDER}")


@contextmanager
def publish(
    spark: SparkSession, path: str, overwrite: bool = False, number: int | None = None
) -> Iterator[str]:
    """Yield a new version folder to write to, and commit it if the block succeeds."""
    mark_as_output(spark, path, overwrite)
    if number is None:
        if is_streaming_output(spark, path):
            raise FileExistsError(f"{path} is the output of a streaming job")
        number = max(list_committed_versions(spark, path), default=0) + 1
    version_name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
    yield f"{path.rstrip('/')}/{version_name}"
    storage.make_marker(spark, f"{path}/{COMMIT_MARKERS_FOLDER}/{version_name}")


def _is_versioned_output(spark: SparkSession, path: str) -> bool:
    folder = path.rstrip("/")
    is_empty_or_scheme = not folder or folder.endswith(":")
    return not is_empty_or_scheme and storage.exists(
        spark, f"{folder}/{COMMIT_MARKERS_FOLDER}"
    )
