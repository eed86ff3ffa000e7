"""List and read raw documents from folder trees laid out as ``root/pack/class/name``.

Spark's built-in file sources keep the whole listing on the driver, skip zero-byte files (which are
valid documents here), and fail on names containing a colon. Instead, the listing is a DataFrame
that executors build and consume. The driver only checks that the root exists and never collects
file names. The root can be on any file system that ``pyarrow.fs`` supports: a shared mount, HDFS,
S3, GCS or Azure.

Listing a folder is sequential, so a single task lists it, though many tasks then read its files.
On a mounted file system the names are streamed. Arrow's remote clients load a folder's entire
listing into memory, at a few hundred bytes per name. For folders with many millions of files, skip
the listing by passing ``paths``, a DataFrame with a ``file_path`` column relative to the root, such
as an object store inventory.

Task functions are nested so that they are pickled by value and executors do not need this package
installed.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.functions.keys import path_problem
from wordvote.operators.checkpoints import measure
from wordvote.operators.corpus import corpus_from_files
from wordvote.sources import storage

ANY_FOLDER = re.compile(".+", re.DOTALL)
# Matches a pack or pack/class folder that is not hidden and contains no colon.
DOCUMENT_FOLDER = re.compile("[^._/:][^/:]*(/[^._/:][^/:]*)?")

LISTING_TASKS_PER_CORE = 4
FILES_PER_TASK = 20_000
# Maximum concurrent reads per task on a remote file system.
READS_AT_ONCE = 16

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 2**20


def read_corpus_dir(
    spark: SparkSession,
    root: str,
    packs: Sequence[str] = (),
    paths: DataFrame | None = None,
) -> DataFrame:
    """Read a folder tree as uncleaned documents: pack, label, doc_name, n_bytes and text."""
    return corpus_from_files(
        read_files(list_documents(spark, root, packs, paths), root)
    )


def list_documents(
    spark: SparkSession,
    root: str,
    packs: Sequence[str] = (),
    paths: DataFrame | None = None,
) -> DataFrame:
    """Like `list_files`, but exclude paths that are hidden, at the wrong depth or contain a colon.

    Folders that cannot contain documents, such as hidden ones, are pruned from the traversal.
    """
    listing = list_files(spark, root, packs, paths, opened=DOCUMENT_FOLDER)
    return listing.where(path_problem(F.col("file_path")).isNull())


def list_files(
    spark: SparkSession,
    root: str,
    packs: Sequence[str] = (),
    paths: DataFrame | None = None,
    opened: re.Pattern = ANY_FOLDER,
) -> DataFrame:
    """List the ``file_path`` of every file under ``root``, restricted to ``packs`` if given.

    A folder is traversed only if its path relative to the root matches ``opened``.
    """
    if paths is not None:
        listing = paths.select("file_path").dropna().distinct()
        pack = F.substring_index("file_path", "/", 1)
        return listing.where(pack.isin(*packs)) if packs else listing
    file_system, base_path = open_tree(spark, root)
    if file_system.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{root} is not a folder")

    def list_children(folder: str) -> Iterator[tuple[str, bool]]:
        if isinstance(file_system, fs.LocalFileSystem):
            return (
                (child.name, child.is_dir())
                for child in os.scandir(f"{base_path}/{folder}")
            )
        infos = file_system.get_file_info(
            fs.FileSelector(f"{base_path}/{folder}".removesuffix("/"))
        )
        return (
            (child.base_name, child.type == fs.FileType.Directory) for child in infos
        )

    def walk(file_path: str, is_folder: bool, depth: float) -> Iterator[dict]:
        if not is_folder or depth == 0:
            yield {"file_path": file_path, "is_folder": is_folder}
            return
        for name, child_is_folder in list_children(file_path):
            child_path = f"{file_path}/{name}".removeprefix("/")
            in_selected_pack = file_path or not packs or name in packs
            if in_selected_pack and (
                not child_is_folder or opened.fullmatch(child_path)
            ):
                yield from walk(child_path, child_is_folder, depth - 1)

    def expand_folders(entries_df: DataFrame, depth: float) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (entry for batch in batches for entry in batch.to_pylist())
            rows = (row for entry in entries for row in walk(**entry, depth=depth))
            return map(pa.RecordBatch.from_pylist, batched(rows, _NAMES_PER_BATCH))

        return entries_df.mapInArrow(
            list_partition, "file_path string, is_folder boolean"
        )

    class_folders = expand_folders(
        spark.sql("SELECT '' AS file_path, true AS is_folder"), depth=2
    )
    # Remote listing is slow, so use more partitions to keep one folder from blocking many others.
    tasks_per_core = (
        1 if isinstance(file_system, fs.LocalFileSystem) else LISTING_TASKS_PER_CORE
    )
    partitioned_df = class_folders.repartition(
        tasks_per_core * spark.sparkContext.defaultParallelism
    )
    return expand_folders(partitioned_df, math.inf).select("file_path")


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed files as ``file_path`` and ``content``, failing on any unreadable file.

    Files are hash-partitioned by path, so a large class folder is read by many tasks.
    """
    spark = listing.sparkSession
    file_system, base_path = open_tree(spark, root)
    paths_df, metrics = measure(listing.select("file_path"), n_files=F.count("*"))
    n_tasks = max(
        spark.sparkContext.defaultParallelism, metrics["n_files"] // FILES_PER_TASK
    )

    def read_file(path: str) -> tuple[str, bytes]:
        with file_system.open_input_stream(
            f"{base_path}/{path}", compression=None
        ) as stream:
            return path, stream.read()

    def read_all(paths: Iterator[str]) -> Iterator[tuple[str, bytes]]:
        with ThreadPoolExecutor(READS_AT_ONCE) as pool:
            map_fn = map if isinstance(file_system, fs.LocalFileSystem) else pool.map
            for path_batch in batched(paths, READS_AT_ONCE):
                yield from map_fn(read_file, path_batch)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        file_paths = (
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        for path, content in read_all(file_paths):
            rows.append({"file_path": path, "content": content})
            n_bytes += len(path) + len(content)
            if n_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    partitioned_df = paths_df.repartition(n_tasks, "file_path")
    return partitioned_df.mapInArrow(read_partition, "file_path string, content binary")


def open_tree(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Return a serializable Arrow file system for ``root`` and the root's path within it."""
    uri = re.sub(r"^s3[an]:", "s3:", storage.to_qualified_uri(spark, root))
    file_system, base_path = fs.FileSystem.from_uri(uri)
    return file_system, base_path.rstrip("/")
