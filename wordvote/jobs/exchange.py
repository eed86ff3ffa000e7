"""Jobs that convert corpora and term counts between directory trees, SequenceFiles and tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.functions.keys import parse_document_path
from wordvote.operators.checkpoints import materialize
from wordvote.operators.corpus import (
    corpus_from_files,
    keep_word_lines,
    unpack_records,
    find_unpackable_documents,
)
from wordvote.operators.model import (
    Model,
    add_counts,
    filter_invalid_counts,
    filter_valid_counts,
)
from wordvote.operators.vectors import (
    index_vocabulary,
    term_vectors,
    extract_vocabulary,
)
from wordvote.session import run_concurrently
from wordvote.sources import storage
from wordvote.sources.folders import list_documents, read_files
from wordvote.sources.models import (
    read_count_records,
    read_model_tables,
    split_count_keys,
    write_model,
)
from wordvote.sources.packs import (
    pack_folder,
    pack_names,
    read_packs,
    read_records,
    write_corpus_seq,
)
from wordvote.sources.tables import write_parquet, write_table
from wordvote.sources.versions import publish


class ExportResult(NamedTuple):
    """The exported records and rejected documents of a corpus, both read back from storage."""

    records: DataFrame
    rejected: DataFrame


def pack_corpus(
    spark: SparkSession,
    root: str,
    packs_path: str,
    only: Sequence[str] = (),
    paths: DataFrame | None = None,
) -> DataFrame:
    """Pack a tree of one-word-per-line files, overwriting existing packs, and return the records.

    Each top-level folder, or each one listed in ``only``, becomes the pack ``packs_path/<name>``.
    All packs are published atomically. Pass a table of ``paths`` to skip the directory listing.
    """
    with publish(spark, packs_path, overwrite=True) as folder:
        write_packs_from_tree(spark, root, folder, only, paths)
    return read_packs(spark, packs_path)


def write_packs_from_tree(
    spark: SparkSession,
    root: str,
    folder: str,
    only: Sequence[str] = (),
    paths: DataFrame | None = None,
) -> None:
    """List a directory tree once, then read, clean and write each pack without shuffling text."""
    pack_column, _, _ = parse_document_path("file_path")
    listing = materialize(
        list_documents(spark, root, only, paths).select("*", pack_column)
    )
    storage.make_folder(spark, folder)

    def write_pack(pack: str) -> None:
        files = read_files(listing.where(F.col("pack") == pack), root)
        write_corpus_seq(
            keep_word_lines(corpus_from_files(files)), pack_folder(folder, pack)
        )

    run_concurrently(spark, (partial(write_pack, pack) for pack in pack_names(listing)))


def import_packs(
    spark: SparkSession, packs_path: str, table_path: str, overwrite: bool = False
) -> DataFrame:
    """Import all packs in a folder into one (pack, label, doc_name, text) table."""
    return write_table(
        unpack_records(read_packs(spark, packs_path)), table_path, overwrite
    )


def export_corpus(
    corpus: DataFrame, path: str, name_column: str = "doc_id", overwrite: bool = False
) -> ExportResult:
    """Export a corpus table as a pack at ``path/records``.

    Documents whose label is null or contains a colon are written to ``path/rejected`` instead.
    """
    spark = corpus.sparkSession
    with publish(spark, path, overwrite) as folder:
        _, rejected = run_concurrently(
            spark,
            [
                partial(write_corpus_seq, corpus, f"{folder}/records", name_column),
                partial(
                    write_parquet,
                    find_unpackable_documents(corpus),
                    f"{folder}/rejected",
                ),
            ],
        )
    return ExportResult(read_records(spark, f"{folder}/records"), rejected)


def import_counts(
    spark: SparkSession,
    count_paths: Sequence[str],
    model_path: str,
    overwrite: bool = False,
) -> Model:
    """Aggregate term count SequenceFiles from previous training runs into one Parquet model.

    Each path can be a file, a folder or a glob. Records with non-positive counts are written to
    ``model_path/rejected``.
    """
    count_dfs = (read_count_records(spark, path) for path in count_paths)
    with publish(spark, model_path, overwrite) as folder:
        records = reduce(DataFrame.unionByName, count_dfs)
        run_concurrently(
            spark,
            [
                partial(
                    write_model,
                    add_counts(split_count_keys(filter_valid_counts(records))),
                    folder,
                ),
                partial(
                    write_parquet, filter_invalid_counts(records), f"{folder}/rejected"
                ),
            ],
        )
    return read_model_tables(spark, folder)


def export_term_vectors(
    training: DataFrame, documents: DataFrame, path: str, overwrite: bool = False
) -> DataFrame:
    """Write indexed training terms to ``path/vocabulary`` and term vectors to ``path/vectors``."""
    with publish(training.sparkSession, path, overwrite) as folder:
        indexed_vocabulary = write_parquet(
            index_vocabulary(extract_vocabulary(training)), f"{folder}/vocabulary"
        )
        return write_parquet(
            term_vectors(documents, indexed_vocabulary), f"{folder}/vectors"
        )
