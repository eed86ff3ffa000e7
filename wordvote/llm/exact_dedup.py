"""Exact deduplication that avoids data skew regardless of the number of duplicates.

Texts are duplicates if they are identical after removing all ASCII whitespace. A Misra-Gries
summary finds candidate heavy-hitter digests. These are counted exactly and the id to keep for each
is broadcast, so their rows are resolved without a shuffle. Only the remaining digests are shuffled,
and none of them covers more than ``1 / (counters + 1)`` of the rows. Texts are never shuffled for
comparison.

Null and duplicate ids are handled as described in `wordvote.llm.documents`. Null, empty and
whitespace-only texts are all duplicates of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordvote.llm.documents import select_document_texts, exclude_documents
from wordvote.llm.words import WHITESPACE
from wordvote.operators.checkpoints import materialize, measure
from wordvote.tasks import Batches, Columns, map_partitions

HEAVY_HITTER_COUNTERS = 4096


def find_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the binary SHA-256 ``digest`` per document.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id.
    ``counters`` sets the summary size and bounds both broadcasts; it does not affect the result.
    """
    sort_key = F.struct((-F.length("text")).alias("shortness"), "doc_id")
    digests, metrics = measure(
        select_document_texts(docs).select(
            "doc_id", _text_digest("text").alias("digest"), sort_key.alias("rank")
        ),
        n_rows=F.count("*"),
    )
    heavy_hitters = find_heavy_hitters(digests, metrics["n_rows"], counters)
    joined_df = digests.join(F.broadcast(heavy_hitters), "digest", "left")

    digest_window = Window.partitionBy("digest")
    shuffled_df = joined_df.where(F.col("keep_id").isNull()).withColumns(
        {
            "keep_id": F.min("rank").over(digest_window)["doc_id"],
            "group_size": F.count("*").over(digest_window),
        }
    )
    resolved_df = joined_df.where(F.col("keep_id").isNotNull()).unionByName(shuffled_df)
    is_kept = F.col("doc_id") == F.col("keep_id")
    return resolved_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, with all their columns."""
    return exclude_documents(
        docs, find_exact_duplicates(docs, counters).where(~F.col("kept"))
    )


def find_heavy_hitters(digests: DataFrame, n_rows: int, counters: int) -> DataFrame:
    """Return keep_id and group_size for digests in more than ``1 / (counters + 1)`` of the rows."""
    summaries = map_partitions(
        digests.select("digest"),
        partial(misra_gries, counters=counters),
        "digest binary, n long",
    )
    # Merge the per-partition summaries by summing their counters and keeping the largest.
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    candidates = merged.orderBy(F.desc("n"), "digest").limit(counters).select("digest")
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("rank")["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.where(F.col("group_size") > max(1, n_rows // (counters + 1)))
    )


def misra_gries(batches: Batches, counters: int) -> Iterator[Columns]:
    """Yield up to ``counters`` digests, each undercounted by at most rows / (counters + 1)."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "n": pa.array([], pa.int64())}
    )
    for batch in batches:
        incoming = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        sums = pa.concat_tables([summary, incoming]).group_by(
            "digest", use_threads=False
        )
        sums = sums.aggregate([("n", "sum")])
        counts = sums["n_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([sums["digest"], counts], schema=summary.schema).filter(
            counts > 0
        )
    yield {"digest": summary["digest"], "n": summary["n"]}


def _text_digest(text_col: str) -> Column:
    stripped = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, F.col(text_col)
    )
    return F.unhex(F.sha2(stripped, 256))
