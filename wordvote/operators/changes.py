"""Apply change logs to a corpus, keeping each document's latest change by timestamp, then id.

The operators work on document states: ``doc_id``, the ``changed_at`` and ``change_id`` of the
change that produced the state (null for the original document), and the content at that point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.operators.lookup import Lookup, filter_by_keys

PUT, DELETE = "put", "delete"
STATE_SCHEMA = (
    "doc_id bigint, changed_at timestamp, change_id bigint, label string, text string"
)


def _is_valid_change_kind() -> Column:
    return F.coalesce(F.col("change_kind").isin(PUT, DELETE), F.lit(False))


def _change_order_key() -> Column:
    return F.struct("changed_at", "change_id")


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that are neither a put nor a delete."""
    return changes.where(~_is_valid_change_kind())


def apply_changes(corpus: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to a corpus (doc_id, label, text).

    The corpus is not shuffled when the change log is small.
    """
    columns = ["doc_id", "label", "text"]
    valid_changes = changes.where(_is_valid_change_kind())
    changed_ids = Lookup.of(valid_changes.select("doc_id").distinct(), "doc_id")
    upserts = get_latest_states(valid_changes).where(F.col("change_kind") == PUT)
    return changed_ids.join_unskewed(corpus.select(*columns), "anti").unionByName(
        upserts.select(*columns)
    )


def corpus_to_states(corpus: DataFrame) -> DataFrame:
    """Convert corpus documents to initial states, which any change supersedes."""
    return corpus.select(
        "doc_id",
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        "label",
        "text",
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert puts and deletes to states. Deletes get a null label, excluding them from counts."""
    is_put = F.col("change_kind") == PUT
    content = (F.when(is_put, F.col(name)).alias(name) for name in ("label", "text"))
    return changes.where(_is_valid_change_kind()).select(
        "doc_id", "changed_at", "change_id", *content
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each document's latest state, aggregating map-side to handle frequent changes."""
    payload = F.struct(*(name for name in states.columns if name != "doc_id"))
    latest = states.groupBy("doc_id").agg(
        F.max_by(payload, _change_order_key()).alias("state")
    )
    return latest.select("doc_id", "state.*")


def compute_revisions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the net changes: superseded states with ``sign`` -1 and new states with ``sign`` 1.

    An incoming state that is no newer than the existing one, such as a duplicate or a stale
    late-arriving change, produces no rows.
    """
    affected = filter_by_keys(existing, incoming.select("doc_id")).withColumn(
        "is_known", F.lit(True)
    )
    state = F.struct(*incoming.columns)
    per_document = (
        affected.unionByName(incoming, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max_by(state, F.when(F.col("is_known"), _change_order_key())).alias(
                "old"
            ),
            F.max_by(state, _change_order_key()).alias("new"),
        )
    )
    signed_states = F.array(
        F.col("old").withField("sign", F.lit(-1)),
        F.col("new").withField("sign", F.lit(1)),
    )
    changed = per_document.where(
        ~F.col("old.change_id").eqNullSafe(F.col("new.change_id"))
    )
    return changed.select(F.inline(F.array_compact(signed_states)))


def get_new_states(revisions: DataFrame) -> DataFrame:
    """Return the new current states from the output of `compute_revisions`."""
    return revisions.where(F.col("sign") == 1).drop("sign")
