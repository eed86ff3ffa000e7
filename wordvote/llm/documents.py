"""Input conventions shared by all operators that read a document table.

- ``doc_id`` is the primary key. Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows with the same ``doc_id`` are deduplicated, keeping the row with the bytewise greatest text.
- Null text is treated as an empty string. Texts are never truncated.
- Operators ignore columns they do not need, so extra columns cannot cause name collisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.id_sets import IdSet
from wordvote.operators.lookup import Lookup


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` for each key.

    Only keys are shuffled to detect duplicates, and only duplicate rows to resolve them.
    """
    valid_df = df.where(F.col(key).isNotNull())
    key_counts = valid_df.groupBy(key).agg(F.count("*").alias("n_rows"))
    duplicate_keys = Lookup.of(key_counts.where(F.col("n_rows") > 1).select(key), key)
    if not duplicate_keys.n_rows:
        return valid_df
    nested_df = valid_df.select(key, F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[order_by], F.md5(F.to_json("row")))
    deduped_df = (
        duplicate_keys.join(nested_df, "semi")
        .groupBy(key)
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return (
        duplicate_keys.join(nested_df, "anti").unionByName(deduped_df).select("row.*")
    )


def select_document_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and ``extra_cols``."""
    selected_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", *extra_cols
    )
    return deduplicate_by_key(selected_df).withColumn("text", null_to_empty("text"))


def null_to_empty(text: str | Column) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text, F.lit(""))


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_ids``, keeping all columns."""
    return IdSet.of(excluded_ids).outside(deduplicate_by_key(docs))


def resolve_binary_labels(labels: DataFrame) -> IdSet:
    """Return the ``doc_id`` values labeled 0 or 1 as an `IdSet` with a ``label`` flag.

    Other labels, including null, are ignored. A document with both labels resolves to 1.
    """
    label = F.col("label").cast("int")
    return IdSet.of(labels.where(label.isin(0, 1)), label=label == 1)


def with_duplicate_stats(
    df: DataFrame, key: str, group_cols: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Add the minimum ``key`` (first_id) and total weight (n_equals) per ``group_cols`` group.

    The weight defaults to 1 per row. ``df`` is scanned twice.
    """
    weight = F.lit(1).cast("long") if weight is None else weight
    group_stats = df.groupBy(*group_cols).agg(
        F.min(key).alias("first_id"),
        F.sum(weight).alias("n_equals"),
        F.count("*").alias("n_rows"),
    )
    duplicate_groups = Lookup.of(
        group_stats.where(F.col("n_rows") > 1).drop("n_rows"), *group_cols
    )
    return duplicate_groups.join(df, "left").withColumns(
        {
            "first_id": F.coalesce("first_id", key),
            "n_equals": F.coalesce("n_equals", weight),
        }
    )
