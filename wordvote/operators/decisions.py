"""Prediction logic of `wordvote.operators.scorer` for documents that are scored in shards."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordvote.functions.scores import TIE_TOLERANCE
from wordvote.functions.text import split_on_whitespace
from wordvote.operators.lookup import Lookup
from wordvote.operators.shards import Arrays
from wordvote.sources.tables import empty_table


def deduplicate_documents(corpus: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, returning the keys and text. Conflicting texts raise an error.

    Texts are shuffled only if there are duplicate keys.
    """
    documents = corpus.select(*keys, "text")
    if documents.groupBy(*keys).count().where(F.col("count") > 1).isEmpty():
        return documents
    hashed = documents.withColumn("_hash", F.hash(split_on_whitespace("text")))
    variants = hashed.dropDuplicates([*keys, "_hash"])
    with_counts = variants.withColumn(
        "_texts", F.count("*").over(Window.partitionBy(*keys))
    )
    error_message = F.concat(
        F.lit("different texts share the key "), F.to_json(F.struct(*keys))
    )
    validated = with_counts.where(
        F.assert_true(F.col("_texts") == 1, error_message).isNull()
    )
    return validated.select(*keys, "text")


def best_slots(scores: np.ndarray) -> np.ndarray:
    """Return the argmax of each row, breaking ties within `TIE_TOLERANCE` by lowest slot."""
    return (scores >= scores.max(axis=1, keepdims=True) - TIE_TOLERANCE).argmax(axis=1)


def compute_decisions(scores: np.ndarray) -> Arrays:
    """Return each row's best ``slot``, with its ``score``, ``margin`` and ``confidence``."""
    top_two = np.sort(scores, axis=1)[:, -2:]
    top_score = top_two[:, -1]
    return {
        "slot": best_slots(scores),
        "score": top_score,
        "margin": top_score - top_two[:, 0],
        "confidence": 1 / np.exp(scores - top_score[:, None]).sum(axis=1),
    }


def decisions_schema(documents: DataFrame) -> str:
    """Return the DDL schema for ``doc_id`` and the output of `compute_decisions`."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (
        f"doc_id {id_type}, slot long, score double, margin double, confidence double"
    )


def decisions_to_predictions(decisions: DataFrame, slots: Lookup) -> DataFrame:
    """Replace the slot of each decision with its ``predicted`` label."""
    labels = slots.rearranged(
        slots.frame.select("slot", F.col("label").alias("predicted")), "slot"
    )
    return labels.join(decisions).select(
        "doc_id", "predicted", "score", "margin", "confidence"
    )


def empty_predictions(documents: DataFrame, slots: Lookup) -> DataFrame:
    """Return an empty DataFrame with the prediction schema, for a classifier with no classes."""
    empty_df = empty_table(documents.sparkSession, decisions_schema(documents))
    predicted = F.lit(None).cast(slots.frame.schema["label"].dataType)
    return empty_df.withColumn("slot", predicted).withColumnRenamed("slot", "predicted")
