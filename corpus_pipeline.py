"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in
the shared checkpoint directory and read back, so losing an executor recomputes at most part of one
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordvote.llm.exact_dedup import drop_exact_duplicates
from wordvote.llm.jaccard_join import drop_near_duplicates
from wordvote.llm.mixing import mix_sources
from wordvote.llm.queries import (
    MIX_CONFIG,
    build_packed_pieces,
    read_documents,
    fit_toxicity_model,
)
from wordvote.llm.toxicity import drop_toxic
from wordvote.operators.checkpoints import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by models trained on the ``labels`` table.

    Without labels, no document is classified as toxic. In this stage and the next three, rows with
    a null id are dropped, rows are deduplicated by id, null text is treated as empty, and all
    columns pass through unchanged.
    """
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace. All blank texts count as duplicates of each other."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are never matched."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share."""
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ``ids`` into sequences. Each document copy has its own ``example_id``.

    `wordvote.llm.packing.assemble_sequences` turns the resulting pieces into training rows.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the ``documents`` table and return one row per packed piece."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), as_table=True)
    return docs
