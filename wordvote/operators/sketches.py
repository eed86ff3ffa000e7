"""Single-pass profiling of a training corpus that shuffles sketches instead of terms.

Sketches are merged in two stages, so that no task receives one from every input partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wordvote.operators.checkpoints import materialize
from wordvote.operators.corpus import filter_labelled, whitespace_tokens
from wordvote.operators.lookup import Lookup

PARTITIONS_PER_SHARD = 500


def approx_vocabulary_sizes(corpus: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Count tokens and estimate distinct terms per class (``scope`` "class") and overall ("all").

    The default HyperLogLog size has a standard error of 0.6%.
    """
    shards = _group_tokens_by_class_shard(corpus).agg(
        F.count("*").alias("n_tokens"),
        F.hll_sketch_agg("term", log2_registers).alias("sketch"),
    )
    shards = materialize(shards)
    aggregations = [
        F.zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_terms"),
    ]
    per_class = shards.groupBy(F.lit("class").alias("scope"), "label").agg(
        *aggregations
    )
    overall = shards.agg(*aggregations).withColumn("scope", F.lit("all"))
    return per_class.unionByName(overall, allowMissingColumns=True)


def approx_frequent_terms(
    corpus: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return the terms making up at least ``min_share`` of a class's tokens, with estimated counts.

    Regardless of row order, no such term is missed, no count is off by more than ``max_error`` of
    the class's tokens, and no term with a share below ``min_share - max_error`` is returned.
    """
    # A shard undercounts only the terms outside its top k, each by less than 1 / k of its tokens,
    # and its frequent-items sketch overcounts by less than 3.5 / max_tracked of its tokens.
    half_error = max_error / 2
    k = math.ceil(2 / half_error)
    max_tracked = math.ceil(7 / half_error)
    top_k = F.call_function("approx_top_k", F.col("term"), F.lit(k), F.lit(max_tracked))
    shards = materialize(
        _group_tokens_by_class_shard(corpus).agg(
            F.count("*").alias("n_tokens"), top_k.alias("top")
        )
    )

    totals = Lookup.of(
        shards.groupBy("label").agg(F.sum("n_tokens").alias("class_tokens")), "label"
    )
    counts = (
        shards.select("label", F.inline("top").alias("term", "n"))
        .groupBy("label", "term")
        .agg(F.sum("n").alias("approx_n"))
    )
    return totals.join(counts).where(
        F.col("approx_n") >= (min_share - half_error) * F.col("class_tokens")
    )


def _group_tokens_by_class_shard(corpus: DataFrame) -> GroupedData:
    shard = F.floor(F.spark_partition_id() / PARTITIONS_PER_SHARD).alias("shard")
    return whitespace_tokens(
        filter_labelled(corpus).select("label", "text", shard)
    ).groupBy("label", "shard")
