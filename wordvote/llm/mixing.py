"""Resampling of sources to target weights, using only built-in Spark functions.

Words are counted per source, and a budget is allocated to the sources by weight. A source's
sampling rate is its target divided by its size: each of its documents is emitted ``floor(rate)``
times, and once more with probability equal to the fractional part. Sampling uses a seeded hash of
``doc_id``, so it is deterministic across reruns and task retries. Sources stay in a DataFrame
throughout, so there is no limit on their number.

Malformed rows are handled as described in `wordvote.llm.documents`. A null source is treated like
any other. A source without words, or without a positive weight, has target 0 and is not emitted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.documents import deduplicate_by_key, select_document_texts
from wordvote.operators.checkpoints import materialize, measure
from wordvote.operators.lookup import Lookup
from wordvote.operators.ranking import with_row_numbers, with_running_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Target composition and size of a mix.

    ``weights`` maps sources to their weights, or is a sequence assigned to the sources round-robin
    in code point order, nulls last. ``budget`` is the size of the mix as a multiple of the corpus
    size. Each target is capped at ``max_rate`` times its source's size, and the excess is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A `MixConfig` resolved for one corpus: document ``sizes`` and sampling rates by source."""

    sizes: DataFrame
    rates: Lookup
    seed: int

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each input as a ``row`` struct with source_size, target, rate and ``copies``."""
        keyed_df = docs.select(
            _null_safe_source_key().alias("key"), F.struct("*").alias("row")
        )
        doc_hash = F.xxhash64(F.lit(self.seed), F.col("row.doc_id").cast("long"))
        uniform = F.shiftrightunsigned(doc_hash, 11) / float(2**53)
        base_copies = F.floor("rate")
        copies = base_copies + (uniform < F.col("rate") - base_copies).cast("long")
        return self.rates.join(keyed_df).drop("key").withColumn("copies", copies)

    def emit(self, docs: DataFrame) -> DataFrame:
        """Return each row, unchanged, once per sampled copy."""
        repeats = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
        return self.allot(docs).select("row", F.explode(repeats)).select("row.*")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with the schema of ``docs``. Copies of a document keep its id."""
    return plan_mix(docs, config).emit(deduplicate_by_key(docs))


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Count the words of every document and derive each source's target and sampling rate."""
    n_words = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        select_document_texts(docs, "source").select(
            "doc_id", "source", n_words.alias("size")
        )
    )
    sources, stats = measure(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        n_sources=F.count("*"),
        size=F.zeroifnull(F.sum("source_size")),
    )
    sources = _with_source_weights(sources, config.weights, stats["n_sources"])
    water_level = _compute_water_level(
        sources, config.budget * stats["size"], config.max_rate
    )

    target = F.least(
        F.col("source_size") * float(config.max_rate), F.col("weight") * water_level
    )
    rate = F.zeroifnull(F.try_divide(target, "source_size"))
    rates = sources.select(
        _null_safe_source_key().alias("key"),
        "source_size",
        target.alias("target"),
        rate.alias("rate"),
    )
    return MixPlan(sizes, Lookup.of(rates, "key"), config.seed)


def _with_source_weights(
    sources: DataFrame, weights: Mapping | Sequence, n_sources: int
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(
            *(F.array(F.lit(name).cast("string")) for name in weights)
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(value) for value in weights.values()])
        )
        weight = F.try_element_at(weight_map, _null_safe_source_key())
    else:
        sources = with_row_numbers(
            sources, [], [F.asc_nulls_last("source")], "place", n_sources
        )
        weight_index = (F.col("place") % len(weights)).cast("int")
        weight = F.get(F.lit([float(value) for value in weights]), weight_index)
    return sources.select(
        "source", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
    )


def _compute_water_level(sources: DataFrame, budget: float, max_rate: float) -> float:
    """Return the water-filling level: the words per unit of weight given to uncapped sources.

    Sources reach their cap in order of size / weight. For each source, assuming that all earlier
    ones are capped gives a lower bound on the level. One bound is exact, so we take the maximum.
    """
    weighted_sources, stats = measure(
        sources.where(F.col("weight") > 0),
        n_sources=F.count("*"),
        weight=F.sum("weight"),
    )
    order_by = [F.col("source_size") / F.col("weight"), "source"]
    running_total_cols = {"size_so_far": "source_size", "weight_so_far": "weight"}
    cumulative_df = with_running_totals(
        weighted_sources, [], order_by, running_total_cols, stats["n_sources"]
    )
    remaining_budget = budget - max_rate * (F.col("size_so_far") - F.col("source_size"))
    remaining_weight = F.lit(stats["weight"]) - F.col("weight_so_far") + F.col("weight")
    return (
        cumulative_df.agg(
            F.max(F.try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )


def _null_safe_source_key() -> Column:
    """Return the source as a join key, wrapped in an array so that nulls match each other."""
    return F.array(F.col("source").cast("string"))
