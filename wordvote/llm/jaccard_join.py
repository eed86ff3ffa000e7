"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each document becomes its set of
distinct shingles, or a single shingle if it has too few words. Candidates are pruned in stages,
none of which can produce a false negative:

1. Documents with identical shingle sets are collapsed to one representative.
2. The document frequency of each shingle is computed. Most shingles occur in only one document and
   cannot contribute to an overlap, so documents with too few shared shingles are pruned.
3. Documents that differ only in such unique shingles, like instances of the same template, are
   also collapsed to one representative.
4. The rest go into the token-group matrix of `wordvote.llm.set_groups`. Two groups are compared
   only if they share one of their members' rarest shingles, as similar sets must (prefix
   filtering), so boilerplate does not generate candidate pairs.

Null and duplicate ids are handled as described in `wordvote.llm.documents`. A text with no words
never matches another document.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.llm.documents import (
    select_document_texts,
    with_duplicate_stats,
    exclude_documents,
)
from wordvote.llm.id_sets import IdSet, join_annotations
from wordvote.llm.set_groups import (
    GROUP_SIZE,
    SETS,
    as_fraction,
    count_tokens,
    is_similar,
    link_similar_sets,
)
from wordvote.llm.words import compute_set_digests, shingle_sets
from wordvote.operators.checkpoints import materialize, measure
from wordvote.operators.lookup import Lookup
from wordvote.ragged import Ragged, lengths_to_offsets, concat_ranges
from wordvote.tasks import (
    Batches,
    Columns,
    map_cogroups,
    map_groups,
    map_chunks,
    n_parts,
    pack_by_key,
    split_batches,
)

SHINGLES_PER_SHARD = 2**20


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_size: int = GROUP_SIZE,
    count_links: bool = True,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each document.

    Two documents are linked if their similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and ``n_links`` is the exact number of direct links.
    Setting ``count_links=False`` omits that column, which makes very large clusters much cheaper.
    """
    exact_threshold = as_fraction(threshold)
    texts = select_document_texts(docs)
    fingerprint_fn = partial(_fingerprint_batch, width=width)
    fingerprints = map_chunks(
        texts, fingerprint_fn, "doc_id long, size long, digest binary"
    )
    fingerprints, metrics = measure(fingerprints, n_shingles=F.sum("size"))
    members = materialize(
        with_duplicate_stats(fingerprints, "doc_id", ["digest"]).drop("digest")
    )
    representatives = _select_representatives(texts, members)
    sets = materialize(
        _find_shared_shingles(
            representatives, metrics["n_shingles"], width, exact_threshold
        )
    )
    components = _link_variants(sets, exact_threshold, group_size, count_links)

    has_words = F.col("size") > 0
    component_id = F.when(has_words, F.coalesce("component_id", "first_id"))
    n_links = F.when(has_words, F.col("n_equals") - 1 + F.zeroifnull("n_links"))
    component_lookup = Lookup.of(
        components.withColumnRenamed("set_id", "first_id"), "first_id"
    )
    return component_lookup.join(members, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce(component_id, "doc_id").alias("component_id"),
        *([F.zeroifnull(n_links).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each component, with all its columns."""
    components = jaccard_join(docs, width, threshold, count_links=False)
    return exclude_documents(
        docs, components.where(F.col("component_id") != F.col("doc_id"))
    )


def _fingerprint_batch(batch: pa.RecordBatch, width: int) -> Columns:
    sets = shingle_sets(batch["text"], width)
    return {
        "doc_id": batch["doc_id"],
        "size": sets.lengths,
        "digest": compute_set_digests(sets),
    }


def _select_representatives(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the lowest-id text for each distinct shingle set, with its group size as ``weight``."""
    is_representative = F.col("first_id") == F.col("doc_id")
    representatives = IdSet.of(members.where(~is_representative)).outside(texts)
    duplicate_counts = members.where(
        is_representative & (F.col("n_equals") > 1)
    ).select("doc_id", "n_equals")
    return join_annotations(
        representatives, Lookup.of(duplicate_counts, "doc_id"), "left"
    ).select("doc_id", "text", F.coalesce("n_equals", F.lit(1)).alias("weight"))


def _find_shared_shingles(
    texts: DataFrame, n_shingles: int | None, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's shared shingles, rarest first, dropping documents with too few.

    Documents are hash-partitioned into shards. Each shard pre-aggregates its shingle counts and
    sends them to the bucket that owns each shingle, so even a shingle found in every document is
    shuffled only once per shard. The buckets return the totals for shared shingles. Only four bytes
    of each hash are shuffled: a collision just inflates a count, which can cost time but never
    loses a link.
    """
    n_shards = n_parts(texts.sparkSession, n_shingles, SHINGLES_PER_SHARD)
    dropped_bits = 32 - (n_shards.bit_length() - 1)
    shards = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), n_shards)
    ).repartition("shard")
    counts = map_groups(
        shards,
        ["shard"],
        partial(_count_shard_shingles, width=width, dropped_bits=dropped_bits),
        "bucket long, keys binary, counts binary, shard long",
    )
    totals = map_groups(
        counts, ["bucket"], _add_up, "shard long, keys binary, totals binary"
    )
    return map_cogroups(
        shards,
        totals,
        ["shard"],
        partial(
            _filter_shared_shingles,
            width=width,
            dropped_bits=dropped_bits,
            threshold=threshold,
        ),
        "set_id long, size long, weight long, tokens binary, digest binary",
    )


def _count_shard_shingles(shard: pa.Table, width: int, dropped_bits: int) -> Columns:
    hashes = _build_shingle_sets(iter(shard.to_batches()), width).values
    keys, counts = np.unique(hashes >> dropped_bits, return_counts=True)
    packed = pack_by_key(
        "bucket", keys >> 32, keys=keys.astype("u4"), counts=counts.astype("u4")
    )
    return packed | {"shard": np.full(len(packed["bucket"]), shard["shard"][0].as_py())}


def _add_up(bucket: pa.Table) -> Columns:
    keys = Ragged.from_binary(bucket["keys"], "u4")
    key_codes, _ = pd.factorize(keys.values)
    totals = np.bincount(key_codes, Ragged.from_binary(bucket["counts"], "u4").values)[
        key_codes
    ]
    shared_keys = keys.where(totals > 1)
    return pack_by_key(
        "shard",
        np.repeat(bucket["shard"].to_numpy(), shared_keys.lengths),
        keys=shared_keys.values.astype("u8")
        | np.uint64(bucket["bucket"][0].as_py() << 32),
        totals=totals[totals > 1].astype("f4"),
    )


def _filter_shared_shingles(
    shard: pa.Table, told: pa.Table, width: int, dropped_bits: int, threshold: Fraction
) -> Columns:
    if not len(told):
        return {}
    sets = _build_shingle_sets(iter(shard.to_batches()), width)
    shared_keys = pd.Index(Ragged.from_binary(told["keys"], "u8").values)
    key_indices = sets.holding(shared_keys.get_indexer(sets.values >> dropped_bits))
    shared, key_indices = (
        ragged.where(key_indices.values >= 0) for ragged in (sets, key_indices)
    )
    is_candidate = is_similar(shared.lengths, sets.lengths, shared.lengths, threshold)
    rows = np.flatnonzero(is_candidate & (sets.lengths > 0))

    shared = shared.take(rows)
    totals = Ragged.from_binary(told["totals"], "f4").values[
        key_indices.take(rows).values
    ]
    # The sort is stable, so shingles with equal frequency stay in hash order.
    rarest_first = shared.holding(shared.values[np.lexsort((totals, shared.rows))])
    return {
        "set_id": shard["doc_id"].take(rows),
        "size": sets.lengths[rows],
        "weight": shard["weight"].take(rows),
        "tokens": rarest_first.to_binary(),
        "digest": compute_set_digests(shared),
    }


def _build_shingle_sets(batches: Batches, width: int) -> Ragged:
    parts = [shingle_sets(batch["text"], width) for batch in split_batches(batches)]
    lengths = np.concatenate([part.lengths for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def _link_variants(
    sets: DataFrame, threshold: Fraction, group_size: int, count_links: bool
) -> DataFrame:
    """Return set_id, component_id and n_links for each set with at least one link.

    Variants are sets with the same size and the same shared shingles. They have identical links to
    other sets, and either all pairs of them are similar or none are.
    """
    mutually_similar = is_similar(
        count_tokens(), F.col("size"), F.col("size"), threshold
    )
    variants = with_duplicate_stats(
        sets.withColumn("mutual", mutually_similar),
        "set_id",
        ["digest", "size"],
        F.col("weight"),
    )

    representatives = variants.where(F.col("set_id") == F.col("first_id"))
    keyed_sets = map_chunks(
        representatives.select(
            "set_id", "size", F.col("n_equals").alias("weight"), "tokens"
        ),
        partial(_with_prefix_keys, threshold=threshold),
        SETS,
        by="tokens",
    )
    components = link_similar_sets(keyed_sets, threshold, group_size, count_links)
    n_variant_links = F.when(
        F.col("mutual"), F.col("n_equals") - F.col("weight")
    ).otherwise(0)
    return (
        Lookup.of(components.withColumnRenamed("set_id", "first_id"), "first_id")
        .join(variants.drop("tokens"), "left")
        .where(F.col("component_id").isNotNull() | (n_variant_links > 0))
        .select(
            "set_id",
            F.coalesce("component_id", "first_id").alias("component_id"),
            (F.zeroifnull("n_links") + n_variant_links).alias("n_links"),
        )
    )


def _with_prefix_keys(batch: pa.RecordBatch, threshold: Fraction) -> Columns:
    """Add each set's rarest shingles as prefix-filtering keys (Xiao et al., 2008).

    For threshold t, a set shares at least a fraction t of its shingles with any similar set, and at
    least 2t / (1 + t) with one that is no smaller. The rarest shingle of the overlap sorts before
    all the others, so it is in both the probing prefix (``probes``) of the larger set and the
    indexing prefix (``marks``) of the smaller. ``family`` is the MinHash of the remaining, more
    frequent shingles, which near duplicates share regardless of their edits.
    """
    tokens = Ragged.from_binary(batch["tokens"], np.int64)
    sizes = batch["size"].to_numpy()
    suffix_lengths = np.repeat(tokens.lengths, tokens.lengths) - concat_ranges(
        0, tokens.lengths
    )

    def in_prefix(min_overlap: Fraction) -> np.ndarray:
        return (
            suffix_lengths * min_overlap.denominator
            >= np.repeat(sizes, tokens.lengths) * min_overlap.numerator
        )

    return dict(zip(batch.column_names, batch.columns)) | {
        "family": tokens.where(~in_prefix(threshold) | (suffix_lengths == 1)).reduce(
            np.minimum
        ),
        "probes": tokens.where(in_prefix(threshold)).to_binary(),
        "marks": tokens.where(in_prefix(2 * threshold / (1 + threshold))).to_binary(),
    }
