"""Remove paragraphs and passages that already appear in an earlier document.

Paragraphs (the lines of a text) are compared by their word shingles. MinHash signatures are split
into LSH bands tuned for a target recall. Paragraphs that collide in a band become candidates, their
exact Jaccard similarity is verified, and the verified links are clustered into connected
components. Each component keeps only the paragraphs in the document with the smallest id. Exact
duplicates share one representative, and candidates are compared in groups
(`wordvote.llm.set_groups`), so buckets of any size are neither capped nor expanded into pairs.

Paragraph similarity misses a passage pasted into otherwise different paragraphs. Each run of
``passage_words`` words is therefore also treated as a paragraph, with a single MinHash value as its
signature, which adjacent runs usually share. Colliding runs are verified to match word for word.
Runs already removed by paragraph deduplication are excluded, so their next occurrence is kept.

See `wordvote.llm.jaccard_join` for word tokenization and `wordvote.llm.documents` for how malformed
rows are handled. Text that repeats only within one document, or is shorter than both minimum
lengths, is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.documents import select_document_texts, with_duplicate_stats
from wordvote.llm.id_sets import IdSet, join_annotations
from wordvote.llm.set_groups import GROUP_SIZE, SETS, as_fraction, link_similar_sets
from wordvote.llm.words import (
    TokenizedWords,
    split_words,
    mix64,
    compute_set_digests,
    shingles,
)
from wordvote.operators.checkpoints import materialize, releasing_shuffles
from wordvote.operators.lookup import Lookup
from wordvote.ragged import Ragged, run_start_mask, lengths_to_offsets, concat_ranges
from wordvote.tasks import Columns, map_chunks


@dataclass(frozen=True)
class Settings:
    """Duplicate detection settings.

    Paragraphs with at least ``paragraph_words`` words are duplicates if their Jaccard similarity
    over ``width``-word shingles reaches ``threshold``. A pair exactly at the threshold is found
    with probability ``recall``, using at most ``max_hashes`` MinHash values. All runs of
    ``passage_words`` words are compared.
    """

    width: int = 5
    threshold: float = 0.8
    paragraph_words: int = 20
    passage_words: int = 50
    recall: float = 0.999
    max_hashes: int = 64
    group_size: int = GROUP_SIZE


def remove_duplicate_passages(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return doc_id, deduplicated text, n_removed, removed_bytes and ``removed`` per document.

    ``removed`` lists the deleted (start, end) spans as byte offsets into the original UTF-8 text.
    Each span runs from the start of a word to the next retained word, or to the end of the text.
    """
    texts = select_document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    with releasing_shuffles(docs.sparkSession):
        paragraphs = Lookup.of(
            _group_spans_by_document(find_duplicate_paragraphs(texts, settings)),
            "doc_id",
        )
        passages = find_duplicate_passages(texts, paragraphs, settings)
        all_spans = passages.unionByName(
            paragraphs.frame.select("doc_id", F.inline("spans"))
        )
        spans_by_doc = Lookup.of(_group_spans_by_document(all_spans), "doc_id")
    deduplicated = map_chunks(
        join_annotations(texts, spans_by_doc, "left"),
        _remove_spans,
        "doc_id long, text binary, n_removed long, removed_bytes long, "
        "removed array<struct<start: long, end: long>>",
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the (bands, rows per band) with the most rows that meets ``recall`` within budget."""
    for n_rows in range(max_hashes, 0, -1):
        for n_bands in range(1, max_hashes // n_rows + 1):
            if 1 - (1 - threshold**n_rows) ** n_bands >= recall:
                return n_bands, n_rows
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


def find_duplicate_paragraphs(texts: DataFrame, settings: Settings) -> DataFrame:
    """Return the paragraphs to remove as doc_id and ``first`` and ``stop`` word indices."""
    threshold = as_fraction(settings.threshold)
    shape = tune_bands(settings.threshold, settings.recall, settings.max_hashes)
    signatures = map_chunks(
        texts,
        partial(_compute_paragraph_signatures, settings=settings, shape=shape),
        "doc_id long, first int, stop int, digest binary, bands array<long>",
    )
    signatures = signatures.withColumn("set_id", F.monotonically_increasing_id())
    signatures = materialize(signatures, as_table=True)
    paragraphs = with_duplicate_stats(signatures.drop("bands"), "set_id", ["digest"])

    duplicate_ids = IdSet.of(
        paragraphs.where(F.col("set_id") != F.col("first_id")), "set_id"
    )
    distinct = duplicate_ids.outside(signatures)
    span_cols = ["doc_id", "first", "stop", "set_id"]
    # Group paragraphs by their largest bucket so that a large cluster spans only a few groups.
    largest_bucket = F.max(F.struct("n_rows", "key"))["key"].alias("family")
    candidates = (
        _filter_colliding_keys(
            distinct.select(*span_cols, F.explode("bands").alias("key"))
        )
        .groupBy(*span_cols)
        .agg(largest_bucket)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("first", "stop", "set_id", "family")).alias("spans")
        )
    )
    sets = map_chunks(
        join_annotations(texts, Lookup.of(candidates, "doc_id")),
        partial(_build_paragraph_sets, width=settings.width, shape=shape),
        SETS,
    )
    components = link_similar_sets(
        sets, threshold, settings.group_size, count_links=False
    ).drop("n_links")
    clusters = Lookup.of(components.withColumnRenamed("set_id", "first_id"), "first_id")
    clustered = (
        clusters.join(paragraphs, "left")
        .where(F.col("component_id").isNotNull() | (F.col("n_equals") > 1))
        .select(
            "doc_id",
            "first",
            "stop",
            F.coalesce("component_id", "first_id").alias("key"),
        )
    )
    return _filter_later_occurrences(clustered)


def find_duplicate_passages(
    texts: DataFrame, removed_spans: Lookup, settings: Settings
) -> DataFrame:
    """Like `find_duplicate_paragraphs`, for word runs not fully covered by ``removed_spans``."""
    length = settings.passage_words
    hash_batch = partial(_hash_runs, length=length)
    signatures = map_chunks(
        join_annotations(texts, removed_spans, "left"),
        hash_batch,
        "doc_id long, keys array<long>",
    )
    candidates = _filter_colliding_keys(
        materialize(signatures).select("doc_id", F.explode("keys").alias("key"))
    )
    candidates = candidates.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    runs = map_chunks(
        join_annotations(
            texts, Lookup.of(removed_spans.join_unskewed(candidates, "left"), "doc_id")
        ),
        partial(_extract_colliding_runs, length=length),
        "doc_id long, first int, key long",
    )
    duplicates_by_doc = _filter_later_occurrences(runs).groupBy("doc_id")

    def filter_boundary_runs(step: int) -> Column:
        """Keep runs that neither overlap nor adjoin the previous (-1) or next (1) run."""
        return F.filter(
            "runs",
            lambda start, i: F.nvl(
                F.abs(F.get("runs", i + step) - start) > length, F.lit(True)
            ),
        )

    merged_spans = F.inline(
        F.arrays_zip(filter_boundary_runs(-1), filter_boundary_runs(1))
    ).alias("first", "last")
    return (
        duplicates_by_doc.agg(F.sort_array(F.collect_list("first")).alias("runs"))
        .select("doc_id", merged_spans)
        .select("doc_id", "first", (F.col("last") + length).alias("stop"))
    )


def minhash_band_keys(sets: Ragged, n_bands: int, n_rows: int) -> Ragged:
    """Compute one LSH key per band of each hash set's MinHash signature."""
    hashes = (sets.values >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, n_bands * n_rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(sets), 1))
    for i, multiplier in enumerate(multipliers):
        band = keys[:, i // n_rows]
        band[:] = mix64(band) + sets.holding(hashes * multiplier).reduce(np.minimum)
    return Ragged(keys.view(np.int64).ravel(), n_bands * np.arange(len(sets) + 1))


def _filter_colliding_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, adding its count as ``n_rows``."""
    buckets = df.groupBy("key").agg(F.count("*").alias("n_rows"))
    return Lookup.of(buckets.where(F.col("n_rows") > 1), "key").join(df)


def _filter_later_occurrences(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` also occurs in a document with a smaller id.

    Most keys here occur in multiple documents, so the two sides of the join are similar in size.
    Both are materialized so that adaptive query execution can split partitions skewed by hot keys.
    """
    df = materialize(df, as_table=True)
    doc_id_ranges = df.groupBy("key").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    first_occurrences = materialize(
        doc_id_ranges.where(F.col("owner") < F.col("last")).drop("last")
    )
    return (
        df.join(first_occurrences, "key")
        .where(F.col("doc_id") > F.col("owner"))
        .drop("key", "owner")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "stop")).alias("spans")
    )


def _compute_paragraph_signatures(
    batch: pa.RecordBatch, settings: Settings, shape: tuple[int, int]
) -> Columns:
    words = split_words(batch["text"])
    newline_offsets = np.flatnonzero(
        Ragged.from_binary(batch["text"]).values == ord("\n")
    )
    bounds = np.union1d(
        np.searchsorted(words.starts, newline_offsets), words.hashes.offsets
    )
    is_long_enough = np.diff(bounds) >= settings.paragraph_words
    starts = bounds[:-1][is_long_enough]
    stops = bounds[1:][is_long_enough]
    rows = np.searchsorted(words.hashes.offsets, starts, side="right") - 1
    sets = _build_shingle_sets(words, starts, stops, settings.width)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "first": starts - words.hashes.offsets[rows],
        "stop": stops - words.hashes.offsets[rows],
        "digest": compute_set_digests(sets),
        "bands": minhash_band_keys(sets, *shape).to_lists(),
    }


def _build_paragraph_sets(
    batch: pa.RecordBatch, width: int, shape: tuple[int, int]
) -> Columns:
    words = split_words(batch["text"])
    sets = _build_shingle_sets(words, *_get_span_bounds(batch, words), width)
    bands = minhash_band_keys(sets, *shape).to_binary()
    return {
        "set_id": batch["spans"].flatten().field("set_id"),
        "size": sets.lengths,
        "weight": np.ones(len(sets), np.int64),
        "family": batch["spans"].flatten().field("family"),
        "tokens": sets.to_binary(),
        "probes": bands,
        "marks": bands,
    }


def _build_shingle_sets(
    words: TokenizedWords, starts: np.ndarray, stops: np.ndarray, width: int
) -> Ragged:
    lengths = stops - starts
    span_hashes = Ragged(
        words.hashes.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    return shingles(span_hashes, width).distinct()


def _hash_runs(batch: pa.RecordBatch, length: int) -> Columns:
    _, keys = _runs(batch, split_words(batch["text"]), length)
    keys = keys.where(run_start_mask(keys.values, keys.rows)).distinct()
    return {"doc_id": batch["doc_id"], "keys": keys.to_lists()}


def _extract_colliding_runs(batch: pa.RecordBatch, length: int) -> Columns:
    words = split_words(batch["text"])
    is_eligible, keys = _runs(batch, words, length)
    runs = shingles(words.hashes, length, keep_short=False)
    run_indices = np.flatnonzero(is_eligible)[
        np.isin(keys.values, batch["keys"].flatten().to_numpy())
    ]
    rows = runs.rows[run_indices]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "first": run_indices - runs.offsets[rows],
        "key": runs.values[run_indices].view(np.int64),
    }


def _runs(
    batch: pa.RecordBatch, words: TokenizedWords, length: int
) -> tuple[np.ndarray, Ragged]:
    """Return a mask of the ``length``-word runs not yet fully removed, and their MinHash values.

    Shingles are half the run length so that common phrases do not cause collisions.
    """
    n_runs = np.maximum(words.hashes.lengths - length + 1, 0)
    starts = concat_ranges(words.hashes.offsets[:-1], n_runs)
    cumulative_removed = lengths_to_offsets(_removed_word_mask(batch, words))
    is_eligible = (
        cumulative_removed[starts + length] - cumulative_removed[starts] < length
    )

    width = math.ceil(length / 2)
    shingle_hashes = shingles(words.hashes, width, keep_short=False)
    rolling_min = shingle_hashes.values.view(np.int64)
    for step in _doubling_steps(length - width + 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    keys = Ragged(
        rolling_min[concat_ranges(shingle_hashes.offsets[:-1], n_runs)],
        lengths_to_offsets(n_runs),
    )
    return is_eligible, keys.where(is_eligible)


def _doubling_steps(target_size: int) -> Iterator[int]:
    """Yield steps that grow a window from 1 to ``target_size``, at most doubling it each time."""
    window_size = 1
    while window_size < target_size:
        yield min(window_size, target_size - window_size)
        window_size *= 2


def _get_span_bounds(
    batch: pa.RecordBatch, words: TokenizedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of all ``spans`` as batch-relative word indices."""
    n_spans = batch["spans"].value_lengths().fill_null(0).to_numpy()
    doc_offsets = np.repeat(words.hashes.offsets[:-1], n_spans)
    spans = batch["spans"].flatten()
    return (
        doc_offsets + spans.field("first").to_numpy(),
        doc_offsets + spans.field("stop").to_numpy(),
    )


def _removed_word_mask(batch: pa.RecordBatch, words: TokenizedWords) -> np.ndarray:
    n_positions = len(words.starts) + 1
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=n_positions)
        for bounds in _get_span_bounds(batch, words)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    text_bytes = Ragged.from_binary(batch["text"])
    words = split_words(batch["text"])
    is_removed = _removed_word_mask(batch, words)
    rows = words.hashes.rows
    segment_starts = np.flatnonzero(run_start_mask(is_removed, rows))
    bounds = np.append(words.starts[segment_starts], len(text_bytes.values))
    removed_segments = np.flatnonzero(is_removed[segment_starts])
    rows = rows[segment_starts[removed_segments]]
    starts = bounds[removed_segments]
    ends = np.minimum(bounds[removed_segments + 1], text_bytes.offsets[rows + 1])

    keep_mask = np.ones(len(text_bytes.values), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    span_sizes = Ragged(
        ends - starts, lengths_to_offsets(np.bincount(rows, minlength=len(text_bytes)))
    )
    spans = pa.StructArray.from_arrays(
        [starts - text_bytes.offsets[rows], ends - text_bytes.offsets[rows]],
        ["start", "end"],
    )
    return {
        "doc_id": batch["doc_id"],
        "text": Ragged(
            text_bytes.values[keep_mask],
            lengths_to_offsets(text_bytes.lengths - span_sizes.reduce()),
        ).to_binary(),
        "n_removed": span_sizes.lengths,
        "removed_bytes": span_sizes.reduce(),
        "removed": pa.ListArray.from_arrays(span_sizes.offsets.astype(np.int32), spans),
    }
