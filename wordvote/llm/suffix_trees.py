"""Count frequent phrases with a vertically partitioned word suffix tree (Mansour et al., 2011).

The tree holds the suffixes of every text segment, truncated to the maximum phrase length. It is too
large for one machine, so it is partitioned by prefix. A prefix with more leaves than the memory
budget allows is repeatedly extended by one word, and the resulting prefixes are packed into groups
that each fill the budget. Each task builds the subtrees of one group independently and computes a
node's count as the sum over its leaves. Only nodes above the partition boundaries need to be summed
across groups.

Three optimizations reduce shuffle volume without changing any count. Identical suffixes within a
chunk of the corpus are pre-aggregated into one leaf. A suffix is truncated before its first rare
word, since no frequent phrase contains one. The most frequent words are dictionary-encoded as two
bytes each.

Words are identified by 64-bit keys that include their scope (such as the language).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.llm.key_sums import find_frequency_cutoff
from wordvote.llm.words import mix64
from wordvote.operators.checkpoints import materialize
from wordvote.ragged import Ragged, run_start_mask, lengths_to_offsets
from wordvote.session import get_broadcast_budget
from wordvote.tasks import (
    Batches,
    Columns,
    map_groups_in_batches,
    map_chunks,
    stable_argsort,
    pack_by_key,
)

# A leaf takes about 150 bytes while its subtree is built.
LEAVES_PER_GROUP = 2**20
CODED_WORDS = 2**16 - 1

_PORTION_BYTES = 2**21
# Prefixes are sized and packed by hash bucket (cell); a group has about this many cells.
_CELLS_PER_GROUP = 256
# Maximum fraction of a group that a cell may take before its prefixes are extended.
_LARGEST_CELL = 1 / 4
# Leaves sampled per group to estimate cell sizes. The estimates affect only the partition plan.
_LEAVES_SEEN_PER_GROUP = 2**15
# With more groups than this, each task builds several sequentially.
_MOST_TASKS = 2**17
_NO_WORD, _EXTENDED = 0, -1

# Maps a batch of documents to the word keys of each run (a segment that phrases cannot cross).
RunExtractor = Callable[[pa.RecordBatch], Ragged]


def count_phrases(
    texts: DataFrame,
    runs_of: RunExtractor,
    words: DataFrame,
    max_words: int,
    min_count: int,
    leaves_per_group: int = LEAVES_PER_GROUP,
) -> DataFrame:
    """Return keys and n for phrases of 2 to ``max_words`` words seen at least ``min_count`` times.

    ``words`` holds the ``key`` and count ``n`` of the words that make up most of the runs.
    """
    sc = texts.sparkSession.sparkContext
    n_words = words.agg(F.sum("n")).first()[0] or 0
    partitioner = PrefixPartitioner.plan(
        texts, runs_of, n_words, max_words, leaves_per_group
    )
    frequent_keys = (
        words.where(find_frequency_cutoff(words, CODED_WORDS)[0])
        .select("key")
        .toArrow()["key"]
        .to_numpy()
    )
    codebook = sc.broadcast(
        pd.Index(np.append(_NO_WORD, frequent_keys).view(np.uint64))
    )

    leaves = map_chunks(
        texts,
        partial(
            _encode_suffixes,
            runs_of=runs_of,
            cuts=sc.broadcast(partitioner),
            coded=codebook,
        ),
        "group int, counts binary, depths binary, lengths binary, codes binary, others binary",
        n_bytes=_PORTION_BYTES,
    )
    nodes = map_groups_in_batches(
        leaves.repartitionById(
            min(int(partitioner.groups.max()) + 1, _MOST_TASKS), "group"
        ),
        ["group"],
        partial(
            _build_subtrees,
            coded=codebook,
            depth=max_words,
            min_count=min_count,
            budget=leaves_per_group,
        ),
        "keys array<long>, n long",
    )
    return (
        nodes.groupBy("keys").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )


@dataclass(frozen=True)
class SuffixLeaves:
    """Truncated suffixes and their ``counts``. ``words`` has a row per depth, padded with zeros."""

    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, runs: Ragged, depth: int) -> SuffixLeaves:
        """Extract the distinct suffixes of at least two words from ``runs``."""
        words = np.append(runs.ending_in(_NO_WORD).values, np.zeros(depth, np.uint64))
        starts = np.flatnonzero((words[:-1] != _NO_WORD) & (words[1:] != _NO_WORD))
        suffixes = np.stack([words[level:].take(starts) for level in range(depth)])
        for level in range(3, depth):
            suffixes[level] *= suffixes[level - 1] != _NO_WORD
        return cls(suffixes, np.ones(len(starts), np.int64)).merged()[0]

    def take(self, rows: np.ndarray) -> SuffixLeaves:
        """Return the leaves at the given indices, in that order."""
        return SuffixLeaves(self.words.take(rows, axis=1), self.counts[rows])

    def merged(self) -> tuple[SuffixLeaves, np.ndarray]:
        """Merge duplicate leaves, summing their counts. Also return a source index for each."""
        paths = np.zeros(len(self.counts), np.uint64)
        for words in self.words:
            paths = _extend_path_hashes(paths, words)
        _, representatives, totals = _aggregate_nodes(paths, self.counts)
        return (
            SuffixLeaves(self.words.take(representatives, axis=1), totals),
            representatives,
        )


@dataclass(frozen=True)
class PrefixPartitioner:
    """Maps each (depth, cell) to a group id, or to `_EXTENDED` if its prefixes are extended."""

    groups: np.ndarray

    @classmethod
    def plan(
        cls,
        texts: DataFrame,
        runs_of: RunExtractor,
        n_words: int,
        depth: int,
        budget: int,
    ) -> PrefixPartitioner:
        """Extend prefixes level by level until every cell is small, then pack cells into groups."""
        spark = texts.sparkSession
        max_cells = get_broadcast_budget(spark) // (depth * np.dtype(np.int32).itemsize)
        n_cells = max(1, min(_CELLS_PER_GROUP * math.ceil(n_words / budget), max_cells))
        sample_fraction = min(1.0, _LEAVES_SEEN_PER_GROUP / budget)
        sample = materialize(texts.sample(sample_fraction, seed=0))

        sizes = np.zeros((depth, n_cells))
        groups = np.zeros((depth, n_cells), np.int32)
        for level in range(depth):
            partial_plan = spark.sparkContext.broadcast(cls(groups.copy()))
            count_suffixes = partial(
                _count_suffixes_per_cell,
                runs_of=runs_of,
                cuts=partial_plan,
                depth=level + 1,
            )
            chunk_counts = map_chunks(
                sample, count_suffixes, "cell long, n long", n_bytes=_PORTION_BYTES
            )
            cell_counts = (
                chunk_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
            )
            sizes[level, cell_counts["cell"].to_numpy()] = (
                cell_counts["n"].to_numpy() / sample_fraction
            )
            is_oversized = sizes[level] > budget * _LARGEST_CELL
            if level + 1 == depth or not is_oversized.any():
                break
            sizes[level, is_oversized], groups[level, is_oversized] = 0, _EXTENDED

        # Start a new group once the next cell might exceed the budget.
        offsets = np.cumsum(sizes).reshape(sizes.shape) - sizes
        group_ids = (offsets // (budget * (1 - _LARGEST_CELL))).astype(np.int32)
        return cls(np.where(groups == _EXTENDED, groups, group_ids))

    def locate(self, leaves: SuffixLeaves) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and cell of each leaf's partition prefix."""
        depths = np.zeros(len(leaves.counts), np.uint8)
        cells = np.zeros_like(leaves.counts)
        rows = np.arange(len(depths))
        paths = np.zeros(len(depths), np.uint64)
        for depth, (words, groups) in enumerate(zip(leaves.words, self.groups), 1):
            paths = _extend_path_hashes(paths, words[rows])
            level_cells = ((paths >> 32) * np.uint64(len(groups)) >> 32).view(np.int64)
            depths[rows], cells[rows] = depth, level_cells
            extended = np.flatnonzero(groups[level_cells] == _EXTENDED)
            rows, paths = rows[extended], paths[extended]
        return depths, cells


def _extend_path_hashes(paths: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each path from the root after appending one word."""
    return mix64(paths + words + np.uint64(1))


def _aggregate_nodes(
    paths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each leaf's node index, and each node's representative leaf and total count."""
    nodes, unique_paths = pd.factorize(paths)
    representatives = np.empty(len(unique_paths), np.int64)
    totals = np.zeros(len(unique_paths), np.int64)
    representatives[nodes] = np.arange(len(nodes))
    np.add.at(totals, nodes, counts)
    return nodes, representatives, totals


def _count_suffixes_per_cell(
    batch: pa.RecordBatch, runs_of: RunExtractor, cuts: Broadcast, depth: int
) -> Columns:
    depths, cells = cuts.value.locate(
        SuffixLeaves.of(runs_of(batch), len(cuts.value.groups))
    )
    return dict(
        zip(("cell", "n"), np.unique(cells[depths == depth], return_counts=True))
    )


def _encode_suffixes(
    batch: pa.RecordBatch, runs_of: RunExtractor, cuts: Broadcast, coded: Broadcast
) -> Columns:
    leaves = SuffixLeaves.of(runs_of(batch), len(cuts.value.groups))
    depths, cells = cuts.value.locate(leaves)
    groups = cuts.value.groups[depths - 1, cells]
    order = stable_argsort(groups)
    leaves, groups = leaves.take(order), groups[order]
    is_word = leaves.words != _NO_WORD
    lengths = is_word.sum(axis=0, dtype=np.uint8)
    group_offsets = lengths_to_offsets(lengths)[
        np.append(np.flatnonzero(run_start_mask(groups)), len(groups))
    ]
    counts = leaves.counts.astype(np.uint32)
    packed = pack_by_key(
        "group", groups, counts=counts, depths=depths[order], lengths=lengths
    )
    words = Ragged(leaves.words.T[is_word.T], group_offsets)
    codes = words.holding(
        np.maximum(coded.value.get_indexer(words.values), 0).astype(np.uint16)
    )
    return packed | {
        "codes": codes.to_binary(),
        "others": words.where(codes.values == 0).to_binary(),
    }


def _decode_suffixes(
    batch: pa.RecordBatch, coded: Broadcast, depth: int
) -> tuple[SuffixLeaves, np.ndarray]:
    keys = coded.value.to_numpy().take(
        Ragged.from_binary(batch["codes"], np.uint16).values
    )
    keys[keys == _NO_WORD] = Ragged.from_binary(batch["others"], np.uint64).values
    lengths = Ragged.from_binary(batch["lengths"]).values
    words = np.zeros((len(lengths), depth), np.uint64)
    words[np.arange(depth) < lengths[:, None]] = keys
    counts = Ragged.from_binary(batch["counts"], np.uint32).values.astype(np.int64)
    return SuffixLeaves(words.T, counts), Ragged.from_binary(batch["depths"]).values


def _merge_leaves(
    leaf_batches: Iterable[tuple], budget: int
) -> tuple[SuffixLeaves, np.ndarray]:
    """Combine a group's batches and return its leaves and their partition prefix lengths.

    Partitioning cannot split a single very frequent suffix, so duplicate leaves are merged whenever
    the buffer exceeds the budget.
    """

    def concat_buffered() -> tuple[SuffixLeaves, np.ndarray]:
        words, counts, depths = zip(
            *((part.words, part.counts, part_depths) for part, part_depths in buffered)
        )
        return SuffixLeaves(np.hstack(words), np.hstack(counts)), np.hstack(depths)

    buffered, n_unmerged = [], 0
    for leaves, depths in leaf_batches:
        buffered.append((leaves, depths))
        n_unmerged += len(depths)
        if n_unmerged > budget:
            leaves, depths = concat_buffered()
            leaves, representatives = leaves.merged()
            buffered, n_unmerged = [(leaves, depths[representatives])], 0
    return concat_buffered()


def _build_subtrees(
    batches: Batches, coded: Broadcast, depth: int, min_count: int, budget: int
) -> Columns:
    """Build a group's subtrees level by level, pruning infrequent nodes.

    A node above a partition boundary also has leaves in other groups, so its partial count is
    emitted even if it is below ``min_count``.
    """
    leaves, prefix_lengths = _merge_leaves(
        (_decode_suffixes(batch, coded, depth) for batch in batches), budget
    )
    rows = np.arange(len(prefix_lengths))
    paths = _extend_path_hashes(
        np.zeros(len(prefix_lengths), np.uint64), leaves.words[0]
    )
    phrases, counts = [], []
    for level in range(2, depth + 1):
        words = leaves.words[level - 1, rows]
        rows = rows[words != _NO_WORD]
        paths = _extend_path_hashes(paths, words)[words != _NO_WORD]
        nodes, representatives, totals = _aggregate_nodes(paths, leaves.counts[rows])
        representatives = rows[representatives]
        should_emit = (totals >= min_count) | (prefix_lengths[representatives] > level)
        phrases.append(leaves.words[:level, representatives[should_emit]].T.ravel())
        counts.append(totals[should_emit])
        rows = rows[should_emit[nodes]]
        paths = paths[should_emit[nodes]]
    lengths = np.repeat(np.arange(2, depth + 1), list(map(len, counts)))
    keys = Ragged(np.concatenate(phrases).view(np.int64), lengths_to_offsets(lengths))
    return {"keys": keys.to_lists(), "n": np.concatenate(counts)}
