"""A Bloom filter of 64-bit keys, built on executors and capped at the broadcast budget.

It is used only as an optimization: with too many keys for the budget, the false positive rate rises
until eventually every key passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordvote.llm.words import mix64
from wordvote.ragged import Ragged
from wordvote.session import get_broadcast_budget
from wordvote.tasks import Batches, Columns, map_groups, map_partitions, pack_by_key

# Gives a false positive rate of about 4%.
BITS_PER_KEY = 8

_WORDS_PER_SEGMENT = 2**15
_ONE = np.uint64(1)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: a key sets three bits in one word, so a lookup is one memory access."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> BloomFilter:
        """Build a filter from a DataFrame with ``n_keys`` distinct values in its ``key`` column."""
        max_words = get_broadcast_budget(keys.sparkSession) // 8
        n_words = min(math.ceil(n_keys * BITS_PER_KEY / 64), max_words)
        if not n_keys or n_keys > 64 * n_words:
            return cls(np.array([2**64 - 1 if n_keys else 0], np.uint64))
        partition_fn = partial(_partition_hashes, n_words=n_words)
        partitioned = map_partitions(
            keys.select("key"), partition_fn, "segment long, hashes binary"
        )
        build_fn = partial(_build_segment, n_words=n_words)
        words = np.zeros(
            (math.ceil(n_words / _WORDS_PER_SEGMENT), _WORDS_PER_SEGMENT), np.uint64
        )
        segments = map_groups(
            partitioned, ["segment"], build_fn, "segment long, words binary"
        ).toArrow()
        for segment, bitmap in zip(segments["segment"].to_pylist(), segments["words"]):
            words[segment] = np.frombuffer(bitmap.as_buffer(), np.uint64)
        return cls(words.ravel()[:n_words])

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        hashes = mix64(keys.view(np.uint64))
        masks = _bits(hashes)
        return self.words.take(_places(hashes, len(self.words))) & masks == masks


def _places(hashes: np.ndarray, n_words: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_words) >> 32).view(np.int64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (
        _ONE << (hashes & 63) | _ONE << (hashes >> 6 & 63) | _ONE << (hashes >> 12 & 63)
    )


def _partition_hashes(batches: Batches, n_words: int) -> Iterator[Columns]:
    for batch in batches:
        hashes = np.sort(mix64(batch["key"].to_numpy().view(np.uint64)))
        yield pack_by_key(
            "segment", _places(hashes, n_words) // _WORDS_PER_SEGMENT, hashes=hashes
        )


def _build_segment(segment: pa.Table, n_words: int) -> Columns:
    hashes = Ragged.from_binary(segment["hashes"], np.uint64).values
    words = np.zeros(_WORDS_PER_SEGMENT, np.uint64)
    np.bitwise_or.at(
        words, _places(hashes, n_words) % _WORDS_PER_SEGMENT, _bits(hashes)
    )
    return {"segment": segment["segment"][:1], "words": [words.tobytes()]}
