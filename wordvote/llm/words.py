"""Vectorized tokenization and shingling of text batches into 64-bit hashes.

The collision probability for two distinct words or shingles is about one in 10**19.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wordvote.ragged import Ragged, lengths_to_offsets, concat_ranges

WHITESPACE = " \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedWords:
    """Tokenized texts: word ``hashes`` per text, and each word's byte range in ``letters``."""

    letters: Ragged
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: str = WHITESPACE,
    fold_case: bool = True,
) -> TokenizedWords:
    """Split texts on runs of ASCII ``separators``, lower-casing A-Z if ``fold_case`` is set."""
    raw = Ragged.from_binary(texts)
    normalized = _normalize_bytes(raw.values, separators, fold_case)

    in_word = normalized != ord(" ")
    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[raw.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = Ragged(
        hash_bytes(normalized, starts, ends), np.searchsorted(starts, raw.offsets)
    )
    return TokenizedWords(raw.holding(normalized), starts, ends, hashes)


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z and normalize whitespace to a single space before each word."""
    raw = Ragged.from_binary(texts).starting_with(ord(" "))
    normalized = _normalize_bytes(raw.values, WHITESPACE, fold_case=True)
    keep_mask = normalized != ord(" ")
    keep_mask[:-1] |= keep_mask[1:].copy()
    n_dropped = np.searchsorted(np.flatnonzero(~keep_mask), raw.offsets)
    return (
        Ragged(normalized[keep_mask], raw.offsets - n_dropped)
        .to_binary()
        .view(pa.string())
    )


def shingles(words: Ragged, width: int, keep_short: bool = True) -> Ragged:
    """Hash every sliding window of ``width`` values in each row, in order.

    With ``keep_short``, a non-empty row shorter than ``width`` yields one hash of all its values.
    """
    n_words = words.lengths
    counts = np.maximum(n_words - width + 1, (n_words > 0) & keep_short)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(n_words, width), counts)

    prefix_sums = np.zeros(len(words.values) + 1, np.uint64)
    np.cumsum(words.values * _powers(_STEP, len(words.values)), out=prefix_sums[1:])
    rolling_hashes = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _STEP_INVERSE, len(words.values)
    )[starts]
    return Ragged(mix64(rolling_hashes), lengths_to_offsets(counts))


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Ragged:
    """Return each text's distinct word shingle hashes in ascending order, ignoring ASCII case."""
    return shingles(split_words(texts).hashes, width).distinct()


def compute_set_digests(sets: Ragged) -> pa.Array:
    """Compute a 16-byte digest for each set of hashes. Equal sets have equal digests."""
    halves = np.column_stack([sets.reduce(), sets.holding(mix64(sets.values)).reduce()])
    return Ragged(halves.ravel(), 2 * np.arange(len(sets) + 1)).to_binary()


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice of a byte array in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return mix64(blocks + n_remaining.view(np.uint64) * _STEP)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_idx] - 1) // 8
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    slice_idx = np.repeat(long_idx, n_tail_blocks)
    tail_hashes = hash_blocks(
        starts[slice_idx] + block_offsets, lengths[slice_idx] - block_offsets
    )
    hashes[long_idx] = mix64(
        hashes[long_idx]
        + Ragged(tail_hashes, lengths_to_offsets(n_tail_blocks)).reduce()
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def _normalize_bytes(data: np.ndarray, separators: str, fold_case: bool) -> np.ndarray:
    """Replace each separator with a space, and lower-case A-Z if ``fold_case`` is set."""
    upper = string.ascii_uppercase if fold_case else ""
    table = bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + upper.lower()).encode()
    )
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base))
