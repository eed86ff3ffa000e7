"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for 32-bit integers.

Level 0 stores the lowest bits of every value. Its continuation bitmap flags the values that need
more bits, and the next level stores the next bits of only those values. A value's index in the next
level is its rank (the number of set bits before its own), computed from one rank directory entry
and at most 64 bytes of the bitmap. Random access thus takes a few small reads and no block decoding.

Binary layout (little-endian)::

    u64 number of levels, then u64 width and u64 count for each level
    for each level: its bit-packed chunks
        and, except for the last level, its bitmap and the u64 rank of every 512th bit
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

RANK_BLOCK_BITS = 512
MAX_WIDTH = 16

_U64 = np.dtype("<u8")
_VALUES_PER_CHUNK = 2**16


def encode(values: np.ndarray) -> Iterator[bytes]:
    """Encode an array of unsigned integers, yielding byte strings to be written in order."""
    levels = find_optimal_levels(values)
    yield np.array([len(levels), *np.ravel(levels)], _U64).tobytes()
    for width, _ in levels[:-1]:
        yield from _pack_bits(values, width)
        high_bits = values >> width
        bitmap = np.packbits(high_bits > 0, bitorder="little")
        blocks = np.pad(bitmap, (0, -len(bitmap) % (RANK_BLOCK_BITS // 8)))
        popcounts = (
            np.bitwise_count(blocks.view(_U64))
            .reshape(-1, RANK_BLOCK_BITS // 64)
            .sum(axis=1)
        )
        directory = np.insert(popcounts.cumsum(dtype=_U64), 0, 0)
        yield bitmap.tobytes()
        yield directory[: len(values) // RANK_BLOCK_BITS + 1].tobytes()
        values = high_bits[np.flatnonzero(high_bits)]
    yield from _pack_bits(values, levels[-1][0])


def find_optimal_levels(values: np.ndarray) -> tuple[tuple[int, int], ...]:
    """Return the (width, count) of each level in the smallest encoding, by dynamic programming."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    counts = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, n_bits)),
    ]

    @cache
    def find_min_cost(low: int) -> tuple[float, tuple]:
        candidates = []
        for high in range(low + 1, min(low + MAX_WIDTH, n_bits) + 1):
            cost, levels = find_min_cost(high)
            overhead_bits = 1 + 64 / RANK_BLOCK_BITS if levels else 0
            level = (high - low, counts[low])
            candidates.append(
                (cost + counts[low] * (high - low + overhead_bits), (level, *levels))
            )
        return min(candidates, default=(0, ()))

    return find_min_cost(0)[1]


@dataclass(frozen=True)
class _Level:
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class Reader:
    """Random-access reader for data encoded at byte ``offset``. ``read`` takes (size, offset)."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int = 0):
        self._read = read
        n_levels = int.from_bytes(read(8, offset), "little")
        shapes = (
            np.frombuffer(read(16 * n_levels, offset + 8), _U64).reshape(-1, 2).tolist()
        )
        offset += 8 + 16 * n_levels
        self._count = shapes[0][1]
        self._levels = []
        for width, count in shapes:
            bitmap_offset = offset + _n_bytes(width * count)
            directory_offset = bitmap_offset + _n_bytes(count)
            self._levels.append(_Level(width, offset, bitmap_offset, directory_offset))
            offset = directory_offset + 8 * (count // RANK_BLOCK_BITS + 1)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, position: int) -> int:
        return int(self.between(position, position + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values at positions ``[start, stop)``, reading only the bytes needed."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is outside of {len(self)} numbers")
        return self._decode(0, start, stop - start)

    def _decode(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        bits = np.zeros((count, MAX_WIDTH), np.uint8)
        chunk_bits = self._bits(
            level.chunks_at, start * level.width, count * level.width
        )
        bits[:, : level.width] = chunk_bits.reshape(count, level.width)
        values = np.packbits(bits, bitorder="little").view("<u2").astype("<u4")
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._bits(level.bitmap_at, start, count).view(bool)
            )
            if len(continued):
                high_bits = self._decode(
                    depth + 1, self._rank(level, start), len(continued)
                )
                values[continued] |= high_bits << level.width
        return values

    def _rank(self, level: _Level, position: int) -> int:
        block, remainder = divmod(position, RANK_BLOCK_BITS)
        block_rank = int.from_bytes(
            self._read(8, level.directory_at + 8 * block), "little"
        )
        return block_rank + int(
            self._bits(level.bitmap_at, position - remainder, remainder).sum()
        )

    def _bits(self, offset: int, first: int, count: int) -> np.ndarray:
        bit_offset = first % 8
        data = np.frombuffer(
            self._read(_n_bytes(bit_offset + count), offset + first // 8), np.uint8
        )
        return np.unpackbits(data, bitorder="little")[bit_offset : bit_offset + count]


def _pack_bits(values: np.ndarray, width: int) -> Iterator[bytes]:
    for start in range(0, len(values), _VALUES_PER_CHUNK):
        low_bytes = (
            values[start : start + _VALUES_PER_CHUNK].astype("<u2").view(np.uint8)
        )
        bits = np.unpackbits(low_bytes, bitorder="little").reshape(-1, MAX_WIDTH)
        yield np.packbits(bits[:, :width], bitorder="little").tobytes()


def _n_bytes(n_bits: int) -> int:
    return (n_bits + 7) // 8
