"""Directly addressable codes: compact integers with random access.

Each integer is split into chunks of eight bits. The lowest chunks of all
integers form level 0; a bitmap beside each level marks the integers that go
on, whose next chunks form the next level, in the same order. The place of an
integer in the next level is the number of marks before it, which a directory
of running counts gives in one step. So any integer is read from a few bytes,
without decoding its neighbours.

Layout, little-endian: the magic ``DAC1``, the number of levels, the number of
integers in each level (unsigned 64-bit), then for each level its chunks, its
bitmap and its directory (one unsigned 64-bit count for every 512 bits).
"""

from __future__ import annotations

import numpy as np

MAGIC = b"DAC1"
BLOCK_BITS = 512


def encode(values: np.ndarray) -> bytes:
    rest, sizes, parts = values.astype(np.uint64), [], []
    while len(rest) or not sizes:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.uint64) if len(more) else np.empty(0, np.uint64)
        counts = np.concatenate(([0], np.cumsum(blocks)[:-1])) if len(blocks) else blocks
        parts += [rest.astype(np.uint8).tobytes(), bitmap.tobytes(), counts.astype("<u8").tobytes()]
        sizes.append(len(rest))
        rest = rest[more] >> np.uint64(8)
    return MAGIC + np.array([len(sizes), *sizes], "<u8").tobytes() + b"".join(parts)


class DirectCodes:
    """Reads encoded integers in place."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a directly addressable code")
        levels = int(np.frombuffer(data, "<u8", 1, 4)[0])
        sizes = np.frombuffer(data, "<u8", levels, 12).astype(int).tolist()
        at, self.levels = 12 + 8 * levels, []
        for size in sizes:
            parts = []
            for count, kind in ((size, np.uint8), (-(-size // 8), np.uint8), (-(-size // BLOCK_BITS), "<u8")):
                parts.append(np.frombuffer(data, kind, count, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _marks_before(self, level: int, i: int) -> int:
        _, bitmap, counts = self.levels[level]
        if i >= len(self.levels[level][0]):
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        block = i // BLOCK_BITS
        inside = np.unpackbits(bitmap[block * BLOCK_BITS // 8 : i // 8 + 1], bitorder="little")
        return int(counts[block]) + int(inside[: i - block * BLOCK_BITS].sum())

    def __getitem__(self, i: int) -> int:
        """One integer, read from its own chunks only."""
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            if not bitmap[i // 8] >> (i % 8) & 1:
                break
            i = self._marks_before(level, i)
        return value

    def slice(self, start: int, end: int) -> np.ndarray:
        """The integers from ``start`` to before ``end``."""
        out = np.zeros(end - start, np.uint64)
        places = np.arange(end - start)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if start >= end:
                break
            out[places] |= chunks[start:end].astype(np.uint64) << np.uint64(8 * level)
            bits = np.unpackbits(bitmap[start // 8 : -(-end // 8)], bitorder="little")
            places = places[bits[start % 8 :][: end - start].astype(bool)]
            start, end = self._marks_before(level, start), self._marks_before(level, end)
        return out
