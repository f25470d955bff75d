"""Compact integer sequences in memory-mapped files: packed fixed-width integers and Elias-Fano lists."""

from __future__ import annotations

import numpy as np

_BLOCK = 512  # bits of an Elias-Fano upper half per entry of its directory


def write_packed(path: str, values: np.ndarray, width: int) -> None:
    """Write unsigned integers below 2**width, `width` bits each (at most 56)."""
    with open(path, "wb") as file:
        for start in range(0, len(values), 1 << 19):
            part = values[start : start + (1 << 19)].astype(np.uint64)
            bits = (part[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
            np.packbits(bits.reshape(-1), bitorder="little").tofile(file)
        file.write(bytes(16))


class Packed:
    """Random access to a file of write_packed."""

    def __init__(self, path: str, width: int):
        data = np.memmap(path, np.uint8, "r")
        self.width, self.mask = width, np.uint64((1 << width) - 1)
        self.windows = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.width
        return (self.windows[bit >> 3] >> (bit & 7).astype(np.uint64)) & self.mask


def write_monotone(path: str, values: np.ndarray) -> int:
    """Write an ascending list in Elias-Fano form; returns the width of its lower halves.

    The lower bits of each value are packed; the rest is a bit string in which the
    i-th value sets bit (value >> width) + i, with the set bits before each block.
    """
    width = max(0, int(int(values[-1]) // max(1, len(values))).bit_length() - 1)
    write_packed(f"{path}.low", values & ((1 << width) - 1), width) if width else None
    upper = (values >> width) + np.arange(len(values))
    bits = np.zeros((int(upper[-1]) // _BLOCK + 1) * _BLOCK, np.uint8)
    bits[upper] = 1
    np.packbits(bits, bitorder="little").tofile(f"{path}.high")
    counts = bits.reshape(-1, _BLOCK).sum(axis=1, dtype=np.int64)
    np.concatenate(([0], np.cumsum(counts))).astype("<i8").tofile(f"{path}.rank")
    return width


class Monotone:
    """Random access to a list of write_monotone."""

    def __init__(self, path: str, width: int):
        self.width = width
        self.low = Packed(f"{path}.low", width) if width else None
        self.high = np.memmap(f"{path}.high", "<u8", "r").reshape(-1, _BLOCK // 64)
        self.rank = np.memmap(f"{path}.rank", "<i8", "r")

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.rank, at, side="right") - 1
        left = at - self.rank[block]
        words = self.high[block]
        counts = np.cumsum(np.bitwise_count(words), axis=1, dtype=np.int64)
        word = (counts <= left[:, None]).sum(axis=1)
        row = np.arange(len(at))
        left = left - np.where(word > 0, counts[row, word - 1], 0)
        bits, place = words[row, word], np.zeros(len(at), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            skip = below <= left
            left = left - np.where(skip, below, 0)
            place += np.where(skip, half, 0)
            bits = np.where(skip, bits >> np.uint64(half), bits)
        upper = block * _BLOCK + word * 64 + place - at
        return upper if self.low is None else (upper << self.width) | self.low[at].astype(np.int64)
