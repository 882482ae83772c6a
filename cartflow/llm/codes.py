"""Directly addressable codes: numbers of varying size in little space, each readable on its own.

A number is cut into chunks of eight bits, lowest first.  The first level holds
every number's lowest chunk and one bit that says whether more follows; the
next level holds the second chunk of only those numbers that go on, and so on.
A directory gives the count of set bits before every 512th place, so a number's
place on the next level is one directory entry plus the bits of at most 64
bytes, and no block has to be decoded.

Layout, all numbers little-endian: ``DAC1``, count of levels (4 bytes); then
for each level its length (8 bytes), its chunks (1 byte each), its continuation
bits (padded to whole bytes) and its directory (8 bytes an entry).
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"DAC1"
BITS_PER_ENTRY = 512


def encode(numbers: np.ndarray) -> bytes:
    """The codes of unsigned 32-bit ``numbers``; an empty array is one empty level."""
    levels, rest = [], np.asarray(numbers, dtype=np.uint32)
    while True:
        more = rest > 255
        padded = np.zeros(-(-len(rest) // BITS_PER_ENTRY) * BITS_PER_ENTRY, dtype=bool)
        padded[: len(rest)] = more
        counts = padded.reshape(-1, BITS_PER_ENTRY).sum(axis=1, dtype=np.uint64)
        directory = np.concatenate([np.zeros(1, np.uint64), counts.cumsum(dtype=np.uint64)[:-1]])[: len(counts)]
        levels += [
            struct.pack("<Q", len(rest)),
            rest.astype(np.uint8).tobytes(),
            np.packbits(more, bitorder="little").tobytes(),
            directory.astype("<u8").tobytes(),
        ]
        if not more.any():
            return MAGIC + struct.pack("<I", len(levels) // 4) + b"".join(levels)
        rest = rest[more] >> np.uint32(8)


class Codes:
    """Read codes from a buffer, such as a file mapped into memory."""

    def __init__(self, data) -> None:
        data = memoryview(data)
        if bytes(data[:4]) != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        (count,), at = struct.unpack("<I", data[4:8]), 8
        self.levels = []
        for _ in range(count):
            (length,) = struct.unpack("<Q", data[at : at + 8])
            chunks = np.frombuffer(data, np.uint8, length, at + 8)
            bits = np.frombuffer(data, np.uint8, -(-length // 8), at + 8 + length)
            entries = -(-length // BITS_PER_ENTRY)
            at += 8 + length + len(bits)
            self.levels.append((chunks, bits, np.frombuffer(data, "<u8", entries, at)))
            at += 8 * entries

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, place: int) -> int:
        """One number, found without decoding any other."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        number = 0
        for depth, (chunks, bits, directory) in enumerate(self.levels):
            number |= int(chunks[place]) << (8 * depth)
            if not bits[place // 8] >> (place % 8) & 1:
                break
            entry = place // BITS_PER_ENTRY
            before = np.unpackbits(bits[entry * BITS_PER_ENTRY // 8 : place // 8 + 1], bitorder="little")
            place = int(directory[entry]) + int(before[: place % BITS_PER_ENTRY].sum())
        return number

    def all(self) -> np.ndarray:
        """Every number, as unsigned 32-bit integers."""
        numbers = np.zeros(0, dtype=np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            upper, numbers = numbers, chunks.astype(np.uint32)
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            numbers[more] |= upper << np.uint32(8)
        return numbers
