"""Canonical Huffman codes of bounded length for token ids, encoded and decoded with numpy.

A code is fixed by one length per symbol.  Symbols in order of (length, id)
take consecutive codes, so a table with one entry per bit pattern of the
greatest length gives the symbol and the length of the code that a bit stream
begins with.

Ids are coded in blocks.  The length in bits of every block is kept beside the
stream; their running sum tells where each block begins, so blocks are decoded
side by side, one id of every block per step, or a few of them alone.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 256
MAX_BITS = 18


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Length per symbol of the best prefix code with no length above ``max_bits``; 0 for unused symbols.

    Package-merge: every level pairs off the cheapest items of the one below
    and puts the symbols among them.  A symbol is one bit longer for each
    level in whose cheapest part it lies.
    """
    lengths = np.zeros(len(counts), dtype=np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, int(len(used) - 1).bit_length())
    symbols = used[np.argsort(counts[used], kind="stable")]
    weights = counts[symbols].astype(np.float64)
    packages, levels = weights[:0], []
    for _ in range(max_bits):
        items = np.concatenate((weights, packages))
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        items = items[order]
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(symbols) - 2
    for is_symbol in reversed(levels):
        n = int(is_symbol[:taken].sum())
        lengths[symbols[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


class Code:
    """Encodes and decodes arrays of ids by their code lengths."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = np.asarray(lengths, dtype=np.int64)
        used = np.flatnonzero(self._lengths)
        used = used[np.argsort(self._lengths[used], kind="stable")]
        self._bits = int(self._lengths.max(initial=1))
        spans = 1 << (self._bits - self._lengths[used])
        self._codes = np.zeros(len(self._lengths), dtype=np.uint64)
        self._codes[used] = (np.cumsum(spans) - spans) >> (self._bits - self._lengths[used])
        # A single symbol fills half of the table only.
        self._symbol = np.zeros(1 << self._bits, dtype=np.uint32)
        self._symbol[:spans.sum()] = np.repeat(used, spans)
        self._step = np.ones(1 << self._bits, dtype=np.int64)
        self._step[:spans.sum()] = np.repeat(self._lengths[used], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit stream and the bits of each block (16-bit little-endian)."""
        if not len(ids):
            return b"", b""
        n_bits = self._lengths[ids]
        ends = np.cumsum(n_bits)
        starts = ends - n_bits
        # Each code lies in the 64 bits from its 32-bit word on; every word but
        # the last has a code that begins in it.
        word = starts >> 5
        placed = self._codes[ids] << (64 - (starts & 31) - n_bits).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(word[-1]) + 2, dtype=np.uint64)
        out[:-1] = np.bitwise_or.reduceat(placed >> np.uint64(32), first)
        out[1:] |= np.bitwise_or.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        stream = out.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8]
        return stream, np.diff(starts[::BLOCK_IDS], append=ends[-1]).astype("<u2").tobytes()

    def decode(self, stream: bytes, block_bits: bytes, n: int, first: int = 0) -> np.ndarray:
        """Ids ``first`` to ``n`` of the stream; only the blocks that hold them are decoded."""
        begins = np.cumsum(np.frombuffer(block_bits, "<u2"), dtype=np.int64)
        begins = np.concatenate(([0], begins[:-1]))[first // BLOCK_IDS:-(-n // BLOCK_IDS)]
        if n <= first:
            return np.zeros(0, dtype=np.uint32)
        # The last block may hold fewer ids; what is read beyond its end is cut off.
        low = int(begins[0]) >> 3
        padded = stream[low:] + bytes(BLOCK_IDS * self._bits // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(np.uint32)
        at, out = begins - 8 * low, np.empty((BLOCK_IDS, len(begins)), dtype=np.uint32)
        unused = np.uint32(32 - self._bits)
        for row in out:
            code = (windows[at >> 3] << (at & 7).astype(np.uint32)) >> unused
            row[:] = self._symbol[code]
            at += self._step[code]
        skip = first // BLOCK_IDS * BLOCK_IDS
        return out.T.ravel()[first - skip:n - skip]
