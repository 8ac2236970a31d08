"""Canonical, length-limited Huffman codes for arrays of small integers.

Encoding and decoding work on many messages at once: each is cut into blocks of
``BLOCK`` symbols whose bit offsets are kept as checkpoints, so all blocks of
all messages are decoded side by side, one table lookup per symbol and step.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 20
#: Symbols between checkpoints.
BLOCK = 512


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol; 0 for symbols that do not occur. Counts are flattened
    until the longest code fits, which costs little at these lengths."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights = counts[used].astype(float)
    while True:
        heap = [(w, i) for i, w in enumerate(weights)]
        heapq.heapify(heap)
        parent = np.zeros(2 * len(used) - 1, dtype=np.int64)
        for node in range(len(used), 2 * len(used) - 1):
            a, b = heapq.heappop(heap), heapq.heappop(heap)
            parent[a[1]] = parent[b[1]] = node
            heapq.heappush(heap, (a[0] + b[0], node))
        depth = np.zeros(len(parent), dtype=np.int64)
        for node in range(len(parent) - 2, -1, -1):
            depth[node] = depth[parent[node]] + 1
        if depth.max() <= max_bits:
            lengths[used] = depth[: len(used)]
            return lengths
        weights = weights + max(1.0, weights.sum() / (1 << max_bits))


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol, counting up in order of length, then symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), dtype=np.uint64)
    code, bits = 0, 0
    for symbol in order:
        code <<= int(lengths[symbol]) - bits
        bits = int(lengths[symbol])
        codes[symbol] = code
        code += 1
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(symbol, bits) for every possible next ``width`` bits, and ``width``."""
    width = max(1, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (width - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << width, dtype=np.uint32)
    bits = np.ones(1 << width, dtype=np.uint8)
    filled = int(spans.sum())
    symbols[:filled] = np.repeat(order, spans)
    bits[:filled] = np.repeat(lengths[order], spans)
    return symbols, bits, width


def encode(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """For each message (``sizes`` consecutive ids): its bit stream, padded to
    whole bytes, and the bit offset of each of its blocks."""
    ends_at = np.cumsum(sizes)
    begins_at = ends_at - sizes
    upto = np.zeros(len(ids) + 1, dtype=np.int64)
    np.cumsum(lengths[ids], out=upto[1:])
    message_bytes = (upto[ends_at] - upto[begins_at] + 7) // 8
    byte_ends = np.cumsum(message_bytes)
    moved = (byte_ends - message_bytes) * 8 - upto[begins_at]  # by padding before each message
    packed = np.zeros((int(byte_ends[-1]) if len(sizes) else 0) // 4 + 3, dtype=np.uint64)
    if len(ids):
        starts = upto[:-1] + np.repeat(moved, sizes)
        # A code touches at most two 32-bit words. Codes that start in the same
        # word fill different bits of it and the next, so they add up.
        left_aligned = codes << (64 - lengths.astype(np.int64)).clip(max=63).astype(np.uint64)
        placed = left_aligned[ids] >> (starts & 31).view(np.uint64)
        word = starts >> 5
        first = np.concatenate(([0], np.flatnonzero(word[1:] != word[:-1]) + 1))
        sums = np.add.reduceat(placed, first)
        packed[word[first]] = sums >> np.uint64(32)
        packed[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    stream = packed.astype(">u4").tobytes()
    streams = [stream[end - size : end] for end, size in zip(byte_ends.tolist(), message_bytes.tolist())]
    return streams, [upto[a:b:BLOCK] - upto[a] for a, b in zip(begins_at.tolist(), ends_at.tolist())]


def decode(streams: list[bytes], offsets: list[np.ndarray], sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ids of all messages, one after the other."""
    symbols, bits, width = table
    out = np.zeros(int(sizes.sum()), dtype=np.uint32)
    if not len(out):
        return out
    data = np.frombuffer(b"".join(streams) + b"\0" * 8, dtype=np.uint8).astype(np.uint64)
    # The 40 bits from every byte on; a code starts within the first 8 of them.
    views = sum(data[i : len(data) - 4 + i] << np.uint64(32 - 8 * i) for i in range(5))
    blocks = np.array([len(o) for o in offsets])
    base = np.cumsum([0, *map(len, streams)])[:-1] * 8
    at = np.concatenate(offsets).astype(np.int64) + np.repeat(base, blocks)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    to = np.repeat(np.cumsum(sizes) - sizes, blocks) + nth * BLOCK
    left = np.minimum(np.repeat(sizes, blocks) - nth * BLOCK, BLOCK)
    longest = np.argsort(-left, kind="stable")
    at, to, left = at[longest], to[longest], left[longest]
    for step in range(int(left[0])):
        lanes = int(np.searchsorted(-left, -step, side="left"))
        where = at[:lanes]
        window = (views[where >> 3] >> (40 - width - (where & 7)).astype(np.uint64)) & np.uint64((1 << width) - 1)
        out[to[:lanes] + step] = symbols[window]
        where += bits[window]
    return out
