"""Canonical Huffman codes of limited length, written and read with array operations.

A block's checkpoints hold the bit at which every ``STRIDE``-th value starts, so a reader can
start at any of them; ``decode`` reads all of a block's strides side by side.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits for each value under the best prefix code of at most ``max_bits`` bits; 0 if it never occurs.

    Package-merge: per level, pairs of the cheapest items form packages that compete with the
    values themselves; a value's length is the number of levels at which it is taken.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} values don't fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, merged = [], weights
    for level in range(max_bits):
        if level:
            packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
            both = np.concatenate([weights, packages])
            by_weight = np.argsort(both, kind="stable")
            merged = both[by_weight]
            levels.append(by_weight < len(weights))
        else:
            levels.append(np.ones(len(weights), bool))
    take = 2 * len(weights) - 2
    for is_value in reversed(levels):
        values = int(is_value[:take].sum())
        lengths[order[:values]] += 1
        take = 2 * (take - values)
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each value: by length, then value, counting up."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    out = np.zeros(len(lengths), np.uint64)
    if len(order):
        bits = lengths[order].astype(np.uint64)
        top = np.uint64(int(bits[-1]))
        step = np.uint64(1) << (top - bits)
        first = np.cumsum(step) - step
        out[order] = first >> (top - bits)
    return out


def decode_table(lengths: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Bits to look at, and for each pattern of them the value that it starts with and that value's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if not len(order):
        return 1, np.zeros(2, np.uint32), np.ones(2, np.uint8)
    top = int(lengths[order[-1]])
    repeats = 1 << (top - lengths[order].astype(np.int64))
    values, bits = np.repeat(order, repeats), np.repeat(lengths[order], repeats)
    spare = (1 << top) - len(values)
    return top, np.pad(values, (0, spare)).astype(np.uint32), np.pad(bits, (0, spare), constant_values=1)


def encode(values: np.ndarray, code: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """The values' codes in a row, from each byte's highest bit on, and the checkpoints."""
    if not len(values):
        return b"", b""
    bits = lengths[values].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    word = starts >> 5
    shifted = code[values] << (64 - (starts & 31) - bits).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.add.reduceat(shifted, first)  # codes that start in one word share no bit
    out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
    out[word[first]] += sums >> np.uint64(32)
    out[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], starts[::STRIDE].astype("<u8").tobytes()


def decode(
    data: bytes, checkpoints: bytes, count: int, table: tuple[int, np.ndarray, np.ndarray]
) -> np.ndarray:
    """The ``count`` values of a block."""
    top, values, bits = table
    at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
    words = np.frombuffer(data + b"\0" * (12 - len(data) % 4), ">u4").astype(np.uint64)
    last, limit = np.uint64((1 << top) - 1), len(words) - 2
    out = np.empty((STRIDE, len(at)), "<u4")
    for i in range(STRIDE):
        word = np.minimum(at >> 5, limit)  # the last stride may end early and run on into padding
        both = (words[word] << np.uint64(32)) | words[word + 1]
        seen = (both >> (64 - top - (at & 31)).astype(np.uint64)) & last
        out[i] = values[seen]
        at = at + bits[seen]
    return out.T.reshape(-1)[:count]
