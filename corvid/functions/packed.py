"""Lists of rated items packed into bytes, and the sums over pairs of their items.

An entry is an item with the number ``n`` of one user's ratings of it, their sum ``s`` and the sum ``q`` of their
squares. A list is sorted by item, and an entry gives only the distance to the item before it, mostly in two or three
bytes. So any end of a list is the end of its bytes, and can be cut off without reading them.

Entries are written as numbers that each carry a tag: up to 4 for a distance followed by nothing, as one rating of
``tag + 1`` needs no more; :data:`LONG` for a distance followed by ``n``, ``s`` and ``q``, which have the tag
:data:`PART`. The first byte of a number holds the tag and four bits, every further byte seven bits, and the highest
bit says that more bytes follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG, PART = 5, 6
#: Packed bytes that are unpacked together; each takes about a hundred bytes meanwhile.
CHUNK_BYTES = 1 << 22

PACKED = (
    T.StructType()
    .add("own", T.ArrayType(T.BinaryType()))
    .add("rest", T.BinaryType())
    .add("start", T.ArrayType(T.IntegerType()))
)
SUMS = T.ArrayType(T.ArrayType(T.LongType()))


def _write(values: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers' bytes, and where each number starts, with the end as one more."""
    sizes = np.ones(len(values), np.int64)
    rest = values >> np.uint64(4)
    while rest.any():
        sizes += rest > 0
        rest = rest >> np.uint64(7)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(starts[-1], np.uint8)
    out[starts[:-1]] = tags | ((values & np.uint64(15)) << np.uint64(3)).astype(np.uint8) | ((sizes > 1) << 7).astype(np.uint8)
    more, at = np.flatnonzero(sizes > 1), 1
    while more.size:
        bits = (values[more] >> np.uint64(7 * at - 3)) & np.uint64(127)
        out[starts[more] + at] = bits.astype(np.uint8) | ((sizes[more] > at + 1) << 7).astype(np.uint8)
        at += 1
        more = more[sizes[more] > at]
    return out, starts


def _read(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values, tags and starts of the numbers in ``data``."""
    ends = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    first = data[starts]
    values = ((first >> 3) & 15).astype(np.uint64)
    more, at = np.flatnonzero(ends > starts), 1
    while more.size:
        values[more] |= (data[starts[more] + at] & 127).astype(np.uint64) << np.uint64(7 * at - 3)
        more = more[ends[more] - starts[more] > at]
        at += 1
    return values, first & 7, starts


def _write_entries(distance: np.ndarray, n: np.ndarray, s: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    short = (n == 1) & (s >= 1) & (s <= 5)
    at = np.concatenate([[0], np.cumsum(np.where(short, 1, 4))])
    values, tags = np.empty(at[-1], np.uint64), np.full(at[-1], PART, np.uint8)
    values[at[:-1]], tags[at[:-1]] = distance.view(np.uint64), np.where(short, s - 1, LONG)
    long = at[:-1][~short]
    sign = s[~short] >> 63
    for i, part in enumerate([n[~short], (s[~short] << 1) ^ sign, q[~short]]):
        values[long + i + 1] = part.view(np.uint64)
    data, starts = _write(values, tags)
    return data, starts[at]


def _read_entries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distance, ``n``, ``s``, ``q`` and start of each entry."""
    values, tags, starts = _read(data)
    heads = np.flatnonzero(tags != PART)
    s = tags[heads].astype(np.int64) + 1
    n, q = np.ones(len(heads), np.int64), s * s
    long = np.flatnonzero(tags[heads] == LONG)
    if long.size:
        at = heads[long]
        signed = values[at + 2]
        n[long], q[long] = values[at + 1].view(np.int64), values[at + 3].view(np.int64)
        s[long] = (signed >> np.uint64(1)).view(np.int64) ^ -(signed & np.uint64(1)).view(np.int64)
    return values[heads].view(np.int64), n, s, q, starts[heads]


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    )


def _columns(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0], [c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten()]


@F.arrow_udf(PACKED)
def packed(a: pa.Array, b: pa.Array) -> pa.Array:
    """The list ``b`` as bytes (``rest``), and for each entry of ``a`` where the larger items start there.

    ``own`` is the entry of ``a`` itself, with its distance to the last item of ``b`` that isn't larger. Put before
    the bytes from ``start``, it makes them readable by :func:`pair_sums`.
    """
    a_at, (a_items, *a_numbers) = _columns(a)
    b_at, (b_items, *b_numbers) = _columns(b)
    before = np.concatenate([[0], b_items])
    before[b_at[:-1]] = 0
    rest, starts = _write_entries(b_items - before[:-1], *b_numbers)
    larger = np.empty(len(a_items), np.int64)
    for low, high, first, end in zip(a_at[:-1], a_at[1:], b_at[:-1], b_at[1:]):
        larger[low:high] = first + np.searchsorted(b_items[first:end], a_items[low:high], side="right")
    first = np.repeat(b_at[:-1], np.diff(a_at))
    last = np.where(larger > first, np.concatenate([[0], b_items])[larger], 0)
    own, own_starts = _write_entries(a_items - last, *a_numbers)
    lists = pa.array(a_at, pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(lists, _binary(own_starts, own)),
            _binary(starts[b_at], rest),
            pa.ListArray.from_arrays(lists, pa.array(starts[larger] - starts[first], pa.int32())),
        ],
        ["own", "rest", "start"],
    )


def _summed(items: np.ndarray, *numbers: np.ndarray) -> list[np.ndarray]:
    """Each item once, ascending, with the sums of its numbers."""
    order = np.argsort(items, kind="stable")
    items = items[order]
    first = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
    return [items[first], *[np.add.reduceat(x[order], first) for x in numbers]]


def _sums(item: int, offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    distance, n, s, q, starts = _read_entries(data)
    own = np.searchsorted(starts, offsets[:-1])
    sizes = np.diff(np.append(own, len(starts)))
    distance[own] *= -1
    reached = np.cumsum(distance)
    items = reached + np.repeat(item - reached[own] + distance[own], sizes)
    second = np.ones(len(items), bool)
    second[own] = False
    n1, s1, q1 = (np.repeat(x[own], sizes - 1) for x in (n, s, q))
    n2, s2, q2 = n[second], s[second], q[second]
    return _summed(items[second], n1 * n2, s1 * s2, q1 * n2, n1 * q2)


@F.arrow_udf(SUMS)
def pair_sums(item: pa.Array, lists: pa.Array) -> list:
    """For one first item and its users' packed lists: second items, pairs, and the sums of x * y, x * x and y * y."""
    offsets = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1].astype(np.int64)
    data = np.frombuffer(lists.buffers()[2], np.uint8)
    item, total, low = np.int64(item[0].as_py()), None, 0
    while low < len(lists):
        high = max(low + 1, np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, side="right") - 1)
        part = _sums(item, offsets[low : high + 1] - offsets[low], data[offsets[low] : offsets[high]])
        total = part if total is None else _summed(*[np.concatenate(x) for x in zip(total, part)])
        low = high
    return total


@F.arrow_udf(SUMS)
def merged_sums(parts: pa.Array) -> list:
    """Several results of :func:`pair_sums` for one first item as one."""
    columns = [[column.values.to_numpy() for column in part] for part in parts]
    return columns[0] if len(columns) == 1 else _summed(*[np.concatenate(x) for x in zip(*columns)])

