"""Packing documents into training sequences of a fixed window.

Every task packs the documents of its own partition in one pass, so nothing is
shuffled. Whole windows are cut from long documents at once. What remains of a
document goes by the sum-of-squares rule: of all fill levels that have an open
sequence with enough room, and of a new sequence, take the one after which the
sum of squared counts of open sequences per level is smallest. That keeps the
levels mixed, so a fitting gap is nearly always at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.encoder import tokenizer_spec, worker_encoder

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
#: A piece before it has its place: document, first id, length, ids in the document, the ids.
Piece = tuple[int | None, int, int, int, np.ndarray]


class SumOfSquaresPacker:
    """Online packing into windows, by a count of open sequences for each fill level."""

    def __init__(self, window: int, most_open: int = 4096):
        self.window = window
        self.most_open = most_open
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece shorter than the window; yields the sequences that this completes."""
        size, counts = piece[2], self.counts
        room = self.window - size
        # Moving one sequence from level h to h + size changes the sum of squares by
        # 2 * (counts[h + size] - counts[h] + 1); a full sequence leaves the count.
        change = 2 * (counts[size:] - counts[: room + 1] + 1)
        change[room] = 1 - 2 * counts[room]
        change[counts[: room + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[size] + 1
        level = room - int(np.argmin(change[::-1]))  # of equals the fullest
        sequence = self.open[level].pop() if level else []
        counts[level] -= bool(level)
        sequence.append(piece)
        if level == room:
            yield sequence
            return
        self.open[level + size].append(sequence)
        counts[level + size] += 1
        if counts.sum() > self.most_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Join all open sequences into full ones, cutting pieces where a window ends.

        What is left at the end is cut into sequences whose lengths are powers of two.
        """
        left = [piece for level in reversed(self.open) for sequence in level for piece in sequence]
        total = sum(piece[2] for piece in left)
        self.counts[:] = 0
        self.open = [[] for _ in range(self.window + 1)]
        sequence, want = [], 0
        for doc_id, start, length, doc_tokens, ids in left:
            at = 0
            while at < length:
                if not want:
                    want = self.window if total >= self.window else 1 << (total.bit_length() - 1)
                    total -= want
                n = min(want, length - at)
                sequence.append((doc_id, start + at, n, doc_tokens, ids[at : at + n]))
                at, want = at + n, want - n
                if not want:
                    yield sequence
                    sequence = []


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` ids.

    Each document is its ids and then ``end_id``; null text counts as empty, so it is ``end_id``
    alone. One row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens`` (ids in its document), ``sequence_id``, ``offset`` in the sequence, and ``ids``
    (little-endian unsigned 32-bit). Sequences have ``window`` ids; each partition ends with a
    few shorter ones, whose lengths are powers of two. Rows that repeat, or lack an id, are packed
    like any other. An empty table gives no rows. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    spec = tokenizer_spec(tokenizer_file)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = worker_encoder(spec), SumOfSquaresPacker(window)
        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def place(sequence: list[Piece]) -> None:
            nonlocal sequence_id
            offset = 0
            for doc_id, start, length, doc_tokens, ids in sequence:
                rows.append((doc_id, start, length, doc_tokens, sequence_id, offset, ids.tobytes()))
                offset += length
            sequence_id += 1

        for batch in batches:
            encoded = encoder.encode_all(text.as_py() for text in batch["text"])
            for doc_id, own in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                ids = np.append(own, np.array([end_id], "<u4"))
                whole = len(ids) - len(ids) % window
                for at in range(0, whole, window):
                    place([(doc_id, at, window, len(ids), ids[at : at + window])])
                if whole < len(ids):
                    rest = (doc_id, whole, len(ids) - whole, len(ids), ids[whole:].copy())
                    for sequence in packer.add(rest):
                        place(sequence)
                if len(rows) >= 5000:
                    yield _batch(rows)
                    rows.clear()
        for sequence in packer.close():
            place(sequence)
        yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECES.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    kinds = [pa.int64()] * (len(names) - 1) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
