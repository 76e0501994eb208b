"""Stretches of a text that repeat the same words over and over, found while the text grows.

Squares, two copies of a word sequence in a row, are caught by the power-of-two blocks of words that they hold.
When a block is complete, it is compared with the words before it. An earlier copy closer than the block is long
means that the text repeats there, with that distance as its period. Every word appended later either
continues the repetition or ends it. Squares of one period that overlap are parts of one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Odd numbers that mix the names of a block's halves, from the golden ratio and the square root of two.
MIX = np.array([0x9E3779B97F4A7C15, 0x6A09E667F3BCC909], np.uint64)
RUN = "struct<start: long, length: long, period: long>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SquareCatcher:
    """The runs of a growing sequence of numbers.

    For each block length ``b = 2, 4, 8, ...`` it keeps a name for each of the last blocks of that length, built from
    the names of the block's halves. Blocks that start at a multiple of ``b / 2`` catch squares with periods from
    ``b / 2`` to ``b - 1``. Every run at least four times as long as its period holds such a block with an earlier
    copy exactly one period before it, and no copy closer than that.
    """

    def __init__(self) -> None:
        self.words = np.empty(0, np.uint64)
        #: By level: names of blocks of ``2 ** level`` words, and the first block's place.
        self.names: dict[int, tuple[np.ndarray, int]] = {}
        #: The end of each run, by start and period.
        self.ends: dict[tuple[int, int], int] = {}

    def append(self, words: np.ndarray) -> None:
        """Add words at the end; all at once, in parts and one by one give the same runs."""
        before = len(self.words)
        self.words = np.concatenate([self.words, words.astype(np.uint64)]) if before else words.astype(np.uint64)
        for (start, period), end in self.ends.items():
            if end == before:
                self.ends[start, period] = self._end(end, period)
        n = len(self.words)
        halves, first_half = self.words, 0
        for level in range(1, n.bit_length()):
            size = 1 << level
            known, first = self.names.get(level, (halves[:0], 0))
            new, shift = first + len(known), size // 2
            a = halves[new - first_half : n - size + 1 - first_half]
            b = halves[new - first_half + shift : n - size + 1 - first_half + shift]
            fresh = a * MIX[0] + b * MIX[1]
            fresh ^= fresh >> np.uint64(31)
            names = np.concatenate([known, fresh]) if len(known) else fresh
            self._catch(size, names, first, new)
            keep = max(first, n - 2 * size)
            self.names[level] = names[keep - first :], keep
            halves, first_half = names, first

    def _catch(self, size: int, names: np.ndarray, first: int, new: int) -> None:
        """Look for a copy before each block from ``new`` on that starts at a multiple of half its size."""
        step = size // 2
        at = max(size, -(-new // step) * step)
        n_blocks = (first + len(names) - 1 - at) // step + 1
        if n_blocks <= 0:
            return
        own = names[at - first :: step, None]
        caught = np.flatnonzero((self._windows(names, at - size + 1 - first, n_blocks, step, step) == own).any(1))
        if not len(caught):
            return
        if step > 1:  # a closer copy means a shorter period, which smaller blocks catch
            closer = self._windows(names, at - step + 1 - first, n_blocks, step - 1, step)
            caught = caught[~(closer[caught] == own[caught]).any(1)]
        copies = self._windows(names, at - size + 1 - first, n_blocks, step, step)[caught] == own[caught]
        periods = step + copies[:, ::-1].argmax(1)
        # Neighbouring blocks with the same period lie in the same run.
        same = np.zeros(len(caught), bool)
        same[1:] = (np.diff(caught) == 1) & (np.diff(periods) == 0)
        for block, period in zip(caught[~same].tolist(), periods[~same].tolist(), strict=True):
            place = at + block * step
            start = self._start(place, period)
            if (start, period) not in self.ends:
                self.ends[start, period] = self._end(place, period)

    @staticmethod
    def _windows(names: np.ndarray, first: int, rows: int, width: int, step: int) -> np.ndarray:
        """Row ``i`` has the ``width`` names from ``first + i * step`` on, without copying them."""
        return np.ndarray((rows, width), names.dtype, names, 8 * first, (8 * step, 8))

    def _end(self, at: int, period: int) -> int:
        """The first place from ``at`` on whose word differs from the one a period before."""
        words, n, step = self.words, len(self.words), 64
        while at < n:
            stop = min(n, at + step)
            differs = words[at:stop] != words[at - period : stop - period]
            if differs.any():
                return at + int(differs.argmax())
            at, step = stop, 2 * step
        return n

    def _start(self, at: int, period: int) -> int:
        """Where the stretch with this period that reaches ``at`` begins."""
        words, step = self.words, 64
        while at > period:
            stop = max(period, at - step)
            differs = words[stop:at] != words[stop - period : at - period]
            if differs.any():
                return at - int(differs[::-1].argmax()) - period
            at, step = stop, 2 * step
        return at - period

    def runs(self, least_length: int = 6, least_times: int = 4) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of the runs so far, by start and then period.

        A run is at least ``least_length`` words long and ``least_times``, at least 4, as long as its period.
        """
        if least_times < 4:
            raise ValueError("runs shorter than four periods can be missed")
        found = [(start, end - start, period) for (start, period), end in self.ends.items()]
        return sorted(r for r in found if r[1] >= max(least_length, least_times * r[2]))


def find_runs(docs: DataFrame, least_length: int = 6, least_times: int = 4) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row.

    Words are separated by ASCII white space. ``runs`` has start (a word's number), length and period, in words, by
    start and then period. ``collapsed`` is the text with each run cut down to its first period: its words, joined by
    single spaces, without those that follow the first period of any run.

    Null and empty texts have no words. Repeated rows, and rows without an id, are all kept; columns besides
    ``doc_id`` and ``text`` are ignored. An empty table gives no rows. Work grows with a text's length times its
    logarithm, whatever repeats in it.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, texts = [], [], []
            for text in batch["text"].cast(pa.binary()):
                words = (text.as_py() or b"").split()
                found = _runs(words, least_length, least_times)
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    texts.append(b" ".join(compress(words, kept.tolist())))
                else:
                    texts.append(b" ".join(words))
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN_TYPE))]
            collapsed = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, collapsed], ["doc_id", "n_words", "runs", "collapsed"])

    schema = f"doc_id long, n_words long, runs array<{RUN}>, collapsed string"
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(search, schema)


def _runs(words: list[bytes], least_length: int, least_times: int) -> list[tuple[int, int, int]]:
    seen: dict[bytes, int] = {}
    codes = np.fromiter(map(seen.setdefault, words, count()), np.uint64, len(words))
    if len(seen) == len(words):  # no word occurs twice
        return []
    catcher = SquareCatcher()
    catcher.append(codes)
    return catcher.runs(least_length, least_times)
