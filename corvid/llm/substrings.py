"""Removing long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes picks one half-length string in it, its anchor: the one with the smallest
hash. Equal windows pick equal anchors, so only windows whose anchor occurs again can repeat. Neighbouring
windows mostly pick the same anchor and form a segment; that makes two rows for each ``length / 2`` bytes of
text, not one for each byte. Then

1. segments whose anchor occurs once are done: none of their windows repeats;
2. segments that occur again as a whole are done: all of their windows repeat;
3. for the few others, around edits and where shared passages begin and end, the windows are compared one by
   one with those of the other segments around the same anchor.

Strings are told apart by 64-bit hashes, windows by that of their anchor and their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import run_dir

BASE = 0x9E3779B97F4A7C15
LAST = (1 << 64) - 1
#: Random odd 64-bit values for the bytes, so that every bit of a hash depends on every byte.
NOISE = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Anchors with more different segments than this have their windows dealt out over tasks by hash.
CROWDED = 5000


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Hashes:
    """Hashes of a text's substrings: prefix sums of a polynomial modulo 2 ** 64, shifted to the start."""

    def __init__(self, data: np.ndarray):
        self.back = _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        sums = np.cumsum(NOISE[data] * _powers(BASE, len(data)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def every(self, length: int) -> np.ndarray:
        """Of all substrings of one length."""
        return _mixed((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length])

    def some(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of the substrings from each start to its end; the length counts."""
        return _mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=LAST).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first window and last window of each segment of a text."""
    hashes = Hashes(data)
    halves = hashes.every(length // 2)
    anchors = sliding_minimum(halves, length - length // 2 + 1)
    # The anchor moves if its hash changes, or if the last window began with it and has it once more.
    moved = (anchors[1:] != anchors[:-1]) | (halves[: len(anchors) - 1] == anchors[:-1])
    first = np.flatnonzero(np.concatenate([[True], moved]))
    last = np.append(first[1:], len(anchors)) - 1
    return anchors[first], hashes.some(first, last + length), first, last


def _runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Intervals joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _batch(columns: list, names: str) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if getattr(c, "dtype", None) == np.uint64 else c) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, names.split())


def repeated_spans(texts: DataFrame, length: int, work_dir: str) -> DataFrame:
    """Intervals of bytes (``key``, ``start``, ``end``) that strings of ``length`` bytes occurring twice or more cover.

    ``texts`` has ``key`` (a long) and ``text``. Intervals of a text may overlap.
    """
    spark = texts.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                if len(data) >= length:
                    anchors, contents, first, last = segments(data, length)
                    yield _batch([anchors, contents, np.full(len(first), key), first, last], "anchor content key first last")

    schema = "anchor long, content long, key long, first long, last long"
    texts.mapInArrow(cut, schema).select(
        "anchor", "content", "key", F.col("first").cast("int"), F.col("last").cast("int")
    ).write.parquet(f"{work_dir}/segments")
    found = spark.read.parquet(f"{work_dir}/segments")

    kinds = found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("one"))
    anchors = kinds.groupBy("anchor").agg(F.sum("n").alias("n_all"), F.count("*").alias("n_kinds")).where("n_all > 1")
    kinds.join(anchors, "anchor").write.parquet(f"{work_dir}/kinds")
    kinds = spark.read.parquet(f"{work_dir}/kinds")
    whole = found.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    whole = whole.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    # One segment of each kind stands for all; only those that occur once are still open.
    mixed = kinds.where("n_kinds > 1").select("one.*", "anchor", (F.col("n") == 1).alias("open"), "n_kinds")
    wanted = mixed.groupBy("key").agg(F.collect_list(F.struct("first", "last", "anchor", "open", "n_kinds")).alias("parts"))
    parts = texts.dropDuplicates(["key"]).join(wanted, "key").select("key", F.encode("text", "utf-8").alias("data"), F.explode("parts").alias("p"))
    parts = parts.select(
        "p.anchor", "key", F.col("p.first").alias("first"), "p.open", "p.n_kinds",
        F.substring("data", F.col("p.first") + 1, F.col("p.last") - F.col("p.first") + length).alias("data"),
    )
    parts.write.parquet(f"{work_dir}/parts")
    parts = spark.read.parquet(f"{work_dir}/parts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by anchor; windows of one anchor are compared once the next begins."""
        group: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "key", "first", "open", "data")), strict=True):
                if group and group[0][0] != row[0]:
                    yield from _again(group, length)
                    group = []
                group.append(row)
        if group:
            yield from _again(group, length)

    few = parts.where(F.col("n_kinds") <= CROWDED).repartition("anchor").sortWithinPartitions("anchor")
    few = few.mapInArrow(compare, "key long, start long, end long")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, key, first, is_open, data in zip(
                *(batch[c].to_pylist() for c in ("anchor", "key", "first", "open", "data")), strict=True
            ):
                own = Hashes(np.frombuffer(data, np.uint8)).every(length)
                n = len(own)
                yield _batch(
                    [np.full(n, anchor), own, np.full(n, key), first + np.arange(n), np.full(n, is_open)],
                    "anchor window key start open",
                )

    many = parts.where(F.col("n_kinds") > CROWDED)
    many = many.mapInArrow(windows, "anchor long, window long, key long, start long, open boolean")
    twice = many.groupBy("anchor", "window").count().where("count > 1")
    many = many.where("open").join(twice, ["anchor", "window"]).select("key", "start", (F.col("start") + length).alias("end"))
    return whole.union(few).union(many)


def _again(group: list[tuple], length: int) -> Iterator[pa.RecordBatch]:
    """Intervals of the open segments' windows that occur in another segment of the group."""
    hashes = [Hashes(np.frombuffer(row[4], np.uint8)).every(length) for row in group]
    seen, place, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    twice, at = count[place] > 1, 0
    for (_, key, first, is_open, _), own in zip(group, hashes, strict=True):
        starts = first + np.flatnonzero(twice[at : at + len(own)])
        at += len(own)
        if is_open and len(starts):
            runs = np.array(_runs(starts, starts + length))
            yield _batch([np.full(len(runs), key), runs[:, 0], runs[:, 1]], "key start end")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each row's text as UTF-8 bytes without every byte that a repeated string covers.

    A string of ``length`` bytes is repeated if it also starts anywhere else, in the same text or in another row;
    all occurrences go, judged on the input. Gives ``doc_id``, ``n_bytes``, ``removed`` (start and end of each
    maximal run of removed bytes) and ``kept`` (the other bytes). Null text counts as empty. Rows that repeat are each
    other's copies; rows without an id are kept. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    work_dir = run_dir(docs.sparkSession, "repeats")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    texts = texts.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = repeated_spans(texts.select("key", "text"), length, work_dir)
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                data = text.as_py().encode()
                ordered = np.array([(s["start"], s["end"]) for s in spans or []], np.int64).reshape(-1, 2)
                runs = _runs(ordered[:, 0], ordered[:, 1])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in runs])
                sizes.append(len(data))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)
