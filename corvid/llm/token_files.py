"""Token ids of a corpus in compressed files, in ascending document order.

A token table is a folder with two Parquet tables. ``codebook`` has the code length of each id;
canonical codes follow from these alone. ``blocks`` has one row for each run of whole documents:
their ids' codes, the documents' ids and lengths, and the bit offsets at which a reader can start.
Every block is read without any other, so readers split the table freely. Spark's own writer
commits the files, on any storage that it reaches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm import huffman
from corvid.llm.encoder import tokenizer_spec, worker_encoder

BLOCK_IDS = 1 << 18
HEAD = "part long, block long, before long, doc_id array<long>, doc_tokens array<long>"
HEAD_NAMES = [column.split()[0] for column in HEAD.split(", ")]
HEAD_TYPES = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2


def write(
    docs: DataFrame,
    path: str,
    work_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> None:
    """Encode ``docs`` and write a token table to the new folder ``path``.

    Each document is its text's ids and then ``end_id``; null text counts as empty. Documents
    without an id come first; rows that repeat are all kept. ``work_dir`` is a new folder on storage that
    all executors share; it keeps the ids between counting and coding. Columns besides ``doc_id``
    and ``text`` are ignored.
    """
    spark, spec = docs.sparkSession, tokenizer_spec(tokenizer_file)
    known = json.loads(spec)
    size = 1 + max([end_id, *known["model"]["vocab"].values(), *(t["id"] for t in known["added_tokens"])])
    narrow = "<u2" if size <= 1 << 16 else "<u4"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(spec), np.array([end_id], narrow)
        block = before = held = part = 0
        doc_ids, ids = [], []
        counts = np.zeros(size, np.int64)

        def full(last: bool = False) -> pa.RecordBatch:
            data = np.concatenate([np.empty(0, narrow), *ids])
            counts[:] += np.bincount(data, minlength=size)
            seen = np.flatnonzero(counts) if last else np.empty(0, np.int64)
            row = [part, block, before, doc_ids, [len(x) for x in ids], data.tobytes(), seen, counts[seen]]
            return _row(row, [*HEAD_NAMES, "ids", "seen", "times"], [*HEAD_TYPES, pa.binary(), *[pa.list_(pa.int64())] * 2])

        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            encoded = encoder.encode_all(text.as_py() for text in batch["text"])
            for doc_id, own in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                ids.append(np.append(own.astype(narrow), end))
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield full()
                    block, before, held, doc_ids, ids = block + 1, before + held, 0, [], []
        yield full(last=True)  # with how often the task met each id

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", "text", F.spark_partition_id().cast("long").alias("part"))
    )
    encoded = f"{work_dir}/ids"
    ordered.mapInArrow(blocks, f"{HEAD}, ids binary, seen array<long>, times array<long>").write.option("compression", "zstd").parquet(encoded)
    raw = spark.read.parquet(encoded)

    # One row for each id of the vocabulary, however large the corpus.
    met = raw.select(F.explode(F.arrays_zip("seen", "times")).alias("met"))
    totals = met.groupBy("met.seen").agg(F.sum("met.times").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[totals["seen"]] = totals["n"]
    lengths = huffman.code_lengths(counts)
    code = huffman.codes(lengths)
    book = [(i, int(n)) for i, n in enumerate(lengths) if n]
    spark.createDataFrame(book, "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [huffman.encode(np.frombuffer(x.as_buffer(), narrow), code, lengths) for x in batch["ids"]]
            new = [pa.array([x[i] for x in coded], pa.binary()) for i in (0, 1)]
            kept = [batch[name] for name in HEAD_NAMES]
            yield pa.RecordBatch.from_arrays([*kept, *new], [*HEAD_NAMES, "codes", "checkpoints"])

    blocks_with_text = raw.filter(F.size("doc_tokens") > 0).drop("seen", "times")
    blocks_with_text.mapInArrow(compress, f"{HEAD}, codes binary, checkpoints binary").write.parquet(f"{path}/blocks")


def _row(values: list, names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers and include the end id.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.uint8)
    lengths[book["id"]] = book["bits"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decode_table(lengths)
        for batch in batches:
            for i in range(len(batch)):
                part, before, doc_id, doc_tokens = (
                    batch[name][i].as_py() for name in ("part", "before", "doc_id", "doc_tokens")
                )
                data, points = batch["codes"][i].as_py(), batch["checkpoints"][i].as_py()
                ends = np.cumsum(doc_tokens)
                ids = huffman.decode(data, points, int(ends[-1]), table).tobytes()
                starts = ends - doc_tokens
                own = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * len(own), pa.int64()),
                        pa.array(doc_id, pa.int64()),
                        pa.array(starts + before, pa.int64()),
                        pa.array(own, pa.binary()),
                    ],
                    ["part", "doc_id", "start", "ids"],
                )

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each written part: its ids, summed over the parts before it.
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(tokens).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before"))
    found = blocks.mapInArrow(documents, "part long, doc_id long, start long, ids binary")
    # There are only as many parts as the writing shuffle had partitions.
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("parts_before")).alias("start"), "ids"
    )
