"""Near-duplicate groups from SimHash fingerprints, found by Golay-code fuzzy hashing.

A fingerprint is 64 bits, in three segments. If two fingerprints differ in two bits at most, one
of the segments is equal in both, and the next one differs in two bits at most. The perfect
binary Golay code turns such a segment into few keys: the indices of all codewords within three
bits, or within four where the nearest is three away (one or six codewords). Two words of 23 bits
that differ in two bits at most always have one of these in common. Fingerprints that share an
equal segment and a codeword of the next are candidates, and their bits are then compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.components import connected_components
from corvid.session import run_dir

MAX_DISTANCE = 2
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
#: First bit and number of bits of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys with more fingerprints than this compare them by shared one-bit neighbours, not in pairs.
PAIRED = 32


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's 64-bit SimHash: a bit is set if it is in over half of the shingles' hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle is one shingle; a text without words, or null, has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*columns, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42)), "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial; codewords have remainder zero."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def golay_errors() -> np.ndarray:
    """For each remainder, the six differences to the codewords that give a word its keys.

    Where there is one such codeword, its difference is repeated.
    """
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        errors = np.array([sum(1 << i for i in places) for places in itertools.combinations(range(23), weight)])
        for error, rest in zip(errors.tolist(), _syndromes(errors).tolist(), strict=True):
            found[rest].append(error)
    return np.array([(x * 6)[:6] for x in found], np.int64)


def golay_keys(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Six codeword indices for each 23-bit word, with repeats; the upper 12 bits tell a codeword."""
    return (words[:, None] ^ errors[_syndromes(words)]) >> 11


def candidate_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all fingerprints and, for each, the fingerprint's position."""
    parts = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << bits) - 1) for at, bits in SEGMENTS]
    keys = [
        (i << 34 | equal << 12)[:, None] | golay_keys(parts[(i + 1) % 3], errors)
        for i, equal in enumerate(parts)
    ]
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[new], np.nonzero(new)[0]


def links(prints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` between distinct fingerprints that join all those within two bits.

    Two fingerprints within two bits are joined directly or through others that are as close.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = golay_errors()
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            keys, at = candidate_keys(own.view(np.uint64), errors)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[at])], ["key", "fingerprint"])

    keys = prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(shared, "key")
    few = members.where(F.col("n") <= PAIRED).select("key", F.col("fingerprint").alias("a"))
    other = few.select("key", F.col("a").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    pairs = few.join(other, "key").where((F.col("a") < F.col("b")) & near).select("a", "b")
    # Fingerprints are within two bits just if some pattern is within one bit of both. So in
    # crowded keys each joins the smallest that shares a pattern: 65 rows each, however many they are.
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)])
    crowded = members.where(F.col("n") > PAIRED).select("fingerprint").distinct()
    flipped = crowded.select("fingerprint", F.explode(flips).alias("flip"))
    patterns = flipped.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pattern"))
    lowest = patterns.groupBy("pattern").agg(F.min("fingerprint").alias("b"))
    stars = patterns.join(lowest, "pattern").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in two bits at most; ``component_id`` is the smallest
    ``doc_id`` reachable over links. Rows without an id get one like any other, but never give it (it is
    null if no reachable row has an id). Repeated rows are all kept. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'near-duplicates')}/fingerprints"
    fingerprints(docs, shingle_words).write.parquet(path)
    hashed = spark.read.parquet(path)
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(prints)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return hashed.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
