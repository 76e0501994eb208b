"""Finding benchmark items in a corpus, also where they were paraphrased or edited.

Items are looked up by seeds: from each word of an item on, the shortest run of words that is so rare,
going by how often its words occur in the corpus, that the corpus should hold it less than once by
chance. Where a document has a seed, the passage around it is aligned with the item by the
Smith-Waterman algorithm, word by word.
"""

from __future__ import annotations

import itertools
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items that one pass over the documents looks for; more take further passes.
ITEMS_PER_PASS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1
#: Turns A-Z into lower case and ASCII punctuation into spaces.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
#: Starts of the names of letters in scripts that put no spaces between words.
UNSPACED = (
    "CJK ", "HIRAGANA ", "KATAKANA", "HALFWIDTH KATAKANA", "BOPOMOFO ", "IDEOGRAPHIC ITERATION", "THAI ", "LAO ",
    "KHMER ", "MYANMAR ", "TIBETAN ", "YI SYLLABLE", "TAI ", "NEW TAI LUE ", "JAVANESE ", "BALINESE ",
)


class Folding(dict):
    """For ``str.translate``: what each character from 128 on becomes, worked out when it is first met.

    Letters, marks and digits stay, in scripts without spaces each as a word of its own. All else becomes a space.
    """

    def __missing__(self, code: int) -> int | str:
        character = chr(code)
        if code < 128:
            kept = code
        elif unicodedata.category(character)[0] not in "LMN":
            kept = " "
        else:
            kept = f" {character} " if unicodedata.name(character, "").startswith(UNSPACED) else code
        self[code] = kept
        return kept


FOLDING = Folding()
MIX = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs of letters, marks and digits, with A-Z in lower case.

    In scripts without spaces between words, each character is a word.
    """
    text = text or ""
    if not text.isascii():
        text = text.translate(FOLDING)
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its share of a perfect score, and where it ends in the passage."""
    steps = -GAP * np.arange(1, len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        scores = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        # A gap in the item costs the same for each word, so its best start is a running maximum.
        row[1:] = np.maximum(np.maximum.accumulate(np.maximum(scores, 0) + steps) - steps, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best / (MATCH * len(item)), end


@dataclass
class SeedIndex:
    """Items as word numbers, and for each seed length the hashes of its seeds and where they lie."""

    numbers: dict[bytes, int]
    items: list[tuple[int, np.ndarray]]
    seeds: dict[int, tuple[np.ndarray, list[list[tuple[int, int]]]]]

    @classmethod
    def build(cls, items: list[tuple[int, list[bytes]]], numbers: dict[bytes, int], counts: np.ndarray) -> SeedIndex:
        """``counts``: how often each numbered word occurs in the corpus, and last the other words."""
        total = max(int(counts.sum()), 2)
        bits = np.log2(total / np.maximum(counts, 1))
        coded = [(item_id, np.array([numbers[w] for w in words], np.int64)) for item_id, words in items]
        places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for i, (_, words) in enumerate(coded):
            sums = np.concatenate([[0.0], np.cumsum(bits[words])])
            ends = np.searchsorted(sums, sums[:-1] + math.log2(total), "left")
            runs = [(start, int(end)) for start, end in enumerate(ends) if end <= len(words)]
            # Chance explains a text with all of an item's words if they are this common, and with any single word.
            for start, end in runs if len(words) > 1 else []:
                places[end - start][int(hashes(words[start:end], end - start)[0])].append((i, start))
        seeds = {}
        for length, found in places.items():
            keys = np.array(sorted(found), np.uint64)
            seeds[length] = keys, [found[int(key)] for key in keys]
        return cls(numbers, coded, seeds)

    def hits(self, text: str | None, least_score: float) -> Iterator[tuple[int, float, int, int]]:
        """Items in the text: item, score, and first and last word (end exclusive) of its best passage."""
        unknown = len(self.numbers)
        found = words_of(text)
        words = np.fromiter(map(self.numbers.get, found, itertools.repeat(unknown)), np.int64, len(found))
        starts: dict[int, set[int]] = defaultdict(set)
        for length, (keys, places) in self.seeds.items():
            if length > len(words):
                continue
            codes = hashes(words, length)
            at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
            for position in np.flatnonzero(keys[at] == codes).tolist():
                for item, offset in places[at[position]]:
                    starts[item].add(position - offset)
        for item, begins in starts.items():
            item_id, wanted = self.items[item]
            slack, best, done = len(wanted) // 2 + 1, (0.0, 0, 0), -math.inf
            for begin in sorted(begins):
                if begin <= done:  # the last passage has it
                    continue
                done = begin + slack // 2
                low = max(begin - slack, 0)
                score, end = alignment(wanted, words[low : begin + len(wanted) + 2 * slack])
                if score > best[0]:
                    best = score, max(low + end - len(wanted), 0), low + end
            if best[0] >= least_score:
                yield item_id, *best


def hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words."""
    out = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        out = (out ^ (words[i : len(words) - length + 1 + i].astype(np.uint64) + np.uint64(1))) * np.uint64(MIX)
        out ^= out >> np.uint64(29)
    return out


def find_items(docs: DataFrame, items: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents with benchmark items in them: ``doc_id``, ``item_id``, ``score``, ``first_word``, ``end_word``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. ``score`` is the alignment's share of
    what the whole item, unchanged, would score; pairs below ``least_score`` are left out. Items without
    words match nothing, nor do items of one word or of words so common that a corpus of this size has them in a row
    by chance. One row for each pair of rows: repeated documents and items are reported each.
    Items are taken in passes of a bounded number, so their index fits every executor.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = ((row["item_id"], words_of(row["text"])) for row in items.select("item_id", "text").toLocalIterator())
    rows = ((item_id, words) for item_id, words in rows if words)
    schema = "doc_id long, item_id long, score double, first_word long, end_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    while block := list(itertools.islice(rows, ITEMS_PER_PASS)):
        found = found.union(texts.mapInArrow(_finder(texts, block, least_score), schema))
    return found


def _finder(texts: DataFrame, items: list[tuple[int, list[bytes]]], least_score: float):
    numbers = {word: i for i, word in enumerate(dict.fromkeys(w for _, words in items for w in words))}
    send = texts.sparkSession.sparkContext.broadcast
    known = send(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        counts = np.zeros(len(numbers) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = words_of(text.as_py())
                coded = np.fromiter(map(numbers.get, found, itertools.repeat(len(numbers))), np.int64, len(found))
                counts += np.bincount(coded, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "n"])

    # One row for each word of the items, however large the corpus.
    totals = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").sum("n").toPandas()
    counts = np.zeros(len(numbers) + 1, np.int64)
    counts[totals["word"]] = totals["sum(n)"]
    index = send(SeedIndex.build(items, numbers, counts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [
                (doc_id, *hit)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                for hit in index.value.hits(text.as_py(), least_score)
            ]
            columns = list(zip(*hits, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            names = ["doc_id", "item_id", "score", "first_word", "end_word"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return find
