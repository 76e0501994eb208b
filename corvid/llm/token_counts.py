"""How many pieces a unigram tokenizer cuts a text into, without making the pieces."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: How far an unknown character scores below the vocabulary's worst piece.
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(path: str | None = None) -> dict[str, float]:
    """Pieces of a sentencepiece file with log probabilities.

    A BPE file ranks its pieces and has no probabilities; by Zipf's law a piece's is about 1 / rank.
    The path defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [i for i in range(len(file)) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))]
    return {file.id_to_piece(i): -math.log(rank) for rank, i in enumerate(plain, 2)}


class PieceCounter:
    """Counts a unigram tokenizer's pieces word by word, remembering up to ``most_words`` words."""

    def __init__(self, vocabulary: dict[str, float], most_words: int = 1_000_000):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.singles = {piece for piece in vocabulary if len(piece) == 1}
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.most_words = most_words
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Pieces in the text; white space only separates words."""
        words = (text or "").split()
        counts = list(map(self.known.get, words))
        if None in counts:
            new = {w for w, n in zip(words, counts, strict=True) if n is None}
            if len(self.known) + len(new) > self.most_words:
                self.known.clear()
                new = set(words)
            self.known.update((w, self.best(SPACE + w)) for w in new)
            counts = map(self.known.__getitem__, words)
        return sum(counts)

    def best(self, word: str) -> int:
        """Pieces on the word's best-scoring path.

        Of paths to a position that score alike, the one with the longest last piece stays, as in
        the tokenizer. Neighbouring unknown characters are one piece.
        """
        scores, counts, unknown = [0.0], [0], [False]
        found = self.matches.iter(word)  # by end, and of each end the longest first
        end, (size, score) = next(found, (len(word), (0, 0.0)))
        for at, char in enumerate(word):
            best = None
            while end == at:
                total = scores[at + 1 - size] + score
                if best is None or total > best:
                    best, start = total, at + 1 - size
                end, (size, score) = next(found, (len(word), (0, 0.0)))
            strange = False
            if char not in self.singles:
                total = scores[at] + self.unknown
                if best is None or total > best:
                    best, start, strange = total, at, True
            scores.append(best)
            counts.append(counts[start] + (not (strange and unknown[start])))
            unknown.append(strange)
        return counts[-1]


_counters: dict[int, PieceCounter] = {}


def worker_counter(vocabulary: dict[str, float]) -> PieceCounter:
    """This worker process's counter for the vocabulary; tasks that follow each other share what it remembers."""
    key = hash(frozenset(vocabulary.items()))
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(vocabulary)
    return _counters[key]


def count_tokens(docs: DataFrame, vocabulary: dict[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row, by a unigram vocabulary with log probabilities.

    Null text and text without words have no tokens. Repeated rows, and rows without an id, are all
    kept. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranked_vocabulary() if vocabulary is None else vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(shared.value)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch["text"]], pa.int64())
            words = pa.array([len((t.as_py() or "").split()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], words, counts], ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(counted, "doc_id long, n_words long, n_tokens long")
