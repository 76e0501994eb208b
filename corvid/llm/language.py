"""Language identification by unigram piece models that sum over all ways to cut a word.

For each language, every piece of a fixed vocabulary has a probability. A word's likelihood is
the sum over all its segmentations of the product of their pieces' probabilities, which the forward
algorithm finds in one pass; a text's is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.token_counts import SPACE, ranked_vocabulary
from corvid.session import cut_lineage

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are scored in parts of this length, so that likelihoods stay above zero.
WORD_LETTERS = 40
LONGEST_PIECE = 16
#: Probability of a letter that is in no piece, the same in every language.
UNKNOWN = 1e-7
#: Added to every piece's expected count.
SMOOTHING = 0.05
WORDS_AT_ONCE = 1 << 15


def words_of(text: str | None) -> list[str]:
    """The text's runs of letters, in lower case."""
    words = LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, words)):  # fractions and raised digits aren't letters
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if any(map(WORD_LETTERS.__lt__, map(len, words))):
        words = [w[i : i + WORD_LETTERS] for w in words for i in range(0, len(w), WORD_LETTERS)]
    return words


@dataclass(frozen=True)
class LanguageModel:
    """``chances`` has a row for each piece, and last one for letters in no piece, and a column for each language."""

    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    chances: np.ndarray


class PieceFinder:
    """Finds all places of a vocabulary's pieces in words."""

    def __init__(self, pieces: tuple[str, ...]):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.matches.add_word(piece, i)
        self.matches.make_automaton()
        self.sizes = np.array([*map(len, pieces), 1])


class Cuts:
    """All ways to cut words into pieces, as arcs between states.

    A word, marked at its start, has a state before each character and one at its end. Each place of a piece is an
    arc between two of them, and so is each letter that is no piece by itself.
    """

    def __init__(self, words: list[str], finder: PieceFinder):
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        found = finder.matches.iter("".join([SPACE + word for word in words]))
        found = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2)
        alone = np.zeros(lengths.sum(), bool)
        alone[found[finder.sizes[found[:, 1]] == 1, 0]] = True
        strange = np.flatnonzero(~alone)
        last = np.concatenate([found[:, 0], strange])
        self.piece = np.concatenate([found[:, 1], np.full(len(strange), len(finder.sizes) - 1)])
        self.word = np.repeat(np.arange(len(words)), lengths)[last]
        self.end = last + 1 + self.word
        self.start = self.end - finder.sizes[self.piece]
        self.finals = np.cumsum(lengths + 1) - 1
        self.firsts = self.finals - lengths

    def _steps(self, states: np.ndarray) -> list[np.ndarray]:
        """The arcs by how far into its word each one's state lies."""
        far = states - self.firsts[self.word]
        return np.split(np.argsort(far, kind="stable"), np.cumsum(np.bincount(far))[:-1])

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """For each state, the summed probability of all ways from its word's start to it."""
        out = np.zeros((self.finals[-1] + 1, chances.shape[1]))
        out[self.firsts] = 1.0
        for arcs in self._steps(self.start):  # arcs of one step that share a word end in different states
            out[self.end[arcs]] += out[self.start[arcs]] * chances[self.piece[arcs]]
        return out

    def expected(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur so many ``times``, by one language's ``chances``."""
        forward, backward = self.forward(chances[:, None])[:, 0], np.zeros(self.finals[-1] + 1)
        backward[self.finals] = 1.0
        for arcs in reversed(self._steps(self.end)):
            backward[self.start[arcs]] += backward[self.end[arcs]] * chances[self.piece[arcs]]
        share = forward[self.start] * chances[self.piece] * backward[self.end] / forward[self.finals][self.word]
        return np.bincount(self.piece, share * times[self.word], len(chances))


def log_likelihoods(words: list[str], model: LanguageModel, finder: PieceFinder) -> np.ndarray:
    """Log likelihood of each word in each language, over all segmentations."""
    cuts = Cuts(words, finder)
    return np.log(cuts.forward(model.chances)[cuts.finals])


def fit(
    labelled: DataFrame,
    vocabulary: list[str] | None = None,
    docs_per_language: int = 1500,
    rounds: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to the texts of each ``lang`` by expectation-maximisation.

    The fit takes a sample of about ``docs_per_language`` different texts of each language, chosen by a hash
    of the text, or all where there are fewer. Copies count once. Rows without text or language are left out; a language
    whose texts have no letters isn't learned.
    """
    spark = labelled.sparkSession
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    share = F.least(F.lit(1.0), docs_per_language / F.col("n"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    sizes = rows.groupBy("lang").agg(F.count_distinct("digest").alias("n"))
    lot = F.pmod("digest", F.lit(1 << 30)) / float(1 << 30)
    # One row for each language, of which the model has a whole column.
    chosen = rows.join(F.broadcast(sizes), "lang").where(lot < share)
    chosen = chosen.dropDuplicates(["lang", "digest"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                counts[lang].update(words_of(text.as_py()))
            found = [(lang, word, n) for lang, own in counts.items() for word, n in own.items()]
            columns = list(zip(*found, strict=True)) or [()] * 3
            kinds = [pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "word", "n"])

    words = chosen.mapInArrow(count, "lang string, word string, n long")
    words = cut_lineage(words.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = tuple(sorted(row["lang"] for row in words.select("lang").distinct().toLocalIterator()))
    pieces = tuple(p for p in (ranked_vocabulary() if vocabulary is None else vocabulary) if len(p) <= LONGEST_PIECE)
    chances = np.full((len(pieces) + 1, len(languages)), 1.0 / len(pieces))
    chances[-1] = UNKNOWN
    model = LanguageModel(languages, pieces, chances)
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            model, finder = shared.value, PieceFinder(shared.value.pieces)
            totals = np.zeros(model.chances.shape)
            for batch in batches:
                rows = batch.to_pandas()
                for i, lang in enumerate(model.languages):
                    own = rows[rows["lang"] == lang]
                    for at in range(0, len(own), WORDS_AT_ONCE):
                        part = own[at : at + WORDS_AT_ONCE]
                        cuts = Cuts(part["word"].tolist(), finder)
                        totals[:, i] += cuts.expected(model.chances[:, i], part["n"].to_numpy())
            piece, lang = np.nonzero(totals[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (lang, piece, totals[piece, lang])], ["lang", "piece", "n"])

        expected = words.repartition(F.xxhash64("word")).mapInArrow(expect, "lang long, piece long, n double")
        # One row for each language and piece of the vocabulary, however many texts there are.
        found = expected.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full((len(pieces), len(languages)), SMOOTHING)
        counts[found["piece"], found["lang"]] += found["n"]
        model = LanguageModel(languages, pieces, np.vstack([counts / counts.sum(0), chances[-1]]))
    return model


class LanguageScorer:
    """Scores texts word by word, remembering up to ``most_words`` words."""

    def __init__(self, model: LanguageModel, most_words: int = 1_000_000):
        self.model, self.finder = model, PieceFinder(model.pieces)
        self.known: dict[str, int] = {}
        self.scores = np.zeros((most_words, len(model.languages)), np.float32)

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Each text's likeliest language and its probability; of equals, the first by name."""
        totals: list[np.ndarray | None] = []
        held, size = [], 0
        for i, text in enumerate(texts):
            words = words_of(text)
            totals.append(np.zeros(len(self.model.languages)) if words else None)
            for at in range(0, len(words), WORDS_AT_ONCE):
                held.append((i, words[at : at + WORDS_AT_ONCE]))
                size += len(held[-1][1])
                if size >= WORDS_AT_ONCE:
                    self._add(held, totals)
                    held, size = [], 0
        self._add(held, totals)
        for total in totals:
            if total is None or not len(total):
                yield UNDETERMINED, 0.0
            else:
                best = int(total.argmax())
                yield self.model.languages[best], float(1 / np.exp(total - total[best]).sum())

    def _add(self, held: list[tuple[int, list[str]]], totals: list[np.ndarray | None]) -> None:
        """Add the words' scores to their texts' totals. New words are scored together, as numpy wants long arrays."""
        words = set().union(*(part for _, part in held))
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > len(self.scores):
            self.known.clear()
            new = list(words)
        if new:
            first = len(self.known)
            self.scores[first : first + len(new)] = log_likelihoods(new, self.model, self.finder)
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
        for i, part in held:
            totals[i] += self.scores[list(map(self.known.__getitem__, part))].sum(0, dtype=np.float64)


_scorers: dict[str, LanguageScorer] = {}


def worker_scorer(name: str, model: LanguageModel) -> LanguageScorer:
    """This worker process's scorer; tasks of one job share what it remembers."""
    if name not in _scorers:
        _scorers.clear()
        _scorers[name] = LanguageScorer(model)
    return _scorers[name]


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability among the model's languages) of every row.

    Text that is null or has no letter, or a model without languages, gives ``und`` and score 0. Only
    the text is looked at; repeated rows, and rows without an id, are all kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = f"{docs.sparkSession.sparkContext.applicationId}-{shared._jbroadcast.id()}"

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = worker_scorer(name, shared.value)
        for batch in batches:
            found = list(scorer.predict(text.as_py() for text in batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(predicted, "doc_id long, lang_pred string, score double")
