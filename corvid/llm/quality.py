"""Document quality by weak supervision.

Each rule looks at one trait of a text and votes that it is good prose, votes that it isn't, or
abstains. How far a rule can be trusted isn't set by hand: expectation-maximisation estimates
every rule's accuracy from how the rules agree over the whole corpus, and a document is judged by the
probability that its votes then give. Rules only see statistics that Spark's own functions compute.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.session import run_dir

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
GOOD, BAD, ABSTAIN = 1, -1, 0
#: Rules by name: a trait, up to which value it speaks for good prose, from which against it, and how often
#: it is expected to speak against good text before any evidence. The first three see the same kind of junk
#: in different ways: how many symbols there are, how many words they touch, and their part in the text.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.02, 0.15, 0.02),
    "symbol_spread": ("try_divide(n_symbol_runs, n_words)", 0.02, 0.15, 0.02),
    "strange_characters": ("try_divide(n_strange, word_chars)", 0.02, 0.08, 0.02),
    "shouting": ("try_divide(n_upper, word_chars)", 0.15, 0.35, 0.02),
    "exclaiming": ("try_divide(n_exclaims, n_words)", 0.02, 0.15, 0.02),
    "repetition": ("try_divide(n_repeat_words, n_words)", 0.02, 0.15, 0.02),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.05, 0.3, 0.05),
    # Tables are full of digits, and some scripts have no spaces between words.
    "digits": ("try_divide(n_digits, word_chars)", 0.05, 0.2, 0.1),
    "word_length": ("abs(try_divide(word_chars, n_words) - 6)", 3.0, 6.0, 0.1),
}
SYMBOLS = "[#*$%&|<>]+"


def _let(value: Column, use) -> Column:
    """``use(value)``, computing ``value`` once for each row, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows of five that occur twice or more in the text, their first occurrence included."""
    width = F.size(words) - (WINDOW - 1)

    def covered(windows: Column) -> Column:
        # Equal windows stand side by side after sorting by hash; each keeps its position.
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(rows: Column) -> Column:
            def twin(row: Column, k: Column) -> Column:
                before = (k > 0) & (F.get(rows, k - 1)["h"] == row["h"])
                after = (k + 1 < F.size(rows)) & (F.get(rows, k + 1)["h"] == row["h"])
                return F.when(before | after, row["i"])

            return F.array_sort(F.array_compact(F.transform(rows, twin)))

        def length(at: Column) -> Column:
            gaps = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), _let(_let(placed, repeats), length)
        ).otherwise(0)

    hashes = F.transform(
        F.slice(words, 1, F.greatest(width, F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]),
    )
    return _let(hashes, covered)


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, characters, ""))


def traits(docs: DataFrame) -> DataFrame:
    """Counts of every row's text, null counting as empty, beside the whole row as a struct ``row``.

    Words are runs of characters other than ASCII white space. ``word_chars``: characters in words;
    ``n_symbols``: characters of ``#*$%&|<>``, and ``n_symbol_runs`` their runs; ``n_strange``: symbols of any
    kind and punctuation that prose hardly uses; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in five-word windows that occur again in the text (windows are
    told apart by 64-bit hashes).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "*",
        F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": _count(F.col("text"), SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _let(F.col("words"), _repeated_words),
        "n_lines": F.size("lines"),
        "n_upper": _count(F.col("text"), r"\p{Lu}+"),
        "n_digits": _count(F.col("text"), "[0-9]+"),
        "n_exclaims": _count(F.col("text"), "!+"),
        "n_symbol_runs": F.char_length(F.regexp_replace("text", SYMBOLS, "#")) - F.char_length(F.regexp_replace("text", SYMBOLS, "")),
        "n_strange": _count(F.col("text"), r"[\p{S}\p{Pc}#%&*@/\\]+"),
    }
    return split.select("row", *[value.cast("long").alias(name) for name, value in counts.items()])


def votes() -> list[Column]:
    """Each rule's vote on a row of ``traits``. A trait that a text doesn't have abstains."""
    return [
        F.when(F.expr(trait) <= good, GOOD).when(F.expr(trait) >= bad, BAD).otherwise(ABSTAIN).alias(name)
        for name, (trait, good, bad, _) in RULES.items()
    ]


@dataclass(frozen=True)
class VoteModel:
    """Share of good text, and how often each rule votes against good and against bad text when it votes."""

    prior: float
    against_good: tuple[float, ...]
    against_bad: tuple[float, ...]

    def weights(self) -> list[dict[int, float]]:
        """What each rule's votes add to the log odds of good text. An abstention adds nothing."""
        return [
            {BAD: math.log(good / bad), ABSTAIN: 0.0, GOOD: math.log((1 - good) / (1 - bad))}
            for good, bad in zip(self.against_good, self.against_bad, strict=True)
        ]

    def probability(self, pattern: tuple[int, ...]) -> float:
        odds = math.log(self.prior / (1 - self.prior))
        odds += sum(weight[vote] for weight, vote in zip(self.weights(), pattern, strict=True))
        return 1 / (1 + math.exp(-odds))


#: What rules are taken to be before any evidence. This counts like ``PRIOR_SHARE`` of the corpus.
START = VoteModel(0.85, tuple(alarms for *_, alarms in RULES.values()), (0.3,) * len(RULES))
PRIOR_SHARE = 0.02


def learn(patterns: dict[tuple[int, ...], int], rounds: int = 30) -> VoteModel:
    """Estimate the rules' accuracies from how many rows have each pattern of votes.

    What holds the classes apart is that several rules agree on junk. A rule that often speaks against text
    which the others find good turns out to be unreliable, and then counts for little.
    """
    total, model = sum(patterns.values()), START
    for _ in range(rounds if total else 0):
        good = {pattern: n * model.probability(pattern) for pattern, n in patterns.items()}
        bad = {pattern: n - good[pattern] for pattern, n in patterns.items()}
        extra = PRIOR_SHARE * total

        def against(rows: dict[tuple[int, ...], float], rule: int, start: float, extra: float = extra) -> float:
            voted = sum(n for pattern, n in rows.items() if pattern[rule])
            opposed = sum(n for pattern, n in rows.items() if pattern[rule] == BAD)
            return (opposed + extra * start) / (voted + extra)

        rules = range(len(RULES))
        model = VoteModel(
            (sum(good.values()) + extra * START.prior) / (total + extra),
            tuple(against(good, i, START.against_good[i]) for i in rules),
            tuple(against(bad, i, START.against_bad[i]) for i in rules),
        )
    return model


def fit(counted: DataFrame) -> VoteModel:
    """Estimate the rules' accuracies from their votes on all rows of ``traits``.

    Only the number of rows for each pattern of votes reaches the driver: at most 3 to the power
    of the number of rules, whatever the corpus. An empty table gives the starting model.
    """
    names = list(RULES)
    counts = counted.select(*votes()).groupBy(*names).count().collect()
    return learn({tuple(row[n] for n in names): row["count"] for row in counts})


def judge(counted: DataFrame, model: VoteModel, least_probability: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability of good text) and ``kept`` to rows of ``traits``.

    ``base_failed``: under ten words, or over a fifth of them in repeated windows. Such rows go; others
    stay if their probability is at least ``least_probability``.
    """
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for vote, weight in zip(votes(), model.weights(), strict=True):
        odds += F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(0.0)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = counted.select("*", failed.alias("base_failed"), (1 / (1 + F.exp(-odds))).alias("quality"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_probability))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, all their columns unchanged, whatever their names.

    The rows are written to the shared folder with their counts, as counting costs far more than reading them twice.
    """
    path = f"{run_dir(docs.sparkSession, 'good-text')}/traits"
    traits(docs).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    return judge(counted, fit(counted)).where("kept").select("row.*")
