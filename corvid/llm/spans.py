"""Places in texts as columns: finding, listing, counting and masking them, all in built-in expressions.

A span is a struct of ``start``, ``kind`` (a number) and ``end``, in characters, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches whose places are summed up together. Arrays grow by copying, so long ones are built from parts.
BLOCK = 256


def let(value: Column, use) -> Column:
    """``use(value)``, computing ``value`` once for each row, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """Start, end (exclusive) and value of the pattern's matches, in characters."""

    def placed(parts: Column) -> Column:
        start = F.lit(0)
        none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

        def step(done: Column, part: Column) -> Column:
            start = done["at"] + F.char_length(part["before"])
            end = start + F.char_length(part["value"])
            span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

        return F.aggregate(parts, F.struct(start.alias("at"), none.alias("found")), step, lambda done: done["found"])

    def parts(values: Column) -> Column:
        before = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        return F.arrays_zip(before.alias("before"), values.alias("value"))

    def joined(blocks: Column) -> Column:
        none = F.expr("cast(array() as array<array<struct<start: int, end: int, value: string>>>)")

        def step(done: Column, block: Column) -> Column:
            def moved(x: Column) -> Column:
                return F.struct(
                    (x["start"] + done["at"]).alias("start"), (x["end"] + done["at"]).alias("end"), x["value"].alias("value")
                )

            end = done["at"] + F.element_at(block, -1)["end"]
            return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.transform(block, moved))).alias("found"))

        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.aggregate(blocks, start, step, lambda done: F.flatten(done["found"]))

    def in_blocks(found: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(found), F.lit(BLOCK))
        return let(F.transform(firsts, lambda first: placed(F.slice(found, first, BLOCK))), joined)

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(values, lambda found: F.when(F.size(found) > 0, let(parts(found), in_blocks)))


def count_kind(spans: Column, kind: int) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def span_text(spans: Column, kinds: tuple[str, ...], first: int | None = None) -> Column:
    """``kind:start:end`` of the spans, or of those whose kind is among the ``first``, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    chosen = spans if first is None else F.filter(spans, lambda x: x["kind"] < first)
    return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def masked(text: Column, spans: Column, labels: Column) -> Column:
    """``text`` with each span replaced by the label of its kind; overlapping spans take that of the first."""

    def step(done: Column, x: Column) -> Column:
        apart = x["start"] >= done["at"]
        between = F.concat(F.substring(text, done["at"] + 1, x["start"] - done["at"]), labels[x["kind"]])
        return F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(apart, F.concat(done["out"], F.array(between))).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.char_length(text)))

    return F.aggregate(spans, start, step, finish)
