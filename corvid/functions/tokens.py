"""Column expressions that cut text into tokens.

All of them run inside the JVM as built-in Spark expressions, so they stay in
whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One separator character: anything but an ASCII letter, ASCII digit or underscore.
NON_WORD_CHAR = "[^a-zA-Z0-9_]"
NON_WORD = NON_WORD_CHAR + "+"
SPACE = " "


def split_dropping_trailing(text: Column | str, delimiter: str, unit: str) -> Column:
    """Split ``text`` at every match of the regex ``delimiter``, built from the character class ``unit``.

    Tokens follow the classic JVM string-split rule: leading and interior
    empty tokens are kept, trailing empty tokens are dropped, an empty text
    gives one empty token and a text made only of delimiters gives none.
    A null text gives null.

    The trailing run of separators is measured by a match anchored at the
    start of the reversed text and then cut off, so the regex engine scans
    that run once and never retries from other positions: the cost stays
    linear in the text, however long its runs of separators are.
    """
    text = F.col(text) if isinstance(text, str) else text
    trailing = F.length(F.regexp_extract(F.reverse(text), f"^{unit}*", 0))
    stripped = text.substr(F.lit(1), F.length(text) - trailing)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter, -1))
    )


def space_tokens(text: Column | str) -> Column:
    """Split at every single U+0020 space; tabs and line breaks stay inside tokens."""
    return split_dropping_trailing(text, SPACE, SPACE)


def word_tokens(text: Column | str) -> Column:
    """Split at every run of characters other than ASCII letters, digits and ``_``."""
    return split_dropping_trailing(text, NON_WORD, NON_WORD_CHAR)


def hashtags(text: Column | str) -> Column:
    """Every ``#``-initial token of ``text`` split at single spaces, kept exactly.

    Repeats each stay; a bare ``#`` counts and ``x#y`` does not. A tag starts
    at a ``#`` that opens the text or follows a space, and runs to the next
    space. Null text gives null, which ``explode`` turns into no rows.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit("(?<![^ ])#[^ ]*"), 0)


# Separators of adjacency lines: spaces and tabs only.
BLANKS = "[ \t]+"


def blank_tokens(text: Column | str) -> Column:
    """Maximal runs of characters other than space and tab; no empty tokens."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(text, BLANKS, -1), "")
