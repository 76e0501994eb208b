"""Word frequencies of a book, raw or normalized.

Each line is tokenised by a built-in expression, exploded, and counted with
map-side partial aggregation, so very frequent words (and the empty token of
blank lines) are combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.tokens import space_tokens, word_tokens


def words(lines: DataFrame, normalize: bool = False, column: str = "line") -> DataFrame:
    """One row per token occurrence.

    ``normalize=False`` splits at single spaces and keeps tokens exactly;
    ``normalize=True`` splits at runs of non-word characters, then lower-cases.
    """
    tokens = word_tokens(column) if normalize else space_tokens(column)
    word = F.explode(tokens).alias("word")
    out = lines.select(word)
    return out.select(F.lower("word").alias("word")) if normalize else out


def word_counts(lines: DataFrame, normalize: bool = False, column: str = "line") -> DataFrame:
    """Occurrences of each distinct token."""
    return words(lines, normalize, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_sorted(lines: DataFrame, column: str = "line") -> DataFrame:
    """Normalized counts ordered from rarest to most frequent, then by word."""
    return word_counts(lines, True, column).orderBy("n", "word")


# Reference SQL (DuckDB) for the word counts. The raw split keeps leading and
# interior empty tokens and drops trailing ones; an empty line is one empty token.
WORD_COUNT_RAW_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM book_lines)
GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = """
SELECT lower(word) AS word, count(*) AS n FROM (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, '[^a-zA-Z0-9_]+$', '') = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(line, '[^a-zA-Z0-9_]+$', ''),
                                                '[^a-zA-Z0-9_]+') END) AS word
  FROM book_lines)
GROUP BY lower(word)
"""

WORD_COUNT_SORTED_SQL = f"SELECT * FROM ({WORD_COUNT_NORMALIZED_SQL}) ORDER BY n, word"
