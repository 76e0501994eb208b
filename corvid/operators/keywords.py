"""The words that set each chapter of a book apart from the others.

The book comes as lines in any stored order. Which chapter a line belongs to follows from the headings before
it, which other tasks may hold; a running maximum over the sorted line ids carries them along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.scan import running
from corvid.functions.tokens import word_tokens
from corvid.session import cut_lineage

#: A chapter's heading fills its line.
HEADING = r"\ACHAPTER [0-9]+\z"


def with_sections(lines: DataFrame) -> DataFrame:
    """``lines`` without headings, each with its section's ``start_line`` and ``heading``.

    A section starts at its heading. Lines before the first heading form a section of their own, without a
    heading. Only ids and headings are sorted; the text moves once, to meet its section.
    """
    heading = F.when(F.col("line").rlike(HEADING), F.struct("line_id", F.col("line").alias("text")))
    slim = lines.select("line_id", heading.alias("heading"))
    passed = {"section": ("max", F.col("heading")), "first_line": ("min", F.col("line_id"))}
    placed = running(slim, [F.col("line_id").asc()], passed).filter("heading is null")
    placed = placed.select(
        "line_id",
        F.coalesce("section.line_id", "first_line").alias("start_line"),
        F.col("section.text").alias("heading"),
    )
    return lines.join(placed, "line_id")


def section_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(start_line, rank, heading, word, n, score)``: the ``k`` best words of each section.

    ``score = n * ln(N / df)``: occurrences in the section, weighted by how few of the ``N`` sections with
    any word have this one. Scores are compared at six decimals; ties go to the word that comes first.
    """
    words = with_sections(lines).select("start_line", "heading", F.explode(word_tokens("line")).alias("word"))
    words = words.filter("word != ''").withColumn("word", F.lower("word"))
    # Words are counted in each task first, so a common word or a huge chapter is a few rows for each task.
    counts = words.groupBy("start_line", "word").agg(F.count(F.lit(1)).alias("n"), F.first("heading").alias("heading"))
    counts = cut_lineage(counts)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    sections = counts.select(F.count_distinct("start_line")).scalar()
    score = F.round(F.col("n") * F.ln(sections / F.col("df")), 6)
    order = Window.partitionBy("start_line").orderBy(F.col("score").desc(), F.col("word").asc())
    scored = counts.join(spread, "word").withColumn("score", score)
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("start_line", "rank", "heading", "word", "n", "score")


# Reference SQL (DuckDB).
CHAPTER_KEYWORDS_SQL = r"""
WITH marked AS (
  SELECT line_id, line, regexp_full_match(line, 'CHAPTER [0-9]+') AS is_heading FROM book_lines),
placed AS (
  SELECT line, is_heading,
         coalesce(max(CASE WHEN is_heading THEN line_id END) OVER (ORDER BY line_id), min(line_id) OVER ()) AS start_line
  FROM marked),
words AS (
  SELECT start_line, lower(unnest(regexp_extract_all(line, '[a-zA-Z0-9_]+'))) AS word FROM placed WHERE NOT is_heading),
counts AS (SELECT start_line, word, count(*) AS n FROM words GROUP BY start_line, word),
scored AS (
  SELECT start_line, word, n,
         round(n * ln((SELECT count(DISTINCT start_line) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY start_line ORDER BY score DESC, word) AS rank FROM scored)
SELECT r.start_line, CAST(r.rank AS INTEGER) AS rank, CASE WHEN m.is_heading THEN m.line END AS heading, r.word, r.n, r.score
FROM ranked r JOIN marked m ON m.line_id = r.start_line WHERE r.rank <= 10
"""
