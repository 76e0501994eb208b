"""Whole word-count jobs over the lines of the book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import keywords
from corvid.operators import words as ops
from corvid.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_counts(_lines(spark, data_dir), normalize=False)


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_counts(_lines(spark, data_dir), normalize=True)


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_counts_sorted(_lines(spark, data_dir))


def chapter_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten words most characteristic of each chapter of the book."""
    return keywords.section_keywords(_lines(spark, data_dir), k)
