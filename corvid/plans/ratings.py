"""Whole rating jobs: cleaning, popularity and per-item and per-user summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import habits
from corvid.operators import ratings as ops
from corvid.operators.quality import CLEAN, QUARANTINE, read_part, write_validated
from corvid.session import run_dir
from corvid.sources.tables import RATINGS, read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.title_lookup(read_table(spark, data_dir, "titles"))


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rating events to the clean table and the rest to quarantine."""
    out_dir = out_dir or run_dir(spark, "ingest_ratings")
    write_validated(_ratings(spark, data_dir), ops.is_valid_rating(), out_dir)
    return read_part(spark, out_dir, CLEAN, RATINGS)


def ratings_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_part(spark, out_dir, QUARANTINE, RATINGS)


def ingest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _titles(spark, data_dir)


def item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_counts(_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rating_histogram(_ratings(spark, data_dir))


def item_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_rating_distribution(_ratings(spark, data_dir))


def top_rated_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_items(_ratings(spark, data_dir), k)


def top_rated_items_named(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_items_named(_ratings(spark, data_dir), _titles(spark, data_dir), k)


def top_rated_items_by_lookup(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_items_by_lookup(_ratings(spark, data_dir), read_table(spark, data_dir, "titles"), k)


def items_by_popularity_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.items_by_popularity(_ratings(spark, data_dir), _titles(spark, data_dir))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_summary(_ratings(spark, data_dir), _titles(spark, data_dir))


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_summary(_ratings(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_raters(_ratings(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_ratings(_ratings(spark, data_dir))


def title_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.release_year_activity(_ratings(spark, data_dir), read_table(spark, data_dir, "titles"))


def item_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rating_trend(_ratings(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the month of their first rating, and how many of them still rate in each later month."""
    return habits.retention(_ratings(spark, data_dir))


def next_item_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every item, the ten items that users most often rate directly after it, with titles."""
    titles = ops.title_lookup(read_table(spark, data_dir, "titles"))
    titles = titles.select(F.col("item_id").alias("next_item_id"), F.col("title").alias("next_title"))
    named = habits.next_items(_ratings(spark, data_dir), k).join(titles, "next_item_id", "left")
    return named.select("item_id", "rank", "next_item_id", "next_title", "n", "share")
