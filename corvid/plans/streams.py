"""Whole stream jobs over the posts table of a folder, each run to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.session import run_dir
from corvid.sources.tables import POSTS
from corvid.streaming import bursts, rising
from corvid.streaming import hashtags as hs


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern, the path matches the table both as one file and as a folder of part files.
    return hs.read_posts(spark, f"{data_dir}/posts.parque[t]")


def posts_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "posts_stream_ingest")
    hs.run_available(hs.ingest(_posts(spark, data_dir), f"{out_dir}/posts", f"{out_dir}/checkpoint"))
    return spark.read.schema(POSTS).parquet(f"{out_dir}/posts")


def stream_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_hashtags")
    hs.run_available(hs.ingest(hs.occurrences(_posts(spark, data_dir)), f"{out_dir}/tags", f"{out_dir}/checkpoint"))
    return spark.read.schema("post_id bigint, received_at timestamp, tag string").parquet(f"{out_dir}/tags")


def stream_hashtag_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_hashtag_windows")
    return hs.windows_to_end(spark, _posts(spark, data_dir), out_dir)


def trending_hashtags_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "trending_hashtags_stream")
    return hs.windows_to_end(spark, _posts(spark, data_dir), out_dir, rank_k=hs.TOP_K)


def hashtag_counts_event_time(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "hashtag_counts_event_time")
    return hs.event_time_to_end(spark, _posts(spark, data_dir), out_dir)


def stream_hashtag_running_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_hashtag_running_totals")
    return hs.totals_to_end(spark, _posts(spark, data_dir), out_dir)


def approx_distinct_tags_per_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "approx_distinct_tags_per_hour")
    return hs.hourly_to_end(spark, _posts(spark, data_dir), out_dir)


def rising_hashtags_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each hour of the stream, the ten hashtags whose count grew most over the hour before."""
    out_dir = out_dir or run_dir(spark, "rising_hashtags_stream")
    return rising.rising_to_end(spark, _posts(spark, data_dir), out_dir)


def hashtag_bursts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stretch of the stream in which a hashtag kept appearing without a five-minute pause."""
    out_dir = out_dir or run_dir(spark, "hashtag_bursts_stream")
    return bursts.bursts_to_end(spark, _posts(spark, data_dir), out_dir)
