"""How long hashtags stay in use: stretches of the post stream in which a tag keeps appearing without a pause.

Occurrences less than a pause apart belong to one burst. A burst known so far is an interval with counts, and
intervals less than a pause apart merge in any order. So each batch adds its own bursts under its id, and all of
them merge into the final ones, also where a late post closes the gap between two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.tokens import hashtags
from corvid.streaming.hashtags import run_available
from corvid.streaming.store import epoch_seconds, read_if_any, replace_slots, slot_of, unseen

PAUSE = 300
HOUR = 3600
COLUMNS = "tag string, first_at timestamp, last_at timestamp, n bigint, n_posts bigint"


def merge_bursts(parts: DataFrame, pause_s: int = PAUSE) -> DataFrame:
    """Bursts of one tag less than ``pause_s`` apart made one: ``(tag, first_at, last_at, n, n_posts)``."""
    by_time = Window.partitionBy("tag").orderBy("first_at", "last_at")
    reached = F.max("last_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("first_at") - F.unix_micros(reached) >= pause_s * 1_000_000, F.lit(True))
    marked = parts.withColumn("starts", apart.cast("int"))
    numbered = marked.withColumn("burst", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("tag", "burst").agg(*_merged()).drop("burst")


def _merged() -> list[Column]:
    sums = [F.sum(c).alias(c) for c in ("n", "n_posts")]
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *sums]


def bursts(posts: DataFrame) -> DataFrame:
    """The bursts of different posts with ``received_at`` and ``tags``.

    Occurrences in the same five minutes are always less than a pause apart. They are folded inside each task, so a
    tag in very many posts is a few rows for each five minutes.
    """
    tags = posts.select("received_at", F.explode("tags").alias("tag"), "post_id")
    each = tags.groupBy("post_id", "tag").agg(F.min("received_at").alias("first_at"), F.count(F.lit(1)).alias("n"))
    each = each.select("tag", "first_at", F.col("first_at").alias("last_at"), "n", F.lit(1).cast("bigint").alias("n_posts"))
    slot = slot_of(epoch_seconds(F.col("first_at")), PAUSE).alias("slot")
    return merge_bursts(each.groupBy("tag", slot).agg(*_merged()).drop("slot"))


class TagBursts:
    """The bursts of a post stream: those that each batch brought, in ``out_dir/checkpoint``, and the merged table."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.checkpoint = f"{out_dir}/checkpoint"
        self.posts = f"{self.checkpoint}/posts"
        self.parts = f"{self.checkpoint}/bursts"
        self.table = f"{out_dir}/bursts"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        slot = slot_of(epoch_seconds(F.col("received_at")), HOUR)
        tagged = batch.select("post_id", "received_at", slot.alias("slot"), hashtags("text").alias("tags"))
        fresh = unseen(tagged.filter(F.size("tags") > 0), self.posts, batch_id)
        if fresh is None:
            return
        bursts(fresh).write.mode("overwrite").parquet(f"{self.parts}/batch_id={batch_id}")
        replace_slots(fresh.select("slot", "post_id"), self.posts, batch_id)

    def write_table(self) -> DataFrame:
        """Merge what all batches brought into the output table."""
        parts = read_if_any(self.spark, self.parts)
        merged = self.spark.createDataFrame([], COLUMNS) if parts is None else merge_bursts(parts.drop("batch_id"))
        merged.write.mode("overwrite").parquet(self.table)
        return self.spark.read.parquet(self.table)


def bursts_to_end(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Run the job to the end of the input available now. The same ``out_dir`` resumes where the last run stopped."""
    state = TagBursts(spark, out_dir)
    writer = posts.writeStream.option("checkpointLocation", state.checkpoint).trigger(availableNow=True)
    run_available(writer.foreachBatch(state.write_batch).start())
    return state.write_table()


# Reference SQL (DuckDB), evaluated over the whole posts table.
HASHTAG_BURSTS_STREAM_SQL = """
WITH once AS (SELECT DISTINCT ON (post_id) post_id, received_at, text FROM posts WHERE text IS NOT NULL),
tags AS (SELECT post_id, received_at AT TIME ZONE 'UTC' AS t, unnest(string_split(text, ' ')) AS tag FROM once),
gaps AS (
  SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER by_time) >= 300000000, TRUE) AS starts
  FROM tags WHERE starts_with(tag, '#') WINDOW by_time AS (PARTITION BY tag ORDER BY t, post_id)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY tag ORDER BY t, post_id ROWS UNBOUNDED PRECEDING) AS burst FROM gaps)
SELECT tag, min(t) AS first_at, max(t) AS last_at, count(*) AS n, count(DISTINCT post_id) AS n_posts
FROM numbered GROUP BY tag, burst
"""
