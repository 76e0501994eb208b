"""The hashtags whose use grew most from one hour to the next, kept up to date over the post stream.

A post can be delivered again in any later batch, also after a restart. Copies arrive with the same
times, so a batch needs to look for them only among the post ids of the hours that it touches. What is new is
counted by hour and tag under the batch's id. Then the touched hours, and the hours after them, are ranked anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.tokens import hashtags
from corvid.streaming.hashtags import run_available
from corvid.streaming.store import epoch_seconds, read_if_any, replace_slots, slot_of, span, unseen

HOUR = 3600
COLUMNS = ["hour_start", "rank", "tag", "n", "n_before", "rise"]


def rank_rises(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(slot, rank, tag, n, n_before, rise)``: each hour's ``k`` tags that gained most on the hour before.

    ``counts`` has occurrences ``n`` by hour (``slot``) and ``tag``, in any number of parts. Only tags that gained
    are ranked; ties go to the more frequent tag, then to the one that comes first.
    """
    none = F.lit(0).cast("bigint")
    own = F.struct(F.col("slot"), F.col("n"), none.alias("n_before"))
    following = F.struct((F.col("slot") + 1).alias("slot"), none.alias("n"), F.col("n").alias("n_before"))
    both = counts.select("tag", F.explode(F.array(own, following)).alias("h")).select("tag", "h.*")
    hours = both.groupBy("slot", "tag").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    gained = hours.withColumn("rise", F.col("n") - F.col("n_before")).filter("rise > 0")
    order = Window.partitionBy("slot").orderBy(F.col("rise").desc(), F.col("n").desc(), F.col("tag").asc())
    ranked = gained.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("slot", "rank", "tag", "n", "n_before", "rise")


class RisingTags:
    """The ranked hours of a post stream in ``out_dir/hours``, with the job's progress in ``out_dir/checkpoint``."""

    def __init__(self, spark: SparkSession, out_dir: str, k: int):
        self.spark, self.k = spark, k
        self.checkpoint = f"{out_dir}/checkpoint"
        self.posts = f"{self.checkpoint}/posts"
        self.counts = f"{self.checkpoint}/counts"
        self.hours = f"{out_dir}/hours"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        slot = slot_of(epoch_seconds(F.col("received_at")), HOUR)
        tagged = batch.select("post_id", slot.alias("slot"), hashtags("text").alias("tags")).filter(F.size("tags") > 0)
        fresh = unseen(tagged, self.posts, batch_id)
        if fresh is None:
            return
        tags = fresh.select("slot", F.explode("tags").alias("tag"))
        replace_slots(tags.groupBy("slot", "tag").agg(F.count(F.lit(1)).alias("n")), self.counts, batch_id)
        replace_slots(fresh.select("slot", "post_id"), self.posts, batch_id)
        counts = self.spark.read.parquet(self.counts).filter(F.col("batch_id") <= batch_id)
        own = counts.filter(F.col("batch_id") == batch_id)
        changed = own.select(F.explode(F.array("slot", F.col("slot") + 1)).alias("slot")).distinct()
        first, last = span(fresh)
        near = counts.filter(F.col("slot").between(first - 1, last + 1))
        ranked = rank_rises(near.select("slot", "tag", "n"), self.k).join(changed, "slot", "left_semi")
        # A row without a tag for each changed hour, so that an hour in which no tag rises any more is replaced too.
        replace_slots(ranked.unionByName(changed, allowMissingColumns=True), self.hours)

    def result(self) -> DataFrame:
        """All ranked hours of the input so far."""
        found = read_if_any(self.spark, self.hours)
        if found is None:
            schema = "hour_start timestamp, rank int, tag string, n bigint, n_before bigint, rise bigint"
            return self.spark.createDataFrame([], schema)
        hour_start = F.timestamp_seconds(F.col("slot") * HOUR)
        return found.filter("tag is not null").withColumn("hour_start", hour_start).select(*COLUMNS)


def rising_to_end(spark: SparkSession, posts: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Run the job to the end of the input available now. The same ``out_dir`` resumes where the last run stopped."""
    state = RisingTags(spark, out_dir, k)
    writer = posts.writeStream.option("checkpointLocation", state.checkpoint).trigger(availableNow=True)
    run_available(writer.foreachBatch(state.write_batch).start())
    return state.result()


# Reference SQL (DuckDB), evaluated over the whole posts table.
RISING_HASHTAGS_STREAM_SQL = """
WITH once AS (SELECT DISTINCT ON (post_id) post_id, received_at, text FROM posts WHERE text IS NOT NULL),
tags AS (SELECT epoch_us(received_at) // 3600000000 AS hour, unnest(string_split(text, ' ')) AS tag FROM once),
counts AS (SELECT hour, tag, count(*) AS n FROM tags WHERE starts_with(tag, '#') GROUP BY hour, tag),
rises AS (
  SELECT c.hour, c.tag, c.n, coalesce(b.n, 0) AS n_before, c.n - coalesce(b.n, 0) AS rise
  FROM counts c LEFT JOIN counts b ON b.tag = c.tag AND b.hour = c.hour - 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rise DESC, n DESC, tag) AS rank FROM rises WHERE rise > 0)
SELECT make_timestamp(hour * 3600000000) AS hour_start, CAST(rank AS INTEGER) AS rank, tag, n, n_before, rise
FROM ranked WHERE rank <= 10
"""
