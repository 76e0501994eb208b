"""Hashtags of the post stream: ingest, occurrences, windows, trends, totals.

The post table is replayed as an unbounded Parquet stream; every job keeps
its progress and state in a checkpoint under the shared folder, so a stopped
job resumes where it left off, with no row lost or written twice.

Posts may come in any order and in any batches. No batch closes a window: each one
writes its own partial counts under its batch id, a replay replaces them, and results
merge the partials of all batches. A late post just corrects the windows it belongs to.

* Sliding windows (:class:`PaneWindows`) keep one-second panes per tag, stored by
  hour, and rewrite only the hours that a batch touches.
* Per-minute counts and hourly distinct tags merge partial counts and sketches on reading.

Window starts are generated as ``explode(sequence(...))`` rather than
``window(..., slide)``: the same rows, without one 300-way projection per
occurrence that defeats code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.functions.tokens import hashtags
from corvid.session import expansion_partitions
from corvid.sources.tables import POSTS
from corvid.streaming.store import epoch_seconds, read_if_any, replace_slots, slot_of, span

WINDOW_SECONDS = 300
SLIDE_SECONDS = 1
SLOT_SECONDS = 3600
TOP_K = 10


# --- sources -----------------------------------------------------------------


def read_posts(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Posts under ``folder`` as an unbounded stream with the declared schema.

    New files dropped into the folder are picked up by later micro-batches.
    ``fmt`` is any Spark file format (``parquet``, ``json``, ``csv``, ...)
    and ``options`` are passed to its reader.
    """
    reader = spark.readStream.format(fmt).schema(POSTS).option("pathGlobFilter", glob).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


# --- transformations (the same for batch and stream) ------------------------------


def occurrences(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``(post_id, received_at, tag)``."""
    return posts.select("post_id", "received_at", F.explode(hashtags("text")).alias("tag"))


def _aligned(ts: Column, step: int) -> Column:
    secs = epoch_seconds(ts)
    return secs - F.pmod(secs, F.lit(step))


def sliding_window_starts(ts: Column, window_s: int, slide_s: int) -> Column:
    """Starts (epoch seconds) of every ``[s, s + window_s)`` window, ``s`` a multiple of ``slide_s``, holding ``ts``."""
    if window_s % slide_s:
        raise ValueError("the window length must be a multiple of the slide")
    last = _aligned(ts, slide_s)
    first = last - F.lit(window_s - slide_s)
    return F.sequence(first, last, F.lit(slide_s).cast("bigint"))


def windowed_occurrences(tags: DataFrame, window_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Each occurrence once per sliding window of arrival time that holds it.

    Occurrences are spread by post over the session's shuffle partitions
    first, so the expansion runs in parallel however few files the input has.
    """
    tags = tags.repartition(expansion_partitions(tags.sparkSession), "post_id")
    starts = tags.select(F.explode(sliding_window_starts(F.col("received_at"), window_s, slide_s)).alias("s"), "tag")
    return starts.select(F.timestamp_seconds("s").alias("window_start"), "tag")


def window_counts(
    tags: DataFrame, window_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS
) -> DataFrame:
    """Occurrences per (sliding window, tag) by arrival time."""
    rows = windowed_occurrences(tags, window_s, slide_s)
    return rows.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("n"))


def with_window_end(counts: DataFrame, window_s: int) -> DataFrame:
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(window_s))
    return counts.select("window_start", end.alias("window_end"), "tag", "n")


def rank_windows(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent tags of each window, ranked by count then tag."""
    order = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "tag", "n")


def event_time_counts(posts: DataFrame, window_s: int = 60, max_delay_s: int = 3600) -> DataFrame:
    """Occurrences per (tumbling window of authoring time, tag).

    A post counts only when it arrives at most ``max_delay_s`` after it was
    written; that rule depends on the row alone.
    """
    on_time = posts.filter(
        (F.unix_micros("received_at") - F.unix_micros("created_at")) <= F.lit(max_delay_s * 1_000_000)
    )
    rows = on_time.select(
        F.timestamp_seconds(_aligned(F.col("created_at"), window_s)).alias("window_start"),
        F.explode(hashtags("text")).alias("tag"),
    )
    return rows.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("n"))


def hourly_tag_sketches(tags: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """A mergeable DataSketches HLL sketch of the tags of each hour of arrival."""
    rows = tags.select(F.timestamp_seconds(_aligned(F.col("received_at"), 3600)).alias("hour_start"), "tag")
    return rows.groupBy("hour_start").agg(F.hll_sketch_agg("tag", lg_config_k).alias("sketch"))


def running_totals(tags: DataFrame) -> DataFrame:
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


# --- running a stream to the end of its input ----------------------------------


def _batch_writer(path: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` sink that rewrites ``path/batch_id=N`` whole, so a replayed batch is idempotent."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def _start(df: DataFrame, mode: str, sink, checkpoint: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.foreachBatch(sink).start()


def open_counts(spark: SparkSession, checkpoint: str, key_fields: list[str]) -> DataFrame | None:
    """Groups still held in a count aggregation's state: the windows not yet closed."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as exc:
        if exc.getCondition() == "STDS_COMMITTED_BATCH_UNAVAILABLE":  # no batch has finished yet
            return None
        raise
    counted = state.schema["value"].dataType.fieldNames()[0]
    return state.select(*[F.col(f"key.{f}").alias(f) for f in key_fields], F.col("value").getField(counted).alias("n"))


# --- whole stream jobs ----------------------------------------------------------


def ingest(posts: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append the stream unchanged to a Parquet table; the file sink commits each batch once."""
    writer = posts.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.outputMode("append").start(table)


def _pane_rows(batch: DataFrame) -> DataFrame:
    """Occurrences of one micro-batch folded into one-second panes ``(sec, tag, c)``."""
    secs = epoch_seconds(F.col("received_at"))
    return batch.groupBy(secs.alias("sec"), "tag").agg(F.count(F.lit(1)).alias("c"))


class PaneWindows:
    """Sliding-window counts, kept up to date from one-second panes.

    Each micro-batch folds its occurrences into ``(second, tag)`` panes, stored by time slot and batch id in the
    job's checkpoint folder. The slots of the output table with windows that these can change are counted anew and
    replaced. The result is the same for any order and batching of posts, and replaying a batch changes nothing.

    A slot lasts ``slot_s`` seconds, an hour unless windows are longer. Shorter slots make each batch of a busy
    stream rewrite less, at the price of more files.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, window_s: int, slide_s: int, rank_k: int | None, slot_s: int = SLOT_SECONDS
    ):
        self.spark, self.window_s, self.slide_s, self.rank_k = spark, window_s, slide_s, rank_k
        self.slot_s = max(slot_s, window_s)
        self.checkpoint = f"{out_dir}/checkpoint"
        self.panes = f"{self.checkpoint}/panes"
        self.windows = f"{out_dir}/windows"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        own = _pane_rows(batch).withColumn("slot", slot_of(F.col("sec"), self.slot_s))
        replace_slots(own, self.panes, batch_id)
        panes = read_if_any(self.spark, self.panes)
        if panes is None:  # no tag so far
            return
        own = panes.filter(F.col("batch_id") == batch_id)
        touched = span(own)
        if touched is None:
            return
        # A pane is in windows that start in its own slot and, near the slot's start, in the one before.
        starts_in = F.array_distinct(
            F.array(slot_of(F.col("sec") - self.window_s + 1, self.slot_s), slot_of(F.col("sec"), self.slot_s))
        )
        changed = own.select(F.explode(starts_in).alias("slot")).distinct()
        near = panes.filter(F.col("slot").between(touched[0] - 1, touched[1] + 1) & (F.col("batch_id") <= batch_id))
        needed = near.select("sec", "tag", "c", F.explode(starts_in).alias("slot")).join(changed, "slot", "left_semi")
        counts = self._count(needed)
        shaped = rank_windows(counts, self.rank_k) if self.rank_k else counts
        slot = slot_of(epoch_seconds(F.col("window_start")), self.slot_s)
        replace_slots(shaped.withColumn("slot", slot), self.windows)

    def _count(self, panes: DataFrame) -> DataFrame:
        """Counts of every window that holds one of the panes and starts in the slot beside it.

        A tag's count goes up at the first window that holds a pane and down after the last one. All panes of a tag
        and slot meet in one task, which adds these changes up in order and makes each window once, with its final count.
        """
        spread = panes.repartition(expansion_partitions(self.spark), "slot", "tag")
        starts = sliding_window_starts(F.timestamp_seconds("sec"), self.window_s, self.slide_s)
        up = F.struct(F.get(starts, F.lit(0)).alias("s"), F.col("c").alias("change"))
        down = F.struct((F.element_at(starts, -1) + self.slide_s).alias("s"), (-F.col("c")).alias("change"))
        changes = spread.select("slot", "tag", F.inline(F.array(up, down)))
        in_order = Window.partitionBy("slot", "tag").orderBy("s")
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        runs = changes.select(
            "slot", "tag", "s", F.lead("s").over(in_order).alias("until"), F.sum("change").over(so_far).alias("n")
        )
        # Of several changes at one start, only the last has them all in its sum.
        runs = runs.filter((F.col("until") > F.col("s")) & (F.col("n") > 0))
        same = F.sequence("s", F.col("until") - self.slide_s, F.lit(self.slide_s).cast("bigint"))
        counts = runs.select(F.explode(same).alias("s"), "tag", "n", "slot")
        counts = counts.filter(F.col("slot") == slot_of(F.col("s"), self.slot_s))
        return with_window_end(counts.select(F.timestamp_seconds("s").alias("window_start"), "tag", "n"), self.window_s)

    def result(self) -> DataFrame:
        """All windows of the input so far."""
        found = read_if_any(self.spark, self.windows)
        if found is not None:
            return found.drop("slot")
        rank = "rank int, " if self.rank_k else ""
        schema = f"window_start timestamp, window_end timestamp, {rank}tag string, n bigint"
        return self.spark.createDataFrame([], schema)


def start_windows(
    spark: SparkSession,
    posts: DataFrame,
    out_dir: str,
    window_s: int = WINDOW_SECONDS,
    slide_s: int = SLIDE_SECONDS,
    rank_k: int | None = None,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, PaneWindows]:
    """Start the sliding-window count (or, with ``rank_k``, the trending top-k) and return at once.

    With ``processing_time`` (for example ``"1 second"``) the query keeps
    running and updates windows as posts arrive; without it the query drains
    the input available now and stops. The windows are in ``out_dir/windows``
    and in ``PaneWindows.result()``. Restarting with the same ``out_dir``
    resumes from the checkpoint.
    """
    if window_s % slide_s:
        raise ValueError("the window length must be a multiple of the slide")
    state = PaneWindows(spark, out_dir, window_s, slide_s, rank_k)
    tags = occurrences(posts).select("received_at", "tag")
    writer = tags.writeStream.option("checkpointLocation", state.checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.foreachBatch(state.write_batch).start(), state


def windows_to_end(
    spark: SparkSession,
    posts: DataFrame,
    out_dir: str,
    window_s: int = WINDOW_SECONDS,
    slide_s: int = SLIDE_SECONDS,
    rank_k: int | None = None,
) -> DataFrame:
    """Run the sliding-window count (or the trending top-k) to the end of the input available now."""
    query, state = start_windows(spark, posts, out_dir, window_s, slide_s, rank_k)
    run_available(query)
    return state.result()


def _partials_to_end(posts: DataFrame, shape: Callable[[DataFrame], DataFrame], out_dir: str) -> DataFrame | None:
    """Write ``shape`` of every micro-batch under its batch id, and return all of them, or None without a batch."""
    run_available(_start(posts, "append", _batch_writer(f"{out_dir}/partials", shape), f"{out_dir}/checkpoint"))
    partials = read_if_any(posts.sparkSession, f"{out_dir}/partials")
    return None if partials is None else partials.drop("batch_id")


def event_time_to_end(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Per-minute counts by authoring time, summed over the batches in which the posts came."""
    partials = _partials_to_end(posts, event_time_counts, out_dir)
    if partials is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, tag string, n bigint")
    return with_window_end(partials.groupBy("window_start", "tag").agg(F.sum("n").alias("n")), 60)


def totals_to_end(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Running totals per tag; each batch's changes are logged and the final state is read back."""
    totals = running_totals(occurrences(posts))
    run_available(_start(totals, "update", _batch_writer(f"{out_dir}/changes"), f"{out_dir}/checkpoint"))
    final = open_counts(spark, f"{out_dir}/checkpoint", ["tag"])
    return final if final is not None else spark.createDataFrame([], "tag string, n bigint")


def hourly_to_end(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Distinct-tag estimates per hour, from the merged sketches of all batches."""
    partials = _partials_to_end(posts, lambda batch: hourly_tag_sketches(occurrences(batch)), out_dir)
    if partials is None:
        return spark.createDataFrame([], "hour_start timestamp, approx_tags bigint")
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return partials.groupBy("hour_start").agg(merged.alias("approx_tags"))


# Reference SQL (DuckDB) for the stream jobs, evaluated over the whole posts table.
_TAGS = """
tags AS (
  SELECT post_id, received_at, created_at, tag
  FROM (SELECT post_id, received_at, created_at, unnest(string_split(text, ' ')) AS tag
        FROM posts WHERE text IS NOT NULL)
  WHERE starts_with(tag, '#'))
"""

POSTS_STREAM_INGEST_SQL = """
SELECT post_id, received_at AT TIME ZONE 'UTC' AS received_at, created_at AT TIME ZONE 'UTC' AS created_at,
       lang, text
FROM posts
"""

STREAM_HASHTAGS_SQL = f"WITH {_TAGS} SELECT post_id, received_at AT TIME ZONE 'UTC' AS received_at, tag FROM tags"

STREAM_HASHTAG_RUNNING_TOTALS_SQL = f"WITH {_TAGS} SELECT tag, count(*) AS n FROM tags GROUP BY tag"

_WINDOWS = f"""
{_TAGS},
secs AS (SELECT tag, CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS s FROM tags),
windows AS (
  SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
         tag, count(*) AS n
  FROM (SELECT tag, unnest(range(s - 299, s + 1)) AS ws FROM secs)
  GROUP BY ws, tag)
"""

STREAM_HASHTAG_WINDOWS_SQL = f"WITH {_WINDOWS} SELECT window_start, window_end, tag, n FROM windows"

TRENDING_HASHTAGS_STREAM_SQL = f"""
WITH {_WINDOWS}
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, tag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank FROM windows)
WHERE rank <= 10
"""

HASHTAG_COUNTS_EVENT_TIME_SQL = f"""
WITH {_TAGS}
SELECT make_timestamp(m * 1000000) AS window_start, make_timestamp((m + 60) * 1000000) AS window_end,
       tag, count(*) AS n
FROM (SELECT tag, CAST(floor(epoch_us(created_at) / 60000000) AS BIGINT) * 60 AS m FROM tags
      WHERE epoch_us(received_at) - epoch_us(created_at) <= 3600000000)
GROUP BY m, tag
"""
