"""Tables that streams keep by time slot, so that a batch reads and rewrites only the slots it touches.

Time is cut into slots of equal length, numbered from 1970. A batch writes what it brings under its own id, so a
replayed batch replaces its earlier attempt. Results that earlier batches wrote for the same slots are replaced whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import cut_lineage


def epoch_seconds(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def slot_of(seconds: Column, slot_s: int) -> Column:
    return F.floor(seconds / F.lit(slot_s)).cast("bigint")


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written to it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def replace_slots(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write ``rows``, replacing just the slots (and within them the batch) that they belong to."""
    parts = ["slot"]
    if batch_id is not None:
        rows, parts = rows.withColumn("batch_id", F.lit(batch_id)), ["slot", "batch_id"]
    writer = rows.hint("rebalance", "slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(path)


def span(slots: DataFrame) -> tuple[int, int] | None:
    """The first and last of ``slots``: two numbers to prune folders by, however many slots lie between."""
    first, last = slots.select(F.min("slot"), F.max("slot")).first()
    return None if first is None else (first, last)


def unseen(posts: DataFrame, path: str, batch_id: int) -> DataFrame | None:
    """The posts of a batch, each once, that no earlier batch brought; None if there are none.

    ``path`` has the ids of earlier posts by slot and batch. Copies of a post arrive with the same times, so they
    are looked for only in the slots that the batch touches. What is found is checkpointed, as it is used more than once.
    """
    posts = posts.dropDuplicates(["post_id"])
    seen, touched = read_if_any(posts.sparkSession, path), span(posts)
    if touched is None:
        return None
    if seen is not None:
        earlier = seen.filter(F.col("slot").between(*touched) & (F.col("batch_id") < batch_id))
        posts = posts.join(earlier.select("post_id"), "post_id", "left_anti")
    posts = cut_lineage(posts)
    return None if posts.isEmpty() else posts
