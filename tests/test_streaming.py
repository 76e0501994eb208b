"""Stream jobs against reference SQL over the whole table, and across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from corvid.sources.tables import POSTS
from corvid.plans import streams
from corvid.streaming import hashtags as hs
from tests.conftest import assert_matches_sql, assert_same_rows, duck

CASES = {
    "posts_stream_ingest": (streams.posts_stream_ingest, hs.POSTS_STREAM_INGEST_SQL),
    "stream_hashtags": (streams.stream_hashtags, hs.STREAM_HASHTAGS_SQL),
    "stream_hashtag_running_totals": (streams.stream_hashtag_running_totals, hs.STREAM_HASHTAG_RUNNING_TOTALS_SQL),
    "stream_hashtag_windows": (streams.stream_hashtag_windows, hs.STREAM_HASHTAG_WINDOWS_SQL),
    "trending_hashtags_stream": (streams.trending_hashtags_stream, hs.TRENDING_HASHTAGS_STREAM_SQL),
    "hashtag_counts_event_time": (streams.hashtag_counts_event_time, hs.HASHTAG_COUNTS_EVENT_TIME_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_tag_rules(spark):
    # Made-up post text exercising case, punctuation, bare and embedded marks.
    posts = spark.createDataFrame(
        [(1, "#a #A #a, x#a # #a"), (2, None), (3, "#b\n#c  #d")], "post_id bigint, text string"
    ).withColumn("received_at", F.current_timestamp())
    got = sorted(r.tag for r in hs.occurrences(posts).collect())
    assert got == sorted(["#a", "#a", "#A", "#a,", "#", "#b\n#c", "#d"])


def test_one_tag_gives_one_count_in_each_of_300_windows(spark):
    posts = spark.createDataFrame([(1, "#x")], "post_id bigint, text string").withColumn(
        "received_at", F.to_timestamp(F.lit("2026-03-01 00:00:10.5"))
    )
    counts = hs.window_counts(hs.occurrences(posts)).collect()
    assert len(counts) == 300 and all(r.n == 1 for r in counts)
    starts = sorted(r.window_start for r in counts)
    assert str(starts[0]) == "2026-02-28 23:55:11" and str(starts[-1]) == "2026-03-01 00:00:10"


@pytest.mark.parametrize("slide_s", [1, 60, 300])
def test_windows_of_several_batches_equal_those_counted_at_once(spark, slide_s):
    # Made-up arrivals around two full hours, with repeats of one second, pauses and rows without a time.
    seconds = [3590, 3590, 3600, 3601, 3899, 3900, 5000, 7199, 7199, 7200, None]
    rows = [(i, s, tag) for i, s in enumerate(seconds * 2) for tag in ("#a", "#b")[: 1 + i % 2]]
    tags = spark.createDataFrame(rows, "post_id bigint, s bigint, tag string")
    tags = tags.select("post_id", F.timestamp_seconds("s").alias("received_at"), "tag")
    state = hs.PaneWindows(spark, tempfile.mkdtemp(prefix="batches-out-"), 300, slide_s, None)
    for batch_id in (0, 1, 2, 2):  # the last one is replayed
        state.write_batch(tags.filter(F.col("post_id") % 3 == batch_id).select("received_at", "tag"), batch_id)
    expected = hs.with_window_end(hs.window_counts(tags, 300, slide_s), 300)
    assert sorted(map(tuple, state.result().collect())) == sorted(map(tuple, expected.collect()))


def test_windows_are_counted_where_they_are_made(spark):
    state = hs.PaneWindows(spark, "unused", 300, 1, None)
    panes = spark.createDataFrame([(10, "#a", 2, 0)], "sec bigint, tag string, c bigint, slot bigint")
    counts = state._count(panes)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1  # of panes, not of windows
    assert {r.n for r in counts.collect()} == {2}


def test_approx_distinct_per_hour_within_bound(spark, sf001):
    got = {r.hour_start: r.approx_tags for r in streams.approx_distinct_tags_per_hour(spark, sf001).collect()}
    exact = duck(
        "SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS h, count(DISTINCT tag) AS n FROM ("
        "SELECT received_at, unnest(string_split(text, ' ')) AS tag FROM posts WHERE text IS NOT NULL) "
        "WHERE starts_with(tag, '#') GROUP BY 1",
        sf001,
    )
    assert len(got) == len(exact)
    for h, n in zip(exact.h, exact.n):
        key = h.tz_convert("UTC").tz_localize(None).to_pydatetime()
        assert abs(got[key] - n) <= 0.05 * n and got[key] >= 1


def _split_posts(spark, data_dir, parts):
    """Copy the posts table into ``parts`` files in arrival order, in a fresh folder."""
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="posts-parts-")
    posts = pq.read_table(f"{data_dir}/posts.parquet")
    size = (posts.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(posts.slice(i * size, size), path, coerce_timestamps="us")
        paths.append(path)
    return folder, paths


def _stage(paths, upto, folder):
    staged = os.path.join(folder, "incoming")
    os.makedirs(staged, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(staged, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
    return staged


@pytest.mark.parametrize("rank_k", [None, 10])
def test_windows_survive_stop_and_restart(spark, sf0001, rank_k):
    folder, paths = _split_posts(spark, sf0001, 4)
    out = tempfile.mkdtemp(prefix="windows-out-")
    staged = _stage(paths, 2, folder)
    hs.windows_to_end(spark, hs.read_posts(spark, staged, max_files_per_trigger=1), out, rank_k=rank_k).count()
    staged = _stage(paths, 4, folder)
    final = hs.windows_to_end(spark, hs.read_posts(spark, staged, max_files_per_trigger=1), out, rank_k=rank_k)
    sql = hs.TRENDING_HASHTAGS_STREAM_SQL if rank_k else hs.STREAM_HASHTAG_WINDOWS_SQL
    assert_matches_sql(final, sql, sf0001)


def test_ingest_resumes_without_loss_or_repeats(spark, sf0001):
    folder, paths = _split_posts(spark, sf0001, 3)
    out = tempfile.mkdtemp(prefix="ingest-out-")
    for upto in (1, 3, 3):
        staged = _stage(paths, upto, folder)
        hs.run_available(hs.ingest(hs.read_posts(spark, staged), f"{out}/posts", f"{out}/checkpoint"))
    table = spark.read.schema(POSTS).parquet(f"{out}/posts")
    assert_same_rows(table, duck(hs.POSTS_STREAM_INGEST_SQL, sf0001))


def test_event_time_and_totals_across_restart(spark, sf0001):
    folder, paths = _split_posts(spark, sf0001, 3)
    out_e, out_t = tempfile.mkdtemp(prefix="event-out-"), tempfile.mkdtemp(prefix="totals-out-")
    for upto in (2, 3):
        staged = _stage(paths, upto, folder)
        events = hs.event_time_to_end(spark, hs.read_posts(spark, staged), out_e)
        totals = hs.totals_to_end(spark, hs.read_posts(spark, staged), out_t)
    assert_matches_sql(events, hs.HASHTAG_COUNTS_EVENT_TIME_SQL, sf0001)
    assert_matches_sql(totals, hs.STREAM_HASHTAG_RUNNING_TOTALS_SQL, sf0001)


def test_continuous_trigger_closes_windows_as_posts_arrive(spark, sf0001):
    folder, paths = _split_posts(spark, sf0001, 2)
    out = tempfile.mkdtemp(prefix="live-out-")
    staged = _stage(paths, 2, folder)
    query, state = hs.start_windows(spark, hs.read_posts(spark, staged), out, rank_k=10, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(state.result(), hs.TRENDING_HASHTAGS_STREAM_SQL, sf0001)


def test_posts_stream_from_json_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="posts-json-")
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    posts = spark.read.schema(POSTS).parquet(f"{sf0001}/posts.parquet")
    posts.write.option("timestampFormat", micros).json(f"{folder}/in")
    out = tempfile.mkdtemp(prefix="posts-json-out-")
    stream = hs.read_posts(spark, f"{folder}/in", glob="*.json", fmt="json", timestampFormat=micros)
    hs.run_available(hs.ingest(stream, f"{out}/posts", f"{out}/checkpoint"))
    assert_same_rows(spark.read.schema(POSTS).parquet(f"{out}/posts"), duck(hs.POSTS_STREAM_INGEST_SQL, sf0001))
