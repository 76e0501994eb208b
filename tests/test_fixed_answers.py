"""Small made-up tables with answers worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from corvid.operators import graph, people, ratings, recommend, regression, spending, weather
from corvid.plans import people as people_jobs
from corvid.plans import ratings as rating_jobs
from corvid.plans import streams
from corvid.session import run_dir
from corvid.sources.tables import PEOPLE, POSTS, RATINGS, TITLES

MEMBERS = [(1, "Ann", 20, 1), (2, "Bo", 20, 2), (3, None, 21, 5), (4, "Cy", None, 7), (5, "Di", 13, None), (6, "Ann", 19, 3)]


@pytest.fixture
def members(spark):
    return spark.createDataFrame(MEMBERS, PEOPLE)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_people_queries(members):
    assert {r.name for r in people.names(members).collect()} == {"Ann", "Bo", None, "Cy", "Di"}
    assert {r.person_id for r in people.younger_than(members, 21).collect()} == {1, 2, 5, 6}
    shifted = {tuple(r)[1:] for r in people.shift_age(members, 10).collect()}
    assert shifted >= {("Ann", 30), ("Bo", 30), ("Cy", None)}
    assert (20, 3, 2, 1) in [tuple(r) for r in people.friends_by_age(members).collect()]
    assert (20, 2) in [tuple(r) for r in people.count_by_age(members).collect()]


def test_spending_is_exact_and_keeps_null_totals_apart(spark):
    sums = [(1, "0.10"), (1, "0.20"), (1, "16777216.00"), (2, None), (3, "5.00"), (4, "5.00")]
    orders = spark.createDataFrame(
        [(c, 1, Decimal(a) if a else None) for c, a in sums], "customer_id bigint, product_id bigint, amount decimal(12,2)"
    )
    totals = {r[0]: r[1] for r in spending.total_spent(orders).collect()}
    assert totals[1] == Decimal("16777216.30") and totals[3] == totals[4] == Decimal("5.00")
    assert totals.get(2) is None


def test_weather_labels_and_consensus(spark):
    seen = [("S", 20250101, "TMIN", -55), ("S", 20250102, "TMIN", None), ("S", 20250102, "TMIN", 10)]
    seen += [("T", 20250101, "TMAX", t) for t in (10, 10, 12, 50)] + [("T", 20250102, "TMAX", None)]
    df = spark.createDataFrame(seen, "station_id string, obs_date int, measure_type string, temperature int")
    coldest = weather.extreme_temperature(df, "TMIN", "F").first()
    assert 22.10 in tuple(coldest) and any("22.10 F" in str(v) for v in coldest)
    assert ("T", 20250101, "TMAX", 11.0, 40, 4) in rows(weather.daily_consensus(df))
    assert len(rows(weather.daily_consensus(df))) == 3


def test_popularity_ties_and_versions(spark):
    events = [(1, 7, 4, 10), (2, 7, 5, 10), (1, 3, 1, 10), (2, 3, None, 10), (1, 9, 2, 10), (1, 9, 2, 10), (1, 9, 3, 11)]
    df = spark.createDataFrame(events, RATINGS)
    assert [(r.item_id, r.n) for r in ratings.top_items(df, 2).orderBy("rank").collect()] == [(9, 3), (3, 2)]
    newest = {(r.user_id, r.item_id): (r.rating, r.n_versions) for r in ratings.latest_ratings(df).collect()}
    assert newest[1, 9] == (3, 2) and newest[2, 7] == (5, 1)


def test_flat_line_for_equal_labels(spark):
    points = spark.createDataFrame([(2, 5.0, 1.0), (4, 5.0, 2.0)], "point_id bigint, label double, x double")
    assert tuple(regression.fit(points).first()) == (0.0, 5.0, 2)


def test_very_long_hero_line(spark):
    links = spark.createDataFrame([(1, " ".join(map(str, range(100_000)))), (2, "5 x"), (3, " \t"), (4, "7")], "line_id bigint, line string")
    assert {tuple(r) for r in graph.degrees(links).collect()} == {(0, 99_999), (7, 0)}
    assert graph.edges(links).count() == 99_999
    assert {r.line_id for r in graph.malformed_lines(links).collect()} == {2, 3}


def test_ingest_of_empty_tables(spark):
    folder = run_dir(spark, "empty")
    spark.createDataFrame([], PEOPLE).write.parquet(f"{folder}/people.parquet")
    spark.createDataFrame([], RATINGS).write.parquet(f"{folder}/ratings.parquet")
    assert people_jobs.ingest_people(spark, folder).collect() == []
    assert rating_jobs.ingest_ratings(spark, folder).collect() == []


def test_recommendations_for_chosen_users(spark):
    events = [(u, i, 1 + (u * i) % 5, 0) for u in range(1, 9) for i in range(1, 13) if (u + i) % 3]
    model = recommend.fit_als(spark.createDataFrame(events, RATINGS))
    titles = spark.createDataFrame([(1, "One", None)], TITLES)
    chosen = spark.createDataFrame([(3,), (3,), (99,)], "user_id bigint")
    everyone = recommend.recommend(model, titles, 4)
    assert rows(recommend.recommend(model, titles, 4, chosen)) == rows(everyone.where("user_id = 3")) != []


def test_streams_give_the_same_for_any_order_and_batching(spark):
    start = datetime(2026, 3, 1, 12)
    # Made-up posts: the first has no tag, and later ones arrive long before earlier ones.
    posts = [(1, start, start, "en", "no tag")]
    posts += [(i, start + timedelta(seconds=97 * ((i * 37) % 50)), start + timedelta(seconds=90 * (i % 40)), "en", f"#t{i % 4} #x") for i in range(2, 52)]
    df = spark.createDataFrame(posts, POSTS)
    one, many = run_dir(spark, "one"), run_dir(spark, "many")
    df.coalesce(1).write.parquet(f"{one}/posts.parquet")
    jobs = ("stream_hashtag_windows", "trending_hashtags_stream", "hashtag_counts_event_time", "approx_distinct_tags_per_hour")
    out = {job: run_dir(spark, job) for job in jobs}
    for low, high in ((1, 1), (2, 20), (21, 51)):  # each run is a stop and a restart with new files
        df.where(F.col("post_id").between(low, high)).coalesce(1).write.mode("append").parquet(f"{many}/posts.parquet")
        found = {job: getattr(streams, job)(spark, many, out[job]) for job in jobs}
    for job in jobs:
        assert rows(found[job]) == rows(getattr(streams, job)(spark, one)) != [], job
