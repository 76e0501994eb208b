"""Jobs beyond the original programs: re-rating cleanup, release years, precipitation, mutual links."""

from __future__ import annotations

import pytest

from corvid.operators import graph, ratings, weather
from corvid.plans import graph as graph_jobs
from corvid.plans import ratings as rating_jobs
from corvid.plans import weather as weather_jobs
from tests.conftest import assert_matches_sql

CASES = {
    "latest_ratings": (rating_jobs.latest_ratings, ratings.LATEST_RATINGS_SQL),
    "title_release_years": (rating_jobs.title_release_years, ratings.TITLE_RELEASE_YEARS_SQL),
    "station_precipitation_totals": (weather_jobs.station_precipitation_totals, weather.STATION_PRECIPITATION_TOTALS_SQL),
    "hero_mutual_links": (graph_jobs.hero_mutual_links, graph.HERO_MUTUAL_LINKS_SQL),
    "item_rating_trend": (rating_jobs.item_rating_trend, ratings.ITEM_RATING_TREND_SQL),
    "flagged_weather_readings": (weather_jobs.flagged_weather_readings, weather.FLAGGED_WEATHER_READINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_latest_version_wins(spark):
    rows = [(1, 5, 2, 100), (1, 5, 4, 300), (1, 5, 4, 300), (1, 6, None, 50), (2, 5, 3, 10)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int, rated_at bigint")
    got = sorted(tuple(r) for r in ratings.latest_ratings(df).collect())
    assert got == [(1, 5, 4, 300, 2), (2, 5, 3, 10, 1)]


def test_release_year_parsing(spark):
    titles = spark.createDataFrame(
        [(1, "A (1995)", "01-Jan-1995"), (2, "B", None), (3, "C", "1995"), (4, "D", "13-Feb-2001")],
        "item_id bigint, title string, release_date string",
    )
    years = [r.y for r in titles.select(ratings.release_year(titles).alias("y")).orderBy("item_id").collect()]
    assert years == [1995, None, None, 2001]


def test_daily_maximum_counts_once(spark):
    rows = [
        ("S", 20250101, "PRCP", 5),
        ("S", 20250101, "PRCP", 5),
        ("S", 20250101, "PRCP", 7),
        ("S", 20250102, "PRCP", 0),
        ("S", 20250102, "SNOW", 30),
        ("S", 20250201, "TMAX", 99),
    ]
    df = spark.createDataFrame(rows, "station_id string, obs_date int, measure_type string, temperature int")
    got = [tuple(r) for r in weather.precipitation_totals(df).collect()]
    assert got == [("S", 202501, 7, 30, 1)]


def test_mutual_links_need_both_directions(spark):
    links = spark.createDataFrame(
        list(enumerate(["1 2 3", "2 1", "2 1", "3 4", "4 3 3"])), "line_id bigint, line string"
    )
    got = sorted(tuple(r) for r in graph.mutual_links(links).collect())
    assert got == [(1, 2, 1, 2), (3, 4, 1, 2)]


def test_month_of_rating_is_utc(spark):
    df = spark.createDataFrame([(1, 1, 4, 1735689599), (1, 1, 2, 1735689600)], "user_id bigint, item_id bigint, rating int, rated_at bigint")
    got = sorted((r.month, r.n) for r in ratings.rating_trend(df).collect())
    assert got == [(202412, 1), (202501, 1)]
