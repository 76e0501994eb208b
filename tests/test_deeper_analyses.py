"""Influence, suggestions, concentration, spells, keywords and tuning: reference SQL and answers worked out by hand."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from corvid.functions.scan import running
from corvid.operators import habits, influence, keywords, recommend, regression, spending, weather
from corvid.plans import graph as graph_jobs
from corvid.plans import streams
from corvid.session import run_dir
from corvid.sources.tables import POINTS, POSTS, PURCHASES, RATINGS
from corvid.streaming import bursts, rising
from tests.conftest import duck


def rows(df):
    return [tuple(r) for r in df.collect()]


def _links(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


# --- running aggregates --------------------------------------------------------


def test_running_values_equal_a_plain_loop(spark):
    values = [(i, None if i % 7 == 0 else (i * 37) % 101 - 50) for i in range(300)]
    df = spark.createDataFrame(values, "id int, v int").repartition(5, "v")
    kinds = {kind: (kind, F.col("v")) for kind in ("sum", "min", "max")}
    got = {r.id: (r["sum"], r["min"], r["max"], r.total) for r in running(df, [F.col("id")], kinds, total="sum").collect()}
    seen = []
    for i, v in values:
        seen += [] if v is None else [v]
        best = (sum(seen), min(seen), max(seen)) if seen else (None, None, None)
        assert got[i] == (*best, sum(v for _, v in values if v is not None))
    assert running(df.limit(0), [F.col("id")], kinds).collect() == []


# --- heroes ------------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence_is_within_its_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r.hero_id: (r.name, r.score) for r in duck(influence.HERO_INFLUENCE_SQL, data_dir).itertuples()}
    found = rows(graph_jobs.hero_influence(spark, data_dir))
    assert len(found) == len(exact)
    for hero, name, score in found:
        assert name == (exact[hero][0] if isinstance(exact[hero][0], str) else None)
        assert math.isclose(score, exact[hero][1], rel_tol=1e-3)


@pytest.mark.parametrize("most_listed", [1, 100_000])
def test_influence_of_small_graphs(spark, most_listed):
    def score(*lines):
        return dict(rows(influence.influence(_links(spark, lines), 1e-6, most_listed)))

    assert score("1 2", "2 1") == pytest.approx({1: 1, 2: 1}, rel=1e-6)
    # 3 lists 4 twice and 5 once; 6 stands alone, and nobody lists 3.
    third = 0.85 * 0.15 / 3
    assert score("3 4 4 5", "6") == pytest.approx({3: 0.15, 4: 0.15 + 2 * third, 5: 0.15 + third, 6: 0.15}, rel=1e-6)
    assert score("7 7") == pytest.approx({7: 1}, rel=1e-6)
    assert score("x y") == {}


@pytest.mark.parametrize("hot_partners", [2, 10_000])
def test_suggested_partners_of_a_small_graph(spark, hot_partners):
    # 1 and 2 share 3, 4 and 5; 3, 4 and 5 share 1 and 2, but 3 and 4 have met.
    links = _links(spark, ["1 3 4 5 1", "3 2 2", "2 4 5", "4 3", "9", "bad line"])
    found = set(rows(influence.suggested_partners(links, hot_partners=hot_partners)))
    assert found == {(1, 1, 2, 3), (2, 1, 1, 3), (3, 1, 5, 2), (4, 1, 5, 2), (5, 1, 3, 2), (5, 2, 4, 2)}
    assert {r[:3] for r in rows(influence.suggested_partners(links, k=1))} == {(1, 1, 2), (2, 1, 1), (3, 1, 5), (4, 1, 5), (5, 1, 3)}


def test_suggestions_without_shuffling_the_pairs(spark):
    # 1 and 2 are hubs, so that all others share them.
    lines = [f"{hub} " + " ".join(str(h) for h in range(3, 60) if h % 9 != hub) for hub in (1, 2)] + ["7 8 9 10", "30 8 9 1", "55 9 8"]
    links = _links(spark, lines)
    near = defaultdict(set)
    for first, *others in (map(int, line.split()) for line in lines):
        for other in others:
            near[first].add(other)
            near[other].add(first)
    expected = set()
    for h in near:
        common = sorted((-len(near[h] & near[c]), c) for c in near if c != h and c not in near[h] and near[h] & near[c])
        expected |= {(h, i + 1, c, -n) for i, (n, c) in enumerate(common[:2])}
    for block_links in (20, 10**6):
        found = influence.suggested_partners(links, k=2, hot_partners=7, block_links=block_links)
        assert set(rows(found)) == expected
        moved = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange " in x]
        assert moved and all("(cell#" in x or "(hero_id#" in x and x.count("#") == 1 for x in moved)


# --- spending, weather, book -------------------------------------------------------


def test_revenue_shares(spark):
    def shares(*sums):
        orders = spark.createDataFrame([(c, 1, a and Decimal(a)) for c, a in sums], PURCHASES)
        return [(r[0], r[1], float(r[3]), r[4]) for r in sorted(rows(spending.revenue_shares(orders)))]

    assert shares((7, "60"), (5, "10"), (6, "30"), (8, None)) == [(1, 7, 60, 0.6), (2, 6, 90, 0.9), (3, 5, 100, 1)]
    assert shares((1, "5"), (2, "-5")) == [(1, 1, 5, None), (2, 2, 0, None)]
    assert shares((2, "5"), (1, "5"), (3, "-2")) == [(1, 1, 5, 0.625), (2, 2, 10, 1.25), (3, 3, 8, 1)]


def test_heat_waves_cross_months_and_years(spark):
    hot = [20241230, 20241231, 20250101, 20250102, 20250228, 20250301, 20250302, 20240228, 20240301, 20240302]
    seen = [("S", d, "TMAX", 300 + d % 7) for d in hot] + [("S", 20250102, "TMAX", 399), ("S", 20250102, "TMAX", 10)]
    seen += [("S", 20250230, "TMAX", 400), ("S", 20250103, "TMAX", 299), ("S", 20250104, "TMIN", 400), ("S", 2025013, "TMAX", 400)]
    df = spark.createDataFrame(seen * 2, "station_id string, obs_date int, measure_type string, temperature int")
    assert sorted(rows(weather.heat_waves(df)))[0] == ("S", 20241230, 20250102, 4, 399)
    assert [r[1:4] for r in sorted(rows(weather.heat_waves(df)))] == [(20241230, 20250102, 4), (20250228, 20250302, 3)]


def test_keywords_follow_the_headings(spark):
    text = ["the sea", "CHAPTER 1", "The the whale, whale", "CHAPTER 2 ", "chapter 3", "CHAPTER 22", "the tea", "CHAPTER 4", "!!"]
    lines = spark.createDataFrame([(10 * i, t) for i, t in enumerate(text)], "line_id bigint, line string")
    found = {(r[0], r[3]): r for r in rows(keywords.section_keywords(lines.repartition(4)))}
    assert found[0, "sea"] == (0, 1, None, "sea", 1, round(math.log(3), 6))
    assert found[10, "whale"] == (10, 2, "CHAPTER 1", "whale", 2, round(2 * math.log(3), 6))
    assert found[10, "chapter"][1] == 1 and found[10, "the"][5] == 0
    assert found[50, "tea"][:3] == (50, 1, "CHAPTER 22") and not any(start == 70 for start, _ in found)


# --- recommendations -----------------------------------------------------------


def test_tuning_holds_out_the_latest_rows(spark):
    events = [(1, 5, 2, 100), (1, 6, 4, 300), (1, 7, 4, 300), (1, 8, None, 900), (2, 5, 3, 10)]
    held = {r[:2]: r[3] for r in rows(recommend.hold_out_latest(spark.createDataFrame(events, RATINGS)))}
    assert held == {(1, 5): False, (1, 6): True, (1, 7): True, (2, 5): True}


def test_tuning_compares_errors(spark, sf001):
    found = sorted(rows(recommend.tune(spark.read.parquet(f"{sf001}/ratings.parquet"))))
    assert [r[0] for r in found] == [0.01, 0.1, 0.3] and len({r[1:4] for r in found}) == 1
    assert all(r[4] < r[5] for r in found) and [r[6] for r in found].count(True) == 1
    assert min(found, key=lambda r: r[4])[6]
    # Every user has one row, so nothing is left to learn from.
    once = spark.createDataFrame([(u, 1, 3, 5) for u in range(4)], RATINGS)
    assert rows(recommend.tune(once, (0.1,))) == [(0.1, 0, 4, 0, None, None, False)]


# --- rising hashtags -----------------------------------------------------------


def test_rises_count_each_post_once_over_restarts(spark):
    start = datetime(2026, 3, 1, 12)

    def post(i, hour, text):  # made-up posts
        at = start + timedelta(hours=hour, seconds=i)
        return (i, at, at, "en", text)

    first = [post(1, 0, "#a #a #b"), post(2, 1, "#a"), post(3, 1, "no tag"), post(4, 1, "#c")]
    # Delivered again, and late posts of the first hour: #c doesn't rise in the second hour any more.
    second = [post(1, 0, "#a #a #b"), post(5, 0, "#c"), post(5, 0, "#c"), post(6, 3, "#b #a")]
    folder, out = run_dir(spark, "rising-input"), run_dir(spark, "rising-test")
    found = []
    for batch in (first, second, []):
        spark.createDataFrame(batch, POSTS).coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
        result = rows(streams.rising_hashtags_stream(spark, folder, out))
        found.append(sorted(((r[0] - start).seconds // 3600, *r[1:]) for r in result))
    assert found[0] == [(0, 1, "#a", 2, 0, 2), (0, 2, "#b", 1, 0, 1), (1, 1, "#c", 1, 0, 1)]
    late = [(0, 1, "#a", 2, 0, 2), (0, 2, "#b", 1, 0, 1), (0, 3, "#c", 1, 0, 1), (3, 1, "#a", 1, 0, 1), (3, 2, "#b", 1, 0, 1)]
    assert found[1] == found[2] == late


# --- bursts, retention, next items, regression tuning --------------------------------


def test_bursts_merge_over_restarts(spark):
    start = datetime(2026, 3, 1, 12)

    def post(i, seconds, text):  # made-up posts
        at = start + timedelta(seconds=seconds)
        return (i, at, at, "en", text)

    first = [post(1, 0, "#a #a"), post(2, 299, "#a"), post(3, 599, "#a"), post(4, 1100, "#a"), post(5, 0, None)]
    # A copy of the first post, and a late one that closes the gap between the second and the third burst.
    second = [post(1, 0, "#a #a"), post(6, 850, "#a #b")]
    folder, out, found = run_dir(spark, "bursts-input"), run_dir(spark, "bursts-test"), []
    for batch in (first, second, []):
        spark.createDataFrame(batch, POSTS).coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
        result = rows(streams.hashtag_bursts_stream(spark, folder, out))
        found.append(sorted((r[0], (r[1] - start).seconds, (r[2] - start).seconds, *r[3:]) for r in result))
    assert found[0] == [("#a", 0, 299, 3, 2), ("#a", 599, 599, 1, 1), ("#a", 1100, 1100, 1, 1)]
    assert found[1] == found[2] == [("#a", 0, 299, 3, 2), ("#a", 599, 1100, 3, 3), ("#b", 850, 850, 1, 1)]


def test_retention_counts_calendar_months(spark):
    day = 86_400
    events = [(1, 1, 5, 30 * day), (1, 2, None, 31 * day), (1, 2, None, 31 * day), (2, 1, 3, 5), (3, 1, 3, -1), (4, 1, 3, 2**60)]
    found = {(str(r[0]), *r[1:]) for r in rows(habits.retention(spark.createDataFrame(events, RATINGS)))}
    assert found == {("1970-01-01", 0, 2, 2, 1.0), ("1970-01-01", 1, 2, 1, 0.5), ("1969-12-01", 0, 1, 1, 1.0)}


def test_next_items_follow_the_first_time(spark):
    events = [(1, 5, 3, 10), (1, 7, 3, 20), (1, 5, 3, 30), (1, 9, None, 40), (2, 7, 3, 1), (2, 5, 3, 1), (2, 8, 3, 2), (3, 5, 1, 1)]
    found = sorted(rows(habits.next_items(spark.createDataFrame(events, RATINGS))))
    assert found == [(5, 1, 7, 2, 1.0), (7, 1, 8, 1, 0.5), (7, 2, 9, 1, 0.5)]


def test_regression_tuning_of_a_noiseless_line(spark):
    points = [(i, 3.0 - 2 * i, float(i)) for i in range(20)] + [(20, math.nan, 1.0), (21, 1.0, math.inf), (22, None, 1.0)]
    found = sorted(rows(regression.tune(spark.createDataFrame(points, POINTS))))
    assert [r[1] for r in found] == [20] * 5 and [r[4] for r in found] == [True, False, False, False, False]
    assert found[0][2] == pytest.approx(0, abs=1e-9) and found[0][3] > 10
    none = rows(regression.tune(spark.createDataFrame([(1, None, 1.0)], POINTS), (0.1,)))
    assert none == [(0.1, 0, None, None, False)]
