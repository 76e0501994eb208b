"""Batch queries against their DuckDB reference SQL, on sample and odd tables."""

from __future__ import annotations

import pytest

from corvid.operators import people, ratings, spending, weather, words
from corvid.plans import people as people_jobs
from corvid.plans import ratings as rating_jobs
from corvid.plans import spending as spending_jobs
from corvid.plans import weather as weather_jobs
from corvid.plans import words as word_jobs
from tests.conftest import assert_matches_sql

# (job, reference SQL, whether the order of rows is part of the result)
CASES = {
    "people_names": (people_jobs.people_names, people.PEOPLE_NAMES_SQL, False),
    "people_younger_than": (people_jobs.people_younger_than, people.PEOPLE_YOUNGER_THAN_SQL, False),
    "people_age_shifted": (people_jobs.people_age_shifted, people.PEOPLE_AGE_SHIFTED_SQL, False),
    "teenagers_sql": (people_jobs.teenagers_sql, people.TEENAGERS_SQL, False),
    "friends_by_age": (people_jobs.friends_by_age, people.FRIENDS_BY_AGE_SQL, True),
    "people_census": (people_jobs.people_census, people.PEOPLE_CENSUS_SQL, False),
    "ingest_people": (people_jobs.ingest_people, people.INGEST_PEOPLE_SQL, False),
    "weather_by_measure": (weather_jobs.weather_by_measure, weather.WEATHER_BY_MEASURE_SQL, False),
    "weather_fahrenheit": (weather_jobs.weather_fahrenheit, weather.WEATHER_FAHRENHEIT_SQL, False),
    "station_min_temperature": (
        weather_jobs.station_min_temperature,
        weather.STATION_MIN_TEMPERATURE_SQL,
        True,
    ),
    "station_max_temperature": (
        weather_jobs.station_max_temperature,
        weather.STATION_MAX_TEMPERATURE_SQL,
        True,
    ),
    "station_min_temperature_raw": (
        weather_jobs.station_min_temperature_raw,
        weather.STATION_MIN_TEMPERATURE_RAW_SQL,
        False,
    ),
    "station_temperature_range": (
        weather_jobs.station_temperature_range,
        weather.STATION_TEMPERATURE_RANGE_SQL,
        False,
    ),
    "station_monthly_extremes": (
        weather_jobs.station_monthly_extremes,
        weather.STATION_MONTHLY_EXTREMES_SQL,
        False,
    ),
    "customer_spend": (spending_jobs.customer_spend, spending.CUSTOMER_SPEND_SQL, False),
    "customer_spend_sorted": (spending_jobs.customer_spend_sorted, spending.CUSTOMER_SPEND_SORTED_SQL, True),
    "top_customers_by_spend": (
        spending_jobs.top_customers_by_spend,
        spending.TOP_CUSTOMERS_BY_SPEND_SQL,
        True,
    ),
    "word_count_raw": (word_jobs.word_count_raw, words.WORD_COUNT_RAW_SQL, False),
    "word_count_normalized": (word_jobs.word_count_normalized, words.WORD_COUNT_NORMALIZED_SQL, False),
    "word_count_sorted": (word_jobs.word_count_sorted, words.WORD_COUNT_SORTED_SQL, True),
    "ingest_ratings": (rating_jobs.ingest_ratings, ratings.INGEST_RATINGS_SQL, False),
    "ingest_titles": (rating_jobs.ingest_titles, ratings.INGEST_TITLES_SQL, False),
    "item_rating_counts": (rating_jobs.item_rating_counts, ratings.ITEM_RATING_COUNTS_SQL, False),
    "rating_histogram": (rating_jobs.rating_histogram, ratings.RATING_HISTOGRAM_SQL, True),
    "item_rating_distribution": (
        rating_jobs.item_rating_distribution,
        ratings.ITEM_RATING_DISTRIBUTION_SQL,
        False,
    ),
    "top_rated_items": (rating_jobs.top_rated_items, ratings.TOP_RATED_ITEMS_SQL, True),
    "top_rated_items_named": (rating_jobs.top_rated_items_named, ratings.TOP_RATED_ITEMS_NAMED_SQL, False),
    "top_rated_items_by_lookup": (
        rating_jobs.top_rated_items_by_lookup,
        ratings.TOP_RATED_ITEMS_NAMED_SQL,
        False,
    ),
    "items_by_popularity_named": (
        rating_jobs.items_by_popularity_named,
        ratings.ITEMS_BY_POPULARITY_NAMED_SQL,
        True,
    ),
    "item_rating_summary": (rating_jobs.item_rating_summary, ratings.ITEM_RATING_SUMMARY_SQL, False),
    "user_rating_summary": (rating_jobs.user_rating_summary, ratings.USER_RATING_SUMMARY_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql, ordered = CASES[name]
    assert_matches_sql(job(spark, sf001), sql, sf001, ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql, ordered = CASES[name]
    assert_matches_sql(job(spark, odd), sql, odd, ordered)


def test_title_attach_modes(spark):
    counts = spark.createDataFrame([(1, 5), (2, 3)], "item_id bigint, n bigint")
    titles = spark.createDataFrame([(1, "One")], "item_id bigint, title string")
    assert sorted(tuple(r) for r in ratings.attach_titles(counts, titles).collect()) == [(1, 5, "One"), (2, 3, None)]
    assert [tuple(r) for r in ratings.attach_titles(counts, titles, "drop").collect()] == [(1, 5, "One")]
    with pytest.raises(Exception):
        ratings.attach_titles(counts, titles, "error").collect()
    assert ratings.attach_titles(counts.filter("item_id = 1"), titles, "error").count() == 1


def test_lookup_udf_matches_join(spark, sf001):
    from corvid.functions.lookup import broadcast_lookup
    from corvid.sources.tables import read_table

    lookup = ratings.title_lookup(read_table(spark, sf001, "titles"))
    name_of = broadcast_lookup(lookup, "item_id", "title")
    ids = spark.range(0, 450).withColumnRenamed("id", "item_id")
    via_udf = sorted((r.item_id, r.title) for r in ids.select("item_id", name_of("item_id").alias("title")).collect())
    via_join = sorted((r.item_id, r.title) for r in ratings.attach_titles(ids, lookup).collect())
    assert via_udf == via_join


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.q: float(r.amount) for r in spending_jobs.purchase_amount_quantiles(spark, sf001).collect()}
    from tests.conftest import duck

    amounts = sorted(duck("SELECT amount FROM purchases WHERE amount IS NOT NULL", sf001).amount.tolist())
    n = len(amounts)
    import math

    for q in (0.5, 0.9, 0.99):
        assert got[q] in amounts
        at_or_below = sum(1 for a in amounts if a <= got[q])
        assert math.floor((q - 0.001) * n) <= at_or_below <= math.ceil((q + 0.001) * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_raters_within_five_percent(spark, data_root, folder):
    from tests.conftest import duck

    data_dir = f"{data_root}/{folder}"
    got = {r.item_id: r.approx_users for r in rating_jobs.approx_distinct_raters(spark, data_dir).collect()}
    exact = duck("SELECT item_id, count(DISTINCT user_id) AS n FROM ratings GROUP BY item_id", data_dir)
    assert len(got) == len(exact)
    for item, n in zip(exact.item_id, exact.n):
        assert got[item] >= 1 and abs(got[item] - n) <= 0.05 * n


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_quarantine_law(spark, data_root, folder):
    import tempfile

    from corvid.sources.tables import read_table

    data_dir = f"{data_root}/{folder}"
    out = tempfile.mkdtemp(prefix="people-ingest-") + "/run"
    clean = people_jobs.ingest_people(spark, data_dir, out_dir=out)
    held = people_jobs.people_quarantine(spark, out)
    source = _multiset(read_table(spark, data_dir, "people"))
    assert _multiset(clean) + _multiset(held) == source
    assert not set(_multiset(clean)) & set(_multiset(held))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_quarantine_law(spark, data_root, folder):
    import tempfile

    from corvid.sources.tables import read_table

    data_dir = f"{data_root}/{folder}"
    out = tempfile.mkdtemp(prefix="ratings-ingest-") + "/run"
    clean = rating_jobs.ingest_ratings(spark, data_dir, out_dir=out)
    held = rating_jobs.ratings_quarantine(spark, out)
    assert _multiset(clean) + _multiset(held) == _multiset(read_table(spark, data_dir, "ratings"))
    assert held.count() > 0


def test_split_rules_match_classic_jvm_split(spark):
    from pyspark.sql import functions as F

    from corvid.functions.tokens import blank_tokens, space_tokens, word_tokens

    # Made-up lines covering empty, delimiter-only, leading, trailing and long delimiter runs.
    lines = ["", " ", "   ", " a  b ", "a", "Don't!", "café", "...", "x" + "!" * 5000 + "y", "\tq  ", "a\tb c"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = df.select(
        "line",
        space_tokens("line").alias("space"),
        word_tokens("line").alias("word"),
        blank_tokens("line").alias("blank"),
    ).orderBy("i").collect()

    def classic(text, pattern):
        import re

        if text == "":
            return [""]
        parts = re.split(pattern, text)
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    for row in got:
        assert row.space == classic(row.line, " "), row.line[:20]
        assert row.word == classic(row.line, "[^a-zA-Z0-9_]+"), row.line[:20]
        assert row.blank == [t for t in re_split_blank(row.line) if t]


def re_split_blank(text):
    import re

    return re.split("[ \t]+", text)


def test_tokenisers_match_brute_force_on_random_text(spark):
    import random
    import re

    from corvid.functions.tokens import blank_tokens, hashtags, space_tokens, word_tokens

    # Made-up strings over letters, digits, accents, punctuation, spaces, tabs and line breaks.
    rng = random.Random(11)
    alphabet = list("ab Z9_é#!.,' \t\n") + ["  ", "##", "x#"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 40))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = df.select(
        "i",
        space_tokens("t").alias("space"),
        word_tokens("t").alias("word"),
        blank_tokens("t").alias("blank"),
        hashtags("t").alias("tags"),
    ).collect()

    def classic(text, pattern):
        if text == "":
            return [""]
        parts = re.split(pattern, text)
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    for row in got:
        text = texts[row.i]
        assert row.space == classic(text, " ")
        assert row.word == classic(text, "[^a-zA-Z0-9_]+")
        assert row.blank == [t for t in re.split("[ \t]+", text) if t]
        assert row.tags == [t for t in text.split(" ") if t.startswith("#")]
