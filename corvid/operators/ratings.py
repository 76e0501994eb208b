"""Rating events and the title catalogue: cleaning, popularity and summaries.

Every aggregate here groups by an id with map-side partial aggregation, so a
single item holding a large share of all ratings is folded inside each task
before any row is shuffled. Titles are attached by id after aggregating,
never grouped on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.lookup import broadcast_lookup
from corvid.session import cut_lineage

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]


def is_valid_rating() -> Column:
    """A usable rating event: all fields present and 1 to 5 stars."""
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("rated_at").isNotNull()
        & F.col("rating").between(1, 5)
    )


def title_lookup(titles: DataFrame) -> DataFrame:
    """``(item_id, title)`` for catalogue rows that have a title, stored as is.

    If an id occurs more than once, the later row (by file, then position in
    the file) wins. The catalogue is small and bounded, so the shuffle by
    ``item_id`` here is cheap.
    """
    position = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return (
        titles.filter(F.col("title").isNotNull())
        .select("item_id", "title", position.alias("pos"))
        .groupBy("item_id")
        .agg(F.max_by("title", "pos").alias("title"))
    )


def attach_titles(df: DataFrame, titles: DataFrame, on_missing: str = "null") -> DataFrame:
    """Join titles by ``item_id`` after aggregating.

    ``on_missing`` says what happens to an item with no title: ``"null"``
    keeps it with a null title, ``"drop"`` removes the row, and ``"error"``
    fails the job. The optimiser broadcasts the catalogue when its size
    estimate is under the session's broadcast threshold and shuffles both
    sides otherwise.
    """
    named = titles.select("item_id", "title")
    if on_missing == "drop":
        return df.join(named, "item_id", "inner")
    joined = df.join(named.withColumn("_found", F.lit(True)), "item_id", "left")
    if on_missing == "error":
        missing = F.concat(F.lit("no title for item "), F.col("item_id").cast("string"))
        # A filter, unlike a projected column, cannot be pruned away unread.
        joined = joined.filter(F.coalesce(F.col("_found"), F.raise_error(missing).cast("boolean")))
    elif on_missing != "null":
        raise ValueError(f"on_missing must be null, drop or error, not {on_missing!r}")
    return joined.drop("_found")


def item_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per item, null ratings and repeats included."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per star value, ordered by value."""
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("rating")
    )


def item_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per (item, star value) among non-null ratings."""
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("item_id", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _top_order() -> list[Column]:
    return [F.col("n").desc(), F.col("item_id").asc()]


def top_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated items, ranked by count then id.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once, not a
    global sort; the rank is numbered over those ``k`` rows only.
    """
    top = item_counts(ratings).orderBy(*_top_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*_top_order())).alias("rank"), "item_id", "n")


def top_items_named(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_items` with each item's title."""
    named = attach_titles(top_items(ratings, k), titles)
    return named.select("rank", "item_id", "title", "n")


def top_items_by_lookup(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_items_named`, naming the ``k`` rows from a broadcast lookup of just their titles."""
    top = cut_lineage(top_items(ratings, k))
    lookup = title_lookup(titles).join(F.broadcast(top.select("item_id")), "item_id", "left_semi")
    name_of = broadcast_lookup(lookup, "item_id", "title")
    return top.select("rank", "item_id", name_of("item_id").alias("title"), "n")


def items_by_popularity(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Every rated item with title and count, least rated first, then by id."""
    return (
        attach_titles(item_counts(ratings), titles)
        .select("item_id", "title", "n")
        .orderBy("n", "item_id")
    )


def item_summary(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per item: rows, non-null ratings, mean rating, distinct raters, title."""
    summary = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("n_users"),
    )
    return attach_titles(summary, titles).select("item_id", "title", "n", "n_rated", "mean_rating", "n_users")


def user_summary(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct items, mean rating, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


def approx_raters(ratings: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct raters per item from a DataSketches HLL sketch.

    Sketches merge across tasks, so only one bounded sketch per item and
    task is shuffled, never the (item, user) pairs. Small sets are kept as
    exact lists inside the sketch; large ones use ``2**lg_config_k``
    registers (about 0.4% relative error at the default).
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return ratings.groupBy("item_id").agg(F.hll_sketch_estimate(sketch).alias("approx_users"))


# Reference SQL (DuckDB) for the rating queries.
INGEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5
"""

INGEST_TITLES_SQL = "SELECT item_id, title FROM titles WHERE title IS NOT NULL"

ITEM_RATING_COUNTS_SQL = "SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id"

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""

ITEM_RATING_DISTRIBUTION_SQL = """
SELECT item_id, rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY item_id, rating
"""

TOP_RATED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
FROM (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id)
ORDER BY n DESC, item_id LIMIT 10
"""

TOP_RATED_ITEMS_NAMED_SQL = """
SELECT t.rank, t.item_id, c.title, t.n
FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
      FROM (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id)
      ORDER BY n DESC, item_id LIMIT 10) t
LEFT JOIN (SELECT item_id, title FROM titles WHERE title IS NOT NULL) c USING (item_id)
"""

ITEMS_BY_POPULARITY_NAMED_SQL = """
SELECT r.item_id, c.title, r.n
FROM (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id) r
LEFT JOIN (SELECT item_id, title FROM titles WHERE title IS NOT NULL) c USING (item_id)
ORDER BY r.n, r.item_id
"""

ITEM_RATING_SUMMARY_SQL = """
SELECT r.item_id, c.title, r.n, r.n_rated, r.mean_rating, r.n_users
FROM (SELECT item_id, count(*) AS n, count(rating) AS n_rated, avg(rating) AS mean_rating,
             count(DISTINCT user_id) AS n_users
      FROM ratings GROUP BY item_id) r
LEFT JOIN (SELECT item_id, title FROM titles WHERE title IS NOT NULL) c USING (item_id)
"""

USER_RATING_SUMMARY_SQL = """
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings GROUP BY user_id
"""


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The newest version of every (user, item) rating, and how many different versions arrived.

    Re-ratings arrive late, so the current opinion is the row with the
    largest ``rated_at`` (a larger rating breaks a tie). A partial
    aggregate folds versions map-side before the shuffle by (user, item). A
    row sent again unchanged is no new version.
    """
    newest = F.max(F.struct("rated_at", "rating"))
    return (
        ratings.filter(is_valid_rating())
        .groupBy("user_id", "item_id")
        .agg(newest.alias("v"), F.count_distinct("rated_at", "rating").alias("n_versions"))
        .select("user_id", "item_id", F.col("v.rating").alias("rating"), F.col("v.rated_at").alias("rated_at"),
                "n_versions")
    )


def release_year(titles: DataFrame) -> Column:
    """Year of a ``dd-Mon-yyyy`` release date, or null when absent or malformed."""
    year = F.regexp_extract("release_date", r"^\d{2}-[A-Za-z]{3}-(\d{4})$", 1)
    return F.when(year != "", year.cast("int"))


def release_year_activity(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per release year: catalogue items, their rating events and mean rating.

    Ratings are folded to one row per item before the join, so only the
    catalogue-sized per-item table meets the titles. Items missing from the
    catalogue have no year and are left out; unknown years form one group.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("rated")
    )
    catalogue = titles.select("item_id", release_year(titles).alias("release_year"))
    return (
        catalogue.join(per_item, "item_id", "left")
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
            (F.sum("total") / F.sum("rated")).alias("mean_rating"),
        )
    )


LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, n_versions FROM (
  SELECT user_id, item_id, rating, rated_at,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_versions,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS k
  FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings)
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5)
WHERE k = 1
"""

TITLE_RELEASE_YEARS_SQL = """
SELECT c.release_year, count(*) AS n_items, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_ratings,
       sum(r.total) / sum(r.rated) AS mean_rating
FROM (SELECT item_id,
             CAST(nullif(regexp_extract(release_date, '^\\d{2}-[A-Za-z]{3}-(\\d{4})$', 1), '') AS INTEGER)
               AS release_year
      FROM titles) c
LEFT JOIN (SELECT item_id, count(*) AS n, sum(rating) AS total, count(rating) AS rated
           FROM ratings GROUP BY item_id) r USING (item_id)
GROUP BY c.release_year
"""


def rating_trend(ratings: DataFrame) -> DataFrame:
    """Per item and calendar month (``yyyymm``, UTC) of ``rated_at``: rating events and mean rating.

    The month comes from the epoch-day count, so it does not depend on the
    session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    month = (F.year(day) * 100 + F.month(day)).cast("int")
    return ratings.groupBy("item_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )


ITEM_RATING_TREND_SQL = """
SELECT item_id,
       CAST(strftime(DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER), '%Y%m') AS INTEGER) AS month,
       count(*) AS n, avg(rating) AS mean_rating
FROM ratings GROUP BY 1, 2
"""
