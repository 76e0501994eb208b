"""How people rate over time: who comes back in later months, and what is rated next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The first and last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def retention(ratings: DataFrame) -> DataFrame:
    """``(cohort_month, months_later, n_users, n_active, share)``: who still rates some months after the first rating.

    Users belong to the month of their first row, in UTC. A user's rows fold into the set of months with any, inside
    each task first, so a user with very many rows is a short list. Rows outside the years 1 to 9999 are left out.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86_400).cast("int"))
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    months = ratings.filter(F.col("rated_at").between(FIRST_SECOND, LAST_SECOND)).select("user_id", month)
    users = months.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    each = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = each.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    # Every user of a cohort is active in its first month, so the largest count is the cohort's size.
    sized = active.withColumn("n_users", F.max("n_active").over(Window.partitionBy("cohort")))
    first_day = F.make_date(F.expr("cohort div 12").cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return sized.select(
        first_day.alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
        "n_users",
        "n_active",
        (F.col("n_active") / F.col("n_users")).alias("share"),
    )


def next_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, next_item_id, n, share)``: the ``k`` items that most users rate directly after each item.

    A user's items are ordered by the first time each was rated, then by id; later rows of an item change nothing. ``share`` is
    the part of all users who rated anything after the item. Rows are folded by user and item first, so no
    user has more rows to sort than there are items.
    """
    first = ratings.groupBy("user_id", "item_id").agg(F.min("rated_at").alias("at"))
    following = F.lead("item_id").over(Window.partitionBy("user_id").orderBy("at", "item_id"))
    steps = first.select("item_id", following.alias("next_item_id")).filter("next_item_id is not null")
    counts = steps.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("n"))
    item = Window.partitionBy("item_id")
    best = item.orderBy(F.col("n").desc(), F.col("next_item_id").asc())
    share = F.col("n") / F.sum("n").over(item)
    ranked = counts.select("item_id", F.row_number().over(best).alias("rank"), "next_item_id", "n", share.alias("share"))
    return ranked.filter(F.col("rank") <= k)


# Reference SQL (DuckDB).
USER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_at * 1000000)) AS month FROM ratings
  WHERE rated_at BETWEEN -62135596800 AND 253402300799),
cohorts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n_users FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       any_value(n_users) AS n_users, count(*) AS n_active, count(*) / any_value(n_users) AS share
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month
"""

NEXT_ITEM_SUGGESTIONS_SQL = """
WITH firsts AS (SELECT user_id, item_id, min(rated_at) AS first_at FROM ratings GROUP BY user_id, item_id),
steps AS (SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY first_at, item_id) AS next_item_id FROM firsts),
counts AS (SELECT item_id, next_item_id, count(*) AS n FROM steps WHERE next_item_id IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, next_item_id) AS rank,
         n / sum(n) OVER (PARTITION BY item_id) AS share
  FROM counts)
SELECT r.item_id, CAST(r.rank AS INTEGER) AS rank, r.next_item_id, t.title AS next_title, r.n, r.share
FROM ranked r LEFT JOIN titles t ON t.item_id = r.next_item_id WHERE r.rank <= 10
"""
