"""Purchases: exact per-customer totals, their ordering, top spenders and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.scan import running


def total_spent(purchases: DataFrame) -> DataFrame:
    """Exact decimal sum of each customer's non-null amounts; null if none.

    ``amount`` is ``decimal(12,2)``, so the sum is ``decimal(22,2)`` and no
    total depends on row order the way a floating-point sum would.
    """
    return purchases.groupBy("customer_id").agg(F.sum("amount").alias("total"))


def total_spent_sorted(purchases: DataFrame) -> DataFrame:
    """All customers ordered by total ascending, then id; null totals last."""
    return total_spent(purchases).orderBy(F.col("total").asc_nulls_last(), F.col("customer_id"))


def top_spenders(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest non-null totals, ranked 1..k."""
    order = [F.col("total").desc(), F.col("customer_id").asc()]
    top = total_spent(purchases).filter(F.col("total").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "customer_id", "total"
    )


def amount_quantiles(
    purchases: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of all non-null amounts, one row per ``q``.

    Uses Spark's mergeable quantile sketch: each task summarises its rows,
    only the sketches travel, and the rank error is at most ``1 / accuracy``.
    Every returned amount occurs in the input.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (
        purchases.agg(F.percentile_approx("amount", qs, accuracy).alias("amounts"))
        .select(F.explode(F.arrays_zip(qs.alias("q"), F.col("amounts").alias("amount"))).alias("z"))
        .select(F.col("z.q").alias("q"), F.col("z.amount").cast("decimal(12,2)").alias("amount"))
    )


def revenue_shares(purchases: DataFrame) -> DataFrame:
    """Customers from best to worst, with the share of revenue that each and all before it bring together.

    Customers without an amount are left out; refunds count, so a share can pass 1 before the end. The share
    is null if the revenue is 0. All sums are exact. Totals are sorted and summed in ranges, so no task
    sees all customers.
    """
    totals = total_spent(purchases).filter(F.col("total").isNotNull())
    order = [F.col("total").desc(), F.col("customer_id").asc()]
    sums = {"rank": ("sum", F.lit(1).cast("bigint")), "running_total": ("sum", F.col("total"))}
    ranked = running(totals, order, sums, revenue="running_total")
    share = F.when(F.col("revenue") != 0, F.col("running_total").cast("double") / F.col("revenue").cast("double"))
    return ranked.select(
        "rank", "customer_id", "total", F.col("running_total").cast("decimal(32,2)").alias("running_total"), share.alias("share")
    )


# Reference SQL (DuckDB) for the spending queries.
CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(22, 2)) AS total FROM purchases GROUP BY customer_id
"""

CUSTOMER_SPEND_SORTED_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(22, 2)) AS total FROM purchases
GROUP BY customer_id ORDER BY total ASC NULLS LAST, customer_id
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id, total
FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(22, 2)) AS total FROM purchases
      GROUP BY customer_id HAVING sum(amount) IS NOT NULL)
ORDER BY total DESC, customer_id LIMIT 10
"""

CUSTOMER_REVENUE_SHARE_SQL = f"""
SELECT row_number() OVER best AS rank, customer_id, total,
       CAST(sum(total) OVER best AS DECIMAL(32, 2)) AS running_total,
       CAST(sum(total) OVER best AS DOUBLE) / nullif(CAST(sum(total) OVER () AS DOUBLE), 0) AS share
FROM ({CUSTOMER_SPEND_SQL})
WHERE total IS NOT NULL
WINDOW best AS (ORDER BY total DESC, customer_id ROWS UNBOUNDED PRECEDING)
"""
