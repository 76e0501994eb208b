"""Running sums, minima and maxima over a globally sorted table, without one task that sees all rows.

A window without a partition column moves the whole table into one task. Here the table is cut into
ranges of its order instead. Each range computes its own running values, and one small row for each range
carries what the ranges before it come to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import cut_lineage

#: Aggregates that also merge their own results, and how two results merge if one may be null.
MERGING = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def running(rows: DataFrame, order: list[Column], values: dict[str, tuple[str, Column]], **totals: str) -> DataFrame:
    """``rows`` with a running aggregate for each entry of ``values``, each row's own value included.

    ``values`` maps the name of a new column to ``"sum"``, ``"min"`` or ``"max"`` and the column that it takes;
    nulls don't count. Each of ``totals`` names a further new column and the entry of ``values`` whose result over
    all rows it holds. ``order`` must tell all rows apart. The sorted ranges are written to the checkpoint
    folder, so losing an executor doesn't move their bounds. An empty table gives no rows.
    """
    taken = {name: column.alias(f"_of_{name}") for name, (_, column) in values.items()}
    ranges = rows.select("*", *taken.values()).repartitionByRange(*order)
    ranges = cut_lineage(ranges.withColumn("_range", F.spark_partition_id()))
    use = {name: MERGING[kind][0] for name, (kind, _) in values.items()}
    merge = {name: MERGING[kind][1] for name, (kind, _) in values.items()}

    # One row for each range, so at most as many as the shuffle has partitions.
    sums = ranges.groupBy("_range").agg(*[use[name](f"_of_{name}").alias(name) for name in values])
    whole = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        "_range",
        *[use[name](name).over(earlier).alias(f"_before_{name}") for name in values],
        *[use[name](name).over(whole).alias(total) for total, name in totals.items()],
    )

    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = ranges.select("*", *[use[name](f"_of_{name}").over(so_far).alias(f"_own_{name}") for name in values])
    merged = [merge[name](F.col(f"_before_{name}"), F.col(f"_own_{name}")).alias(name) for name in values]
    return own.join(F.broadcast(before), "_range").select(*[f"`{c}`" for c in rows.columns], *merged, *totals)
